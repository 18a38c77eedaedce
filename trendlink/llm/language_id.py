"""Language identification with string kernels.

The kernel of two texts is the share of byte n-grams (of one to three bytes)
that both hold. Kernel ridge regression, one language against the rest, is fit
on Nystroem landmarks drawn from labelled rows. As the kernel is linear in the
texts' n-gram flags, landmarks and coefficients fold into one matrix, and
a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.llm import textvec
from trendlink.llm.sampling import labelled_sample

BITS = 15
ROWS = 64                      # texts in one matrix product
_LETTERS = textvec.LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32
UNKNOWN = "und"


def ngram_flags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Which hashed n-grams each text holds: one flag row per text, in blocks."""
    for _, _, data, bounds in textvec.slices(texts):
        for low in range(0, len(bounds) - 1, ROWS):
            edges = bounds[low:low + ROWS + 1]
            codes = _LETTERS[data[edges[0]:edges[-1]]].astype(np.uint32)
            row = np.repeat(np.arange(len(edges) - 1, dtype=np.int64) << BITS, np.diff(edges))
            flags = np.zeros((len(edges) - 1) << BITS, np.uint8)
            gram = codes
            for n in (1, 2, 3):
                if n > 1:
                    gram = (gram[:-1] << np.uint32(8)) | codes[n - 1:]
                same = row[:len(gram)] == row[n - 1:]
                at = (gram * np.uint32(2654435761) + np.uint32(n * 1013904223 % 2**32)) >> np.uint32(32 - BITS)
                flags[(row[:len(gram)] + at)[same]] = 1
            yield flags.reshape(-1, 1 << BITS)


@dataclass
class LanguageModel:
    """Languages in order, and a weight per hashed n-gram and language."""
    languages: list[str]
    weights: np.ndarray


def fit_language_model(rows: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 1e-2,
                       text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Learn from about ``per_language`` labelled rows of each language; the
    sample travels to the Spark driver as 4 KB of n-gram flags a row. Without
    labelled text the model knows no language."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for flags in ngram_flags(texts) for x in np.packbits(flags, axis=1)], pa.binary())

    sample = labelled_sample(rows.where(F.length(text_column) > 0), lang_column, id_column, per_language)
    found = sorted((r[0], r[1]) for r in sample.select(lang_column, packed(text_column)).collect())
    if not found:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    languages = sorted({lang for lang, _ in found})
    bits = np.frombuffer(b"".join(row for _, row in found), np.uint8).reshape(len(found), -1)

    def unit(rows: np.ndarray) -> np.ndarray:
        flags = np.unpackbits(rows, axis=1).astype(np.float32)
        return flags / np.sqrt(flags.sum(1, keepdims=True))

    marks = unit(bits[np.random.default_rng(7).permutation(len(found))[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    # Only landmarks are held as numbers; other rows are unpacked a few at a time.
    seen = np.concatenate([unit(bits[at:at + ROWS]) @ marks.T for at in range(0, len(bits), ROWS)]) @ whiten
    seen = np.hstack([seen, np.ones((len(seen), 1))])
    target = np.where(np.array([lang for lang, _ in found])[:, None] == np.array(languages), 1.0, -1.0)
    weight = np.array([1 / max(1, (target[:, k] > 0).sum()) for k in range(len(languages))])[target.argmax(1)]
    weight *= len(found) / weight.sum()
    solved = np.linalg.solve((seen * weight[:, None]).T @ seen + ridge * len(found) / landmarks * np.eye(seen.shape[1]),
                             (seen * weight[:, None]).T @ target)
    folded = marks.T @ (whiten @ solved[:-1])
    return LanguageModel(languages, np.vstack([folded, solved[-1:]]).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judged by the
    whole text. Null texts and texts without a letter, and all texts if the
    model knows no language, get ``und`` and 0."""
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def judge(texts: pa.Array) -> pa.Array:
        weights, names = shared.value.weights, pa.array(shared.value.languages)
        values = [np.zeros((0, len(names)), np.float32)]
        for flags in ngram_flags(texts):
            flags = flags.astype(np.float32)
            values.append(flags @ weights[:-1] / np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1)) + weights[-1])
        values = np.concatenate(values)
        best = values.argmax(1)
        score = np.clip((values[np.arange(len(best)), best].astype(np.float64) + 1) / 2, 0, 1)
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_judged", judge(text_column))
            .withColumns({"lang_pred": F.when(lettered, F.col("_judged.lang")).otherwise(UNKNOWN),
                          "score": F.when(lettered, F.col("_judged.score")).otherwise(0.0)})
            .drop("_judged"))
