"""Document quality by attention over passages.

A document is a bag of passages. Every passage is encoded from what its
characters and words look like; gated attention, learned from labels of whole
documents, weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.llm import textvec
from trendlink.llm.sampling import labelled_sample

PASSAGE_WORDS = 64
LEARNED_PASSAGES = 128         # of one text, spread evenly over it, when fitting
SCORED_PASSAGES = 1 << 13      # held at once by the hidden layers when scoring
# Kinds of bytes: other, space, line end, lower case, upper case, digit, sentence marks, other marks, non-ASCII.
_KIND = np.zeros(256, np.int64)
_KIND[[32, 9]], _KIND[[10, 13]] = 1, 2
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 3, 4, 5
_KIND[[ord(c) for c in ".,;:'?-"]] = 6
_KIND[[ord(c) for c in "!\"#$%&()*+/<=>@[\\]^_`{|}~"]] = 7
_KIND[128:] = 8
KINDS = 9
FEATURES = KINDS * KINDS + 5


def passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: features of each passage, and the range of
    passages of each text. A passage has 64 words, the last one what is left;
    an empty text is one empty passage."""
    for _, _, data, bounds in textvec.slices(texts):
        starts, ends, rows = textvec.word_bounds(data, bounds)
        words = np.diff(rows)
        passages = np.maximum(1, -(-words // PASSAGE_WORDS))
        first = np.concatenate([[0], np.cumsum(passages)])
        of_word = np.repeat(first[:-1], words) + (np.arange(len(starts)) - np.repeat(rows[:-1], words)) // PASSAGE_WORDS
        n = first[-1]
        count = np.bincount(of_word, minlength=n)
        # A byte belongs to the passage of the last word that began before it.
        word = np.searchsorted(starts, np.arange(len(data)), side="right") - 1 if len(starts) else np.zeros(len(data), np.int64)
        owner = np.repeat(first[:-1], np.diff(bounds))
        if len(starts):
            owner = np.maximum(owner, np.where(word >= 0, of_word[word], 0))
        kind = _KIND[data]
        pairs = np.bincount(owner[:-1] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:], minlength=n * KINDS * KINDS) if len(data) else np.zeros(n * KINDS * KINDS)
        pairs = pairs.reshape(n, -1)[:, :KINDS * KINDS] / np.maximum(1, np.bincount(owner, minlength=n))[:, None]
        hashes = textvec.word_hashes(data, starts, ends)
        order = np.lexsort((hashes, of_word))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
        distinct = np.bincount(of_word[order][new], minlength=n)
        length = np.bincount(of_word, ends - starts, n) / np.maximum(1, count)
        again = np.zeros(len(starts))
        again[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
        extra = np.stack([distinct / np.maximum(1, count), np.minimum(length, 30) / 10, np.bincount(of_word, again, n) / np.maximum(1, count),
                          np.log1p(count) / 4, np.log1p(np.repeat(words, passages)) / 8], axis=1)
        yield np.hstack([np.sqrt(pairs), extra]).astype(np.float32), first


class PassageAttention:
    """Passage encoder, gated attention and scorer in numpy."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.p = {"encode": draw.normal(0, FEATURES ** -0.5, (FEATURES, hidden)), "shift": np.zeros(hidden),
                  "tanh": draw.normal(0, hidden ** -0.5, (hidden, gate)), "gate": draw.normal(0, hidden ** -0.5, (hidden, gate)),
                  "weigh": draw.normal(0, gate ** -0.5, gate), "score": np.zeros(hidden), "bias": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def forward(self, features: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
        p, s = self.p, {"x": np.clip((features - self.mean) / self.spread, -5, 5)}
        s["h"] = np.tanh(s["x"] @ p["encode"] + p["shift"])
        s["t"], s["g"] = np.tanh(s["h"] @ p["tanh"]), 1 / (1 + np.exp(-(s["h"] @ p["gate"])))
        s["raw"] = raw = np.exp(np.clip((s["t"] * s["g"]) @ p["weigh"], -30, 30))
        s["a"] = raw / np.repeat(np.add.reduceat(raw, rows[:-1]), np.diff(rows))
        s["z"] = np.add.reduceat(s["h"] * s["a"][:, None], rows[:-1])
        s["y"] = 1 / (1 + np.exp(-np.clip(s["z"] @ p["score"] + p["bias"], -30, 30)))
        return s

    def score(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The ``y`` of ``forward``, with attention summed over a bounded number
        of passages at a time, however long the texts are."""
        p, total, weight = self.p, 0, 0
        for low in range(0, len(features), SCORED_PASSAGES):
            part = features[low:low + SCORED_PASSAGES]
            s = self.forward(part, np.arange(len(part) + 1))
            row = np.searchsorted(rows, np.arange(low, low + len(part)), side="right") - 1
            weight = weight + np.bincount(row, s["raw"], len(rows) - 1)
            total = total + np.bincount(row, s["raw"] * (s["h"] @ p["score"]), len(rows) - 1)
        return 1 / (1 + np.exp(-np.clip(total / weight + p["bias"], -30, 30)))

    def gradient(self, s: dict[str, np.ndarray], rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, n = self.p, len(labels)
        error = (s["y"] - labels) / n
        back = np.repeat(error[:, None] * p["score"], np.diff(rows), axis=0)
        grown = (back * s["h"]).sum(1)
        centre = np.add.reduceat(grown * s["a"], rows[:-1])
        weigh = s["a"] * (grown - np.repeat(centre, np.diff(rows)))
        into = weigh[:, None] * p["weigh"]
        tanh, gate = into * s["g"] * (1 - s["t"] ** 2), into * s["t"] * s["g"] * (1 - s["g"])
        hidden = (back * s["a"][:, None] + tanh @ p["tanh"].T + gate @ p["gate"].T) * (1 - s["h"] ** 2)
        return {"encode": s["x"].T @ hidden, "shift": hidden.sum(0), "tanh": s["h"].T @ tanh, "gate": s["h"].T @ gate,
                "weigh": (s["t"] * s["g"]).T @ weigh, "score": s["z"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, rows: np.ndarray, labels: np.ndarray, epochs: int = 25, batch: int = 128, rate: float = 5e-3) -> None:
        """Adam over shuffled batches of whole documents."""
        self.mean, self.spread = features.mean(0), features.std(0) + 1e-3
        draw, step = np.random.default_rng(11), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for low in range(0, len(order), batch):
                chosen = order[low:low + batch]
                sizes = np.diff(rows)[chosen]
                inner = np.concatenate([[0], np.cumsum(sizes)])
                at = np.repeat(rows[chosen] - inner[:-1], sizes) + np.arange(inner[-1])
                step += 1
                for k, g in self.gradient(self.forward(features[at], inner), inner, labels[chosen]).items():
                    g = g + 1e-4 * self.p[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.p[k] -= (rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500, text_column: str = "text", label_column: str = "quality",
                      id_column: str = "doc_id") -> PassageAttention:
    """Learn from about ``per_label`` rows of each label, 0 and 1; their
    passage features (at most 128 passages a row, evenly spread) travel to the Spark driver.
    Rare labels keep their natural share in the score. With no labelled rows
    every text scores 0.5."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        out = []
        for features, rows in passage_features(texts):
            for low, high in zip(rows, rows[1:]):
                chosen = np.linspace(low, high - 1, min(high - low, LEARNED_PASSAGES)).astype(np.int64)
                out.append(features[chosen].astype(np.float16).tobytes())
        return pa.array(out, pa.binary())

    known = labels.select(id_column, label_column).where(F.col(label_column).isin(0, 1))
    # At most four times per_label rows, so no text has to be shuffled.
    sample = docs.select(id_column, text_column).join(F.broadcast(labelled_sample(known, label_column, id_column, per_label)), id_column)
    found = sorted((r[0], r[1]) for r in sample.select(label_column, packed(text_column)).collect())
    model = PassageAttention()
    if found:
        bags = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for _, x in found]
        model.fit(np.concatenate(bags).astype(np.float32), np.concatenate([[0], np.cumsum([len(b) for b in bags])]),
                  np.array([y for y, _ in found], np.float32))
    return model


def score_quality(docs: DataFrame, model: PassageAttention, text_column: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the whole text has label 1. Null
    texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(features, rows) for features, rows in passage_features(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]).astype(np.float64))

    return docs.withColumn("score", score(text_column))
