"""Main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of text blocks. Each block is main text or not, judged by
the tags and names of the elements around it, by the look of its text, and by
its neighbours' labels. The field is trained on labelled pages; the best
labelling of a new page is found with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlink.llm.page_blocks import Block, attributes, blocks
from trendlink.llm.sampling import hashed_sample

CELLS = 1 << 14                # weights of hashed features
MARK = "data-main-text"        # names main text in labelled pages
_NAME = re.compile(r"[a-z]+")
_CASED = re.compile(r"([a-z])([A-Z])")


def _cell(feature: str) -> int:
    return crc32(feature.encode()) % CELLS


@lru_cache(1 << 16)
def _element(tag: str, written: str) -> tuple[int, ...]:
    """Features of an element: its tag, and the words of its class, id and role."""
    found = {_cell(f"in:{tag}")}
    if written.strip():
        known = attributes(written)
        for name in ("class", "id", "role", "itemprop", "aria-label"):
            words = _NAME.findall(_CASED.sub(r"\1 \2", known.get(name, "")).lower())
            found.update(_cell(f"named:{word}") for word in words if len(word) > 1)
        if "hidden" in known or "display:none" in known.get("style", "").replace(" ", ""):
            found.add(_cell("hidden"))
    return tuple(found)


def _grade(value: float, steps: Sequence[float]) -> int:
    return sum(value >= step for step in steps)


def block_features(page: Sequence[Block]) -> list[list[int]]:
    """Feature cells of every block of a page."""
    out = []
    for block in page:
        text = block.text
        words = text.count(" ") + 1
        found = {c for element in block.within for c in _element(*element)}
        tags = [tag for tag, _ in block.within]
        own = tags[-1] if tags else ""
        looks = (f"own:{own}", f"words:{_grade(words, (2, 4, 8, 16, 32, 64))}", f"linked:{_grade(block.linked / len(text), (0.01, 0.3, 0.7))}",
                 f"end:{text[-1] in '.!?…:;。؟\"”»'}", f"stops:{_grade(sum(map(text.count, '.!?,')), (1, 3, 9))}",
                 f"sign:{'©' in text or '|' in text or '»' in text}", f"own:{own} words:{words > 8}", "every")
        found.update(_cell(look) for look in looks)
        out.append(sorted(found))
    return out


@dataclass
class PageModel:
    """Weights of hashed features for main text, and of label pairs."""
    weights: np.ndarray
    pairs: np.ndarray

    def labels(self, features: Sequence[Sequence[int]]) -> list[bool]:
        """The likeliest labelling of a page's blocks."""
        pairs, back, best = self.pairs.tolist(), [], None
        for cells in features:
            score = float(self.weights[cells].sum())
            if best is None:
                best = (0.0, score)
                continue
            step = [max((best[0] + pairs[0][label], 0), (best[1] + pairs[1][label], -1)) for label in (0, 1)]
            back.append((-step[0][1], -step[1][1]))
            best = (step[0][0], step[1][0] + score)
        if best is None:
            return []
        label = int(best[1] > best[0])
        path = [label]
        for step in reversed(back):
            label = step[label]
            path.append(label)
        return [bool(x) for x in reversed(path)]


def fit_field(pages: Sequence[tuple[Sequence[Sequence[int]], Sequence[int]]], rounds: int = 300, decay: float = 1e-5) -> PageModel:
    """Fit the field to (features, labels) of pages by maximum likelihood."""
    pages = sorted((p for p in pages if len(p[0])), key=lambda p: len(p[0]))
    weights, pairs = np.zeros(CELLS), np.zeros((2, 2))
    moment = [np.zeros(CELLS + 4), np.zeros(CELLS + 4)]
    groups = []
    for at in range(0, len(pages), 250):
        group = pages[at:at + 250]
        longest = len(group[-1][0])
        where = [(row * longest + i, cell) for row, (features, _) in enumerate(group) for i, cells in enumerate(features) for cell in cells]
        places, cells = np.array(where).T
        label = np.zeros((len(group), longest), np.int64)
        real = np.zeros((len(group), longest), bool)
        for row, (_, labels) in enumerate(group):
            label[row, :len(labels)], real[row, :len(labels)] = labels, True
        groups.append((places, cells, label, real))
    blocks_in_all = sum(real.sum() for *_, real in groups) or 1
    for turn in range(1, rounds + 1 if groups else 1):
        slope = np.zeros(CELLS + 4)
        for places, cells, label, real in groups:
            rows, longest = label.shape
            score = np.zeros((rows, longest, 2))
            score[:, :, 1] = np.bincount(places, weights[cells], rows * longest).reshape(rows, longest)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for i in range(1, longest):
                step = np.logaddexp(ahead[:, i - 1, :1] + pairs[0], ahead[:, i - 1, 1:] + pairs[1]) + score[:, i]
                ahead[:, i] = np.where(real[:, i, None], step, ahead[:, i - 1])
            for i in range(longest - 2, -1, -1):
                after = score[:, i + 1] + behind[:, i + 1]
                step = np.logaddexp(pairs[:, 0] + after[:, :1], pairs[:, 1] + after[:, 1:])
                behind[:, i] = np.where(real[:, i + 1, None], step, 0)
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
            main = np.where(real, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total), 0)
            slope[:CELLS] += np.bincount(cells, (np.where(real, label, 0) - main).ravel()[places], CELLS)
            both = real[:, 1:]
            for a in (0, 1):
                for b in (0, 1):
                    seen = (label[:, :-1] == a) & (label[:, 1:] == b)
                    likely = np.exp(ahead[:, :-1, a] + pairs[a, b] + score[:, 1:, b] + behind[:, 1:, b] - total)
                    slope[CELLS + 2 * a + b] += np.where(both, seen - likely, 0).sum()
        slope = slope / blocks_in_all - decay * np.append(weights, pairs.ravel())
        moment = [0.9 * moment[0] + 0.1 * slope, 0.99 * moment[1] + 0.01 * slope ** 2]
        move = 0.1 * (moment[0] / (1 - 0.9 ** turn)) / (np.sqrt(moment[1] / (1 - 0.99 ** turn)) + 1e-8)
        weights, pairs = weights + move[:CELLS], pairs + move[CELLS:].reshape(2, 2)
    return PageModel(weights, pairs)


def fit_page_model(labelled: DataFrame, most_pages: int = 1000, html_column: str = "html") -> PageModel:
    """Learn from labelled pages: HTML in which elements of main text have the
    attribute ``data-main-text``, and parts of them that are not main text have
    it with the value ``no``. At most ``most_pages`` pages are used, picked by a
    hash of the HTML. Without pages, nothing counts as main text."""
    @F.arrow_udf("struct<cells:array<array<int>>,labels:array<int>>")
    def encoded(pages: pa.Array) -> pa.Array:
        out = []
        for html in pages.to_pylist():
            page = list(blocks(html))
            marks = [[attributes(written).get(MARK) for _, written in block.within if MARK in written] for block in page]
            out.append({"cells": block_features(page), "labels": [int(bool(m) and m[-1] != "no") for m in marks]})
        return pa.array(out, pa.struct([("cells", pa.list_(pa.list_(pa.int32()))), ("labels", pa.list_(pa.int32()))]))

    html = F.col(html_column)
    chosen = hashed_sample(labelled.where(html.isNotNull()), most_pages, html_column)
    return fit_field([(r[0]["cells"], r[0]["labels"]) for r in chosen.select(encoded(html)).collect()])


def main_text(pages: DataFrame, model: PageModel, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every page: blocks in page order, one a line, with
    character references decoded and white space folded. Pages that are null,
    empty or hold no main text get an empty string."""
    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        texts = []
        for row in range(len(column)):
            page = list(blocks(column[row].as_py() or ""))
            texts.append("\n".join(b.text for b, main in zip(page, model.labels(block_features(page))) if main))
        return pa.array(texts, pa.string())

    return pages.withColumn(text_column, extracted(html_column))
