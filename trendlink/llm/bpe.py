"""Token ids of whole texts for a word-level BPE vocabulary with word ends.

Most pre-tokens are settled by a table: vocabulary strings proven on the
driver to encode alone as one token, and pre-tokens seen before. Only the rest
are merged, many at a time. White-space-delimited pieces that hold anything but
ASCII or Latin-1 letters, digits and plain punctuation go to the tokenizer
library itself, so every text gets the ids that the library gives.
"""

from __future__ import annotations

import json

import numpy as np

from trendlink.llm.textvec import _CODES, IS_SPACE, LOWER, RunHash

LETTER, DIGIT, SYMBOL, SPACE, HARD = 1, 2, 3, 0, 4
WIDTH = 8                      # ids held in the table for one pre-token
LONGEST = 48                   # longer pre-tokens go to the library
NONE = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)
SLOT_BITS, PAIR_BITS = 19, 19

CLASS = np.full(256, HARD, np.uint8)
CLASS[33:127] = SYMBOL
CLASS[48:58] = DIGIT
CLASS[65:91] = CLASS[97:123] = LETTER
CLASS[IS_SPACE] = SPACE
CLASS[39] = HARD               # apostrophes may start a contraction


def prepare(tokenizer_json: str) -> dict:
    """Tables of a tokenizer file, made once on the driver: merges by pair, ids
    of single bytes, and the strings proven to encode alone as one token."""
    from tokenizers import Tokenizer

    spec, library = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    vocab = spec["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    left, right = (np.array([vocab[m[i]] for m in merges], np.uint32) for i in (0, 1))
    merged = np.array([vocab[a + b] for a, b in merges], np.int32)
    keys, ranks = np.full(1 << PAIR_BITS, 2**32 - 1, np.uint32), np.full(1 << PAIR_BITS, NONE, np.int32)
    wanted = left << np.uint32(16) | right
    for rank, (key, slot) in enumerate(zip(wanted, _pair_slot(wanted))):
        while keys[slot] != 2**32 - 1:
            slot = (slot + 1) % len(keys)
        keys[slot], ranks[slot] = key, rank
    # Bytes 33-126, 161-172 and 174-255 stand for themselves, the others for code points from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(plain, map(chr, plain)))
    letters |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    single = np.array([[vocab[letters[b] + end] for b in range(256)] for end in ("", "</w>")], np.int32)
    words = [w[:-4] for w in vocab if w.endswith("</w>") and w[:-4].isascii() and w[:-4].isalpha()]
    found = library.encode_batch_fast(words, add_special_tokens=False)
    alone = [(w, e.ids[0]) for w, e in zip(words, found) if len(e.ids) == 1]
    return {"json": tokenizer_json, "keys": keys, "ranks": ranks, "merged": merged, "single": single,
            "words": [w for w, _ in alone], "ids": np.array([i for _, i in alone], np.uint16)}


def _pair_slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint32(2654435769)) >> np.uint32(32 - PAIR_BITS)).astype(np.int64)


def pre_tokens(data: np.ndarray, bounds: np.ndarray):
    """The texts in lower case, and start, end, kind and hash of each
    pre-token in them."""
    data = LOWER[data]
    kinds = CLASS[data]
    wide = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF; all letters but two signs
    if len(wide):
        after = data[wide + 1]
        capital = (after >= 0x80) & (after < 0x9F) & (after != 0x97)
        data[wide + 1] += (capital * 32).astype(np.uint8)
        wide = wide[(after != 0x97) & (after != 0xB7)]
        kinds[wide] = kinds[wide + 1] = LETTER
    special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))
    kinds[special] = HARD
    hard = np.flatnonzero(kinds == HARD)
    new = np.ones(len(data), bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    new[bounds[:-1][bounds[:-1] < len(data)]] = True
    if len(hard):
        blank = np.flatnonzero(kinds == SPACE)
        begins = np.unique(np.concatenate([blank + 1, bounds[:-1]]))
        stops = np.unique(np.concatenate([blank, bounds[1:]]))
        begins = np.unique(begins[np.searchsorted(begins, hard, side="right") - 1])
        stops = stops[np.searchsorted(stops, begins, side="right")]
        cover = np.zeros(len(data) + 1, np.int8)
        cover[begins] += 1
        cover[stops] -= 1
        inside = np.cumsum(cover[:-1], dtype=np.int8) > 0
        new[inside] = False
        new[begins] = True
        kinds[inside] = HARD
        new[stops[stops < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    keep = kinds[starts] != SPACE
    starts, ends = starts[keep], ends[keep]
    return data, starts, ends, kinds[starts], RunHash(_CODES[data]).of(starts, ends)


class Encoder:
    """Encodes slices of texts with the tables of ``prepare``; memory is fixed
    but for the slice at hand."""

    def __init__(self, tables: dict):
        from tokenizers import Tokenizer

        self.t = tables
        self.library = Tokenizer.from_str(tables["json"])
        self.library.no_truncation()
        self.library.no_padding()
        self.keys = np.full(1 << SLOT_BITS, EMPTY, np.uint64)
        self.counts = np.zeros(1 << SLOT_BITS, np.uint8)
        self.ids = np.zeros((1 << SLOT_BITS, WIDTH), np.uint16)
        data = np.frombuffer("".join(tables["words"]).encode(), np.uint8)
        ends = np.cumsum([len(w) for w in tables["words"]], dtype=np.int64)
        hashes = RunHash(_CODES[data]).of(np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)
        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        self.keys[slots], self.counts[slots], self.ids[slots, 0] = hashes, 1, tables["ids"]
        self.proven = self.keys != EMPTY

    def encode(self, data: np.ndarray, bounds: np.ndarray, want_ids: bool = True):
        """Ids of all rows in order (None unless wanted), the offset of each
        row in them, and hash and row of each pre-token."""
        if not len(data):
            nothing = np.zeros(len(bounds), np.int64)
            return np.zeros(0, np.uint32), nothing, np.zeros(0, np.uint64), nothing
        raw, (data, starts, ends, kinds, hashes) = data, pre_tokens(data, bounds)
        pieces = []
        by_library = (kinds == HARD) | (ends - starts > LONGEST)
        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        counts = self.counts[slots].astype(np.int64)
        known = (self.keys[slots] == hashes) & ~by_library
        ids = self.ids[slots] if want_ids else None
        missing = np.flatnonzero(~known & ~by_library)
        if len(missing):
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            number, found = self._merge(data, starts[first], ends[first])
            counts[missing] = number[back]
            if want_ids:
                ids[missing] = found[back, :WIDTH]
                pieces += [(i, found[b, :number[b]]) for i, b in zip(missing, back) if number[b] > WIDTH]
            store = (number <= WIDTH) & ~self.proven[slots[first]]
            at = slots[first][store]
            # A slot wanted by two pre-tokens must get all its parts from one of them.
            at, one = np.unique(at, return_index=True)
            self.keys[at], self.counts[at] = hashes[first][store][one], number[store][one]
            self.ids[at] = found[store, :WIDTH][one]
        rest = np.flatnonzero(by_library)
        if len(rest):
            texts = [raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[rest], ends[rest])]
            distinct = list(dict.fromkeys(texts))
            encoded = dict(zip(distinct, (e.ids for e in self.library.encode_batch_fast(distinct, add_special_tokens=False))))
            counts[rest] = [len(encoded[x]) for x in texts]
            pieces += [(i, encoded[x]) for i, x in zip(rest, texts)]
        rows = np.searchsorted(starts, bounds)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = None
        if want_ids:
            out = np.zeros(offsets[-1], np.uint32)
            plain = counts.copy()
            if pieces:
                plain[[i for i, _ in pieces]] = 0
            chosen = np.arange(WIDTH) < plain[:, None]
            if pieces:
                place = np.ones(len(out), bool)
                for i, values in pieces:
                    out[offsets[i]:offsets[i + 1]] = values
                    place[offsets[i]:offsets[i + 1]] = False
                out[place] = ids[chosen]
            else:
                out[:] = ids[chosen]
        return out, offsets[rows], hashes, rows

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; NONE where there is none."""
        keys = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
        slots = _pair_slot(keys)
        have, out = self.t["keys"][slots], self.t["ranks"][slots]
        open_ = (have != keys) & (have != 2**32 - 1)
        out[have != keys] = NONE
        while open_.any():
            at = np.nonzero(open_)
            slots[at] = (slots[at] + 1) % len(self.t["keys"])
            have = self.t["keys"][slots[at]]
            out[at] = np.where(have == keys[at], self.t["ranks"][slots[at]], NONE)
            open_[at] = (have != keys[at]) & (have != 2**32 - 1)
        out[(left < 0) | (right < 0)] = NONE
        return out

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Merge distinct pre-tokens: the best-ranked pair first, the leftmost
        of equals, one at a time in each, all pre-tokens together."""
        lengths = ends - starts
        number, out = np.zeros(len(starts), np.int64), np.full((len(starts), LONGEST), 0, np.uint16)
        low = 0
        for width in (4, 8, 12, 16, 24, LONGEST):
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            if not len(rows):
                continue
            columns = np.arange(width)
            at = starts[rows, None] + columns
            used = columns < lengths[rows, None]
            symbols = np.where(used, self.t["single"][0][data[np.minimum(at, len(data) - 1)]], -1)
            lines = np.arange(len(rows))
            final = lengths[rows] - 1
            symbols[lines, final] = self.t["single"][1][data[starts[rows] + final]]
            ranks = np.full(symbols.shape, NONE, np.int32)
            ranks[:, :-1] = self._ranks(symbols[:, :-1], symbols[:, 1:])
            while len(rows):
                lines = np.arange(len(rows))
                place = ranks.argmin(1)
                best = ranks[lines, place]
                done = best == NONE
                if done.any():
                    number[rows[done]] = (symbols[done] >= 0).sum(1)
                    out[rows[done], :width] = np.maximum(symbols[done], 0)
                    go = ~done
                    rows, symbols, ranks, place, best = rows[go], symbols[go], ranks[go], place[go], best[go]
                    lines = lines[:len(rows)]
                    if not len(rows):
                        break
                source = np.minimum(columns + (columns > place[:, None]), width - 1)
                symbols, ranks = np.take_along_axis(symbols, source, 1), np.take_along_axis(ranks, source, 1)
                symbols[:, -1], ranks[:, -1] = -1, NONE
                symbols[lines, place] = self.t["merged"][best]
                after = np.minimum(place + 1, width - 1)
                ranks[lines, place] = self._ranks(symbols[lines, place], np.where(place + 1 < width, symbols[lines, after], -1))
                inner = place > 0
                ranks[lines[inner], place[inner] - 1] = self._ranks(symbols[lines[inner], place[inner] - 1], symbols[lines[inner], place[inner]])
        return number, out


_ready: dict[str, Encoder] = {}


def encoder_of(tables: dict) -> Encoder:
    """This worker's encoder for the tables; built on first use."""
    if tables["json"] not in _ready:
        _ready.clear()
        _ready[tables["json"]] = Encoder(tables)
    return _ready[tables["json"]]
