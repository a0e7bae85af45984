"""Benchmark passages inside documents, copied or lightly edited, by the q-gram lemma.

A passage of m characters that occurs with at most k edits shares at least m + 1 - q * (k + 1) q-grams with
its place in the text, all on nearby diagonals. Shared q-grams are counted in overlapping bands of
diagonals; a banded alignment then decides about the few bands that hold enough. Overlapping windows of each
benchmark text are passages too, so that excerpts are found wherever they begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import gathered, id_and_text, mixed, slices, store, unlisted


#: Places among all passages from which a q-gram is common.
COMMON = 32


@dataclass(frozen=True)
class PassageOptions:
    #: Characters of a q-gram.
    q: int = 8
    #: Edits allowed, as a part of a passage's characters; fewer where the lemma would ask for no q-gram.
    edit_rate: float = 0.08
    #: Longer benchmark texts are searched by passages of about this many letters and digits.
    passage_chars: int = 400
    #: Letters and digits of a window. One begins at least every `stride_chars`, so any excerpt of both together, about
    #: 50 words, holds a whole window.
    window_chars: int = 160
    stride_chars: int = 68
    #: Texts too short for such excerpts have smaller windows, so that four fifths of them are enough, but none
    #: below this: about 13 words in a row are hardly chance.
    least_window: int = 60
    #: Shorter benchmark texts must occur exactly, as whole words.
    edited_chars: int = 24
    #: Letters and digits of all passages that are searched for in one pass over the documents.
    block_chars: int = 2_000_000


@cache
def _folded() -> np.ndarray:
    """For each character code, its lower-case letter or digit, or 0 for what comparisons skip."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x30000):
        char = chr(code)
        if char.isalnum():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _codes(text: str) -> np.ndarray:
    return _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash for each run of q codes."""
    n = max(0, len(codes) - q + 1)
    key = np.zeros((n, *codes.shape[1:]), np.uint64)
    for i in range(q):
        key = key * np.uint64(0x100000001B3) + codes[i:i + n]
    return mixed(key)


def _windows(size: int, options: PassageOptions) -> list[tuple[int, int]]:
    """Start and end of the overlapping windows of a text of `size` letters and digits; none if it is too short."""
    width = min(options.window_chars, max(options.least_window, 3 * size // 5))
    stride = min(options.stride_chars, 4 * size // 5 - width + 1)
    if stride < 1:
        return []
    return [(start, start + width) for start in (*range(0, size - width, stride), size - width)]


class ShortTexts:
    """Benchmark texts that are searched for exactly, by their number of letters and digits."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_size = {}
        for size in sorted({len(codes) for _, codes in items}):
            codes = np.array([c for _, c in items if len(c) == size], np.uint32)
            keys = _grams(codes.T, size)[0]
            order = np.argsort(keys, kind="stable")
            self.by_size[size] = keys[order], codes[order], np.array([i for i, c in items if len(c) == size], np.int64)[order]

    def search(self, codes: np.ndarray, text_ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, start, end) of the first place of each item in each text; places count through all texts."""
        kept = np.flatnonzero(codes)
        line = codes[kept]
        owner = np.searchsorted(text_ends, kept, side="right")
        # Words part where characters were skipped, where texts do, and around characters of scripts without spaces.
        alone = (line >= 0x2E80) | (line >= 0x0E00) & (line < 0x1100)
        parted = (np.diff(kept) > 1) | (np.diff(owner) > 0) | alone[1:] | alone[:-1]
        edge = np.concatenate(([True], parted, [True]))
        for size, (keys, texts, items) in self.by_size.items():
            if len(line) < size:
                continue
            at = np.flatnonzero(edge[:len(line) - size + 1] & edge[size:])
            at = at[owner[at] == owner[at + size - 1]]
            found = _grams(line[at + np.arange(size)[:, None]], size)[0]
            low = np.searchsorted(keys, found)
            count = np.searchsorted(keys, found, side="right") - low
            item, at = gathered(low, count), np.repeat(at, count)
            same = (line[at[:, None] + np.arange(size)] == texts[item]).all(axis=1)
            item, at = item[same], at[same]
            _, first = np.unique(owner[at] * len(items) + item, return_index=True)
            for i in first:
                yield int(owner[at[i]]), int(items[item[i]]), int(kept[at[i]]), int(kept[at[i] + size - 1]) + 1


class PassageIndex:
    """q-grams of a block of benchmark passages, with where they occur."""

    def __init__(self, items: list[tuple[int, np.ndarray]], excerpts: list[bool], short: list[tuple[int, np.ndarray]],
                 options: PassageOptions):
        q, self.q = options.q, options.q
        self.short = ShortTexts(short)
        #: Whether a passage is a window; these count only where no larger passage of the item is found.
        self.excerpt = np.array(excerpts, bool)
        self.items = np.array([item for item, _ in items], np.int64)
        self.sizes = np.array([len(codes) for _, codes in items], np.int64)
        self.edits = np.minimum((options.edit_rate * self.sizes).astype(np.int64), (self.sizes - q) // q)
        self.least = self.sizes + 1 - q * (self.edits + 1)
        self.band = int(self.edits.max(initial=0)) + 1
        self.codes = np.zeros((len(items), int(self.sizes.max(initial=0))), np.uint32)
        for i, (_, codes) in enumerate(items):
            self.codes[i, :len(codes)] = codes
        grams = [_grams(codes, q) for _, codes in items]
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        counts = np.array([len(g) for g in grams], np.int64)
        passage, place = np.repeat(np.arange(len(items)), counts), gathered(np.zeros(len(items), np.int64), counts)
        # q-grams that many passages share cost most and tell least. Where the others are enough to find a passage, its common
        # ones don't count, and the lemma's bound falls by their number.
        _, which, spread = np.unique(keys, return_inverse=True, return_counts=True)
        common = spread[which] > COMMON
        left = self.least - np.bincount(passage[common], minlength=len(items))
        thinned = left >= np.maximum(1, self.least // 4)
        self.least = np.where(thinned, left, self.least)
        kept = ~(common & thinned[passage]) if len(passage) else common
        keys, passage, place = keys[kept], passage[kept], place[kept]
        order = np.argsort(keys, kind="stable")
        self.passage, self.place = passage[order], place[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of the best match of each benchmark item in each text."""
        gap = self.codes.shape[1] + 3 * self.band + self.q
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        all_codes = _codes("".join(texts))
        kept = np.flatnonzero(all_codes)
        text_ends = np.cumsum(lengths)
        owner = np.searchsorted(text_ends, kept, side="right")
        # Gaps between texts, so that no band lies in two of them.
        at = np.arange(len(kept)) + (owner + 1) * gap
        line = np.zeros(len(kept) + (len(texts) + 2) * gap, np.uint32)
        line[at] = all_codes[kept]
        source = np.zeros(len(line), np.int64)
        source[at] = kept
        grams = _grams(line, self.q)
        hits = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        found = np.searchsorted(self.keys, grams[hits])
        found[found == len(self.keys)] = 0
        same = self.keys[found] == grams[hits] if len(self.keys) else np.zeros(0, bool)
        hits, found = hits[same], found[same]
        posting = gathered(self.first[found], self.count[found])
        diagonal = np.repeat(hits, self.count[found]) - self.place[posting]
        band, passages = diagonal // self.band, len(self.items)
        keys, shared = np.unique(np.concatenate((band, band - 1)) * passages + np.tile(self.passage[posting], 2),
                                 return_counts=True)
        enough = shared >= self.least[keys % passages]
        best: dict[tuple[int, int], tuple[bool, int, int, int]] = {}
        for text, item, first, last in self.short.search(all_codes, text_ends):
            base = int(text_ends[text] - lengths[text])
            match = False, 0, first - base, last - base
            best[text, item] = min(best.get((text, item), match), match)
        keys = keys[enough]
        for i in range(0, len(keys), 4096):
            band, passage = np.divmod(keys[i:i + 4096], passages)
            edits, start, end = self._align(line, band * self.band - self.band, passage)
            for j in np.flatnonzero(edits <= self.edits[passage]):
                inside = np.flatnonzero(line[start[j]:end[j]]) + start[j]
                first, last = source[inside[0]], source[inside[-1]]
                text = int(np.searchsorted(text_ends, first, side="right"))
                base = int(text_ends[text] - lengths[text])
                key = text, int(self.items[passage[j]])
                match = bool(self.excerpt[passage[j]]), int(edits[j]), int(first) - base, int(last) - base + 1
                best[key] = min(best.get(key, match), match)
        yield from ((text, item, start, end, edits) for (text, item), (_, edits, start, end) in sorted(best.items()))

    def _align(self, line: np.ndarray, low: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, ...]:
        """Least edits between each passage and any stretch of the text on its band of diagonals.

        Column j of row i compares character i of a passage with the text at low + i + j. A cell holds
        its edits and, in the lower bits, the diagonal where its path began.
        """
        width, size = 4 * self.band, self.sizes[passage]
        column = np.arange(width)
        one = 1 << 32
        cost = np.broadcast_to(column, (len(low), width)).astype(np.int64)
        done = cost.copy()
        for i in range(int(size.max())):
            text = line[np.clip(low[:, None] + i + column, 0, len(line) - 1)]
            step = cost + one * (text != self.codes[passage, i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + one)
            cost = np.minimum.accumulate(step - one * column, axis=1) + one * column
            last = size == i + 1
            done[last] = cost[last]
        end = done.argmin(axis=1)
        best = done[np.arange(len(low)), end]
        return best >> 32, low + (best & (one - 1)), low + size + end


def _indexes(benchmark: DataFrame, options: PassageOptions) -> Iterator[PassageIndex]:
    """The benchmark, block by block, so that neither the driver nor a task holds all of it."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    block, excerpts, short, held = [], [], [], 0
    for row in rows.where("text is not null and item_id is not null").distinct().toLocalIterator():
        codes = _codes(row["text"])
        codes = codes[codes > 0]
        if not len(codes):
            continue
        if len(codes) < max(options.edited_chars, options.q):
            short.append((row["item_id"], codes))
            held += len(codes)
        else:
            whole = np.array_split(codes, -(-len(codes) // options.passage_chars))
            windows = [codes[a:b] for a, b in _windows(len(codes), options)]
            block += [(row["item_id"], part) for part in whole + windows]
            excerpts += [False] * len(whole) + [True] * len(windows)
            held += sum(map(len, whole + windows))
        if held >= options.block_chars:
            yield PassageIndex(block, excerpts, short, options)
            block, excerpts, short, held = [], [], [], 0
    if held:
        yield PassageIndex(block, excerpts, short, options)


def find_leaks(docs: DataFrame, benchmark: DataFrame, options: PassageOptions = PassageOptions()) -> DataFrame:
    """Benchmark items that occur in documents, whatever the case, white space and punctuation.

    `benchmark` has item_id and text. Returns, for each document and item found in it, doc_id, item_id, start and
    end (characters of the best match) and edits. An excerpt of about 50 words is enough, or four fifths of a shorter
    text from about 75 letters; then the match is a window within it. Texts below `edited_chars` letters and digits must
    occur exactly, as whole words. Texts that are NULL or without letters and digits match nothing. Repeated documents give repeated rows, repeated
    items don't; other columns are ignored.
    """
    docs = id_and_text(docs)
    schema = "doc_id long, item_id long, start long, end long, edits long"

    def matches(index: PassageIndex):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = list(index.search([t or "" for t in batch.column("text").to_pylist()]))
                text, *values = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 5
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(text), *values],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])
        return docs.mapInArrow(search, schema)

    found = [store(matches(index), "leaks") for index in _indexes(benchmark, options)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, options: PassageOptions = PassageOptions(), least_chars: int = 24) -> DataFrame:
    """The documents in which no benchmark item occurs, with all their columns; rows without an id stay.

    Matches of fewer than `least_chars` characters don't count, as a word or two are no leak; `find_leaks` reports them.
    """
    leaks = find_leaks(docs, benchmark, options).where((F.col("doc_id").isNotNull()) & (F.col("end") - F.col("start") >= least_chars))
    return unlisted(docs, store(leaks.select("doc_id").distinct(), "leaking"))
