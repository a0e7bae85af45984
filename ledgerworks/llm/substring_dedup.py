"""Passages that repeat an earlier document, found with suffix automata.

Every repeat has a first document that holds one of its word runs. That document's shared stretches are the reference: they
go into suffix automata of bounded size, and the matching stretches of all other documents stream through these. Matching
statistics, the longest run ending at each word that the reference also has, give the maximal repeats.

The reference isn't broadcast to all documents, as that would compare everything with everything. A sample of word runs,
which includes one of every possible repeat, tells which documents have to meet which reference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import WHITE, SpanHasher, id_and_text, mixed, pieces, slices, store, text_bytes

#: Of so many neighbouring word runs, one is sampled.
SPREAD = 11
#: Words of reference in one automaton.
SHARD_WORDS = 1 << 15
#: Stretches that one task streams through an automaton; of a passage with more, each task gets a copy of its automaton.
TASK_STRETCHES = 500
_BASE = 0x9E3779B97F4A7C15


class SuffixAutomaton:
    """All runs of the words added so far; texts are kept apart by a break that matches nothing."""

    def __init__(self) -> None:
        self.moves: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def add(self, word: object) -> None:
        moves, link, length = self.moves, self.link, self.length
        new, at = len(moves), self.last
        moves.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            target = moves[at][word]
            if length[target] > length[at] + 1:
                # Shorter runs that end here have more ends than longer ones, so they get a state of their own.
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        self.last = new

    def repeats(self, words: list[str], least: int) -> list[tuple[int, int]]:
        """Spans of `words`, joined where they touch, in which every word lies in a known run of `least` words or more."""
        moves, link, length = self.moves, self.link, self.length
        at, known, spans = 0, 0, []
        for end, word in enumerate(words, 1):
            while at and word not in moves[at]:
                at = link[at]
                known = length[at]
            if word in moves[at]:
                at = moves[at][word]
                known += 1
            if known >= least:
                if spans and end - known <= spans[-1][1]:
                    spans[-1] = min(spans[-1][0], end - known), end
                else:
                    spans.append((end - known, end))
        return spans


class _Words:
    """The words of a batch of texts, and the word runs sampled from each text."""

    def __init__(self, column: pa.Array, least: int, spread: int):
        self.data, offsets = text_bytes(column)
        self.starts, self.ends, self.first = pieces(self.data, offsets, WHITE)
        hashes = SpanHasher(self.data).spans(self.starts, self.ends) if len(self.starts) else np.zeros(0, np.uint64)
        self.at, self.run = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if len(hashes) >= least:
            powers = np.full(len(hashes) + 1, _BASE, np.uint64)
            inverse = np.full(len(hashes) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
            powers[0] = inverse[0] = 1
            powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])))
            size = least - spread + 1
            runs = mixed((sums[size:] - sums[:-size]) * inverse[:len(sums) - size])
            # Of all sampled runs in a window of `least` words, the smallest stands for it, wherever the window occurs.
            chosen = np.lib.stride_tricks.sliding_window_view(runs, spread).argmin(axis=1) + np.arange(len(runs) - spread + 1)
            ends = np.repeat(self.first[1:], np.diff(self.first))[:len(chosen)]
            self.at = np.unique(chosen[np.arange(len(chosen)) + least <= ends])
            self.run = runs[self.at]
        self.cuts = np.searchsorted(self.at, self.first)

    def text(self, first: int, last: int) -> bytes:
        return b" ".join(self.data[self.starts[first]:self.ends[last - 1]].tobytes().split())


_KEY = ["doc_id", "text_hash", "start"]
_TYPES = "doc_id long, text_hash long, start long"


def _sampled(least: int, spread: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _Words(batch.column("text"), least, spread)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in _KEY), pa.ListArray.from_arrays(
                pa.array(words.cuts, pa.int32()), pa.array(words.run.view(np.int64)))], names=[*_KEY, "runs"])
    return scan


def _stretches(least: int, spread: int):
    """Stretches of each text whose sampled runs all occur first in the same document, cut to a bounded length."""
    most = SHARD_WORDS // 8

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, found = _Words(batch.column("text"), least, spread), []
            keys = list(zip(*(batch.column(k).to_pylist() for k in _KEY)))
            for row, (key, shared) in enumerate(zip(keys, batch.column("shared"))):
                homes = {s["run"]: s["home"] for s in shared.as_py()}
                low, high = int(words.first[row]), int(words.first[row + 1])
                here = slice(words.cuts[row], words.cuts[row + 1])
                met = zip(words.at[here].tolist(), words.run[here].view(np.int64).tolist())
                filled: dict[int, int] = {}
                for home, group in groupby(((homes.get(run), at) for at, run in met), key=lambda x: x[0]):
                    if home is None:
                        continue
                    places = [at for _, at in group]
                    begin, end = max(low, places[0] - spread + 1), min(high, places[-1] + least)
                    while True:
                        stop = min(end, begin + most)
                        filled[home] = filled.get(home, 0) + stop - begin
                        found.append((home, *key[:2], key[2] + begin - low, filled[home] // SHARD_WORDS if home == key[0] else 0,
                                      words.text(begin, stop)))
                        if stop == end:
                            break
                        begin = stop - least + 1
            columns = list(zip(*found)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary()).cast(pa.string())],
                                             names=["home", *_KEY, "shard", "text"])
    return scan


def _matched(least: int):
    """Repeats of each stretch, and what is left of it; stretches follow the reference that they are compared with."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, automaton = None, SuffixAutomaton()
        for batch in batches:
            found = []
            for home, shard, part, doc_id, text_hash, start, text in zip(*(batch.column(c).to_pylist() for c in (
                    "home", "shard", "part", *_KEY, "text"))):
                if (home, shard, part) != now:
                    now, automaton = (home, shard, part), SuffixAutomaton()
                words = text.split(" ")
                if doc_id == home:
                    for word in [*words, len(automaton.moves)]:
                        automaton.add(word)
                    continue
                left = 0
                for a, b in [*automaton.repeats(words, least), (len(words) + least - 1, None)]:
                    # The windows between two repeats may still repeat another document.
                    if min(a + least - 1, len(words)) - left >= least:
                        found.append((doc_id, text_hash, start + left, None, " ".join(words[left:a + least - 1])))
                    if b is not None:
                        found.append((doc_id, text_hash, start + a, start + b, None))
                        left = b - least + 1
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())],
                                             names=[*_KEY, "stop", "text"])
    return match


def _compared(texts: DataFrame, least: int, spread: int) -> DataFrame:
    """Repeats (with `stop`) and unmatched stretches (with `text`) of texts (doc_id, text_hash, start, text)."""
    sampled = store(texts.mapInArrow(_sampled(least, spread), f"{_TYPES}, runs array<long>").where("size(runs) > 0"), "word-runs")
    runs = sampled.select(*_KEY, F.explode(F.array_distinct("runs")).alias("run"))
    homes = runs.groupBy("run").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("latest")).where("home < latest")
    shared = runs.join(homes.select("run", "home"), "run").groupBy(*(F.col(k).alias(f"{k}_met") for k in _KEY)).agg(
        F.collect_list(F.struct("run", "home")).alias("shared"))
    same = [F.col(k) == F.col(f"{k}_met") for k in _KEY]
    found = store(texts.join(shared, same).select(*texts.columns, "shared").mapInArrow(
        _stretches(least, spread), f"home long, {_TYPES}, shard long, text string"), "stretches")
    large = store(found.groupBy(F.col("home").alias("large_home")).agg(
        F.max("shard").alias("shards"), F.ceil(F.count(F.lit(1)) / TASK_STRETCHES).alias("parts")).where("shards > 0 or parts > 1"), "large-references")
    dealt = found.join(large, F.col("home") == F.col("large_home"), "left").withColumn("reference", F.col("doc_id") == F.col("home"))
    parts, shards = F.coalesce("parts", F.lit(1)), F.coalesce("shards", F.lit(0))
    part = F.pmod(F.xxhash64(*_KEY), parts)
    dealt = dealt.withColumn("part", F.explode(F.when(F.col("reference"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(part)))).withColumn(
        "shard", F.explode(F.when(F.col("reference"), F.array("shard")).otherwise(F.sequence(F.lit(0), shards))))
    group = ["home", "shard", "part"]
    return store(dealt.select(*group, "reference", *_KEY, "text").repartition(*group).sortWithinPartitions(*group, F.desc("reference")).drop(
        "reference").mapInArrow(_matched(least), f"{_TYPES}, stop long, text string"), "matches")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = pieces(data, offsets, WHITE)
        sizes, removed, texts = np.diff(first), [], []
        for row, spans in enumerate(batch.column("spans")):
            a, b = int(first[row]), int(first[row + 1])
            words = data[starts[a]:ends[b - 1]].tobytes().split() if a < b else []
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans.as_py() or []:
                gone[span["start"]] += 1
                gone[span["stop"]] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            removed.append(int(gone.sum()))
            texts.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller doc_id holds, too.

    Words stand between white space (space, tab to carriage return) and are compared as they are. A word goes if it lies in a
    run of `least_words` words that starts anywhere in a document with a smaller doc_id; what such a document loses itself
    doesn't matter. Returns doc_id, n_words, n_removed and kept, the other words joined by a space. NULL and empty
    texts have no word. A row without an id repeats nothing and isn't repeated; rows that share an id don't repeat each
    other. Other columns are ignored.
    """
    docs = id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    texts = docs.where("doc_id is not null").select("doc_id", "text_hash", F.lit(0).cast("long").alias("start"), "text")
    first = _compared(texts, least_words, min(SPREAD, least_words))
    # The first document with a sampled run may lack the words around it, which others share. All windows left over are tried.
    rest = _compared(first.where("text is not null").select(*_KEY, "text"), least_words, 1)
    spans = first.unionByName(rest).where("stop is not null").groupBy(F.col("doc_id").alias("met_id"), F.col("text_hash").alias("met_hash")).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    same = (F.col("doc_id") == F.col("met_id")) & (F.col("text_hash") == F.col("met_hash"))
    return docs.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string")
