"""Token files: ids of whole corpora in as few bits as the vocabulary needs.

A file set is a Parquet folder. Each row is a block of whole documents in ascending doc_id order: `ids` holds their
token ids, each in `bits` bits, and `doc_ids` and `ends` say where each document ends. `shard` and
`start` order the blocks, so any id is found from its position without reading what lies before it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.llm.bpe import Numbered, loaded, tokenizer_text
from ledgerworks.llm.texts import gathered, id_and_text, slices

LETTERS, SYMBOLS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", r"!-&(-@\[-`{-~"
#: Runs of Latin letters or of ASCII symbols, between which a token always ends. An apostrophe belongs to
#: neither, as it may start a token such as 's; words with other characters are encoded as they are.
RUNS = re.compile(f"[{LETTERS}]+|[{SYMBOLS}]+")
LETTER_RUN = re.compile(f"[{LETTERS}]+")
OTHER = re.compile(rf"[^\s{LETTERS}{SYMBOLS}]")
#: Whole words with other characters, and the runs of all other words.
PARTS = re.compile(rf"(?<!\S)[{LETTERS}{SYMBOLS}]*+{OTHER.pattern}\S*|{RUNS.pattern}")
#: Words whose ids a task keeps; beyond that it starts afresh.
CACHED_WORDS = 300_000
SCHEMA = "shard int, start long, n_tokens long, bits int, doc_ids binary, ends binary, ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest `bits` bits of every id, without gaps, lowest bit first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids `start` to `start + count`, read from their own bytes alone."""
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8)[first:-(-(start + count) * bits // 8)]
    raw = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        raw[:, :bits // 8] = data.reshape(count, bits // 8)
    else:
        skip = start * bits - first * 8
        held = np.unpackbits(data, bitorder="little")[skip:skip + count * bits].reshape(count, bits)
        raw[:] = np.packbits(np.pad(held, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little")
    return raw.view("<u4").reshape(count)


class IdLists:
    """Lists of ids for numbered strings, kept end to end."""

    def __init__(self):
        self.index = Numbered()
        self.ids, self.starts, self.counts = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.concatenate((self.starts, np.cumsum(counts) - counts + len(self.ids)))
        self.ids, self.counts = np.concatenate((self.ids, ids)), np.concatenate((self.counts, counts))
        self.index.new = []

    def numbers(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(self.index.__getitem__, strings), np.int64, len(strings))

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered strings, one after another, and where each starts; the last entry is the end."""
        counts = self.counts[numbers]
        return self.ids[gathered(self.starts[numbers], counts)], np.concatenate(([0], np.cumsum(counts)))


class WordEncoder:
    """Encodes with a tokenizers file whose tokens never hold white space nor letters beside symbols.

    The library encodes each distinct run of letters or symbols once; texts are put together from these.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer
        self.definition, self.library = definition, Tokenizer.from_str(definition)
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.words = IdLists()
        suffix, vocabulary = json.loads(definition)["model"].get("end_of_word_suffix"), self.library.get_vocab(with_added_tokens=True)
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that can only end a word
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        letters = [c for c in map(chr, range(256)) if LETTER_RUN.fullmatch(c)]
        alone = [e.ids for e in self.library.encode_batch_fast(letters, add_special_tokens=False)]
        self.ends_show = all(ids and self.is_last[ids[-1]] for ids in alone) and not any(t.isalpha() for t in self.special)

    def __reduce__(self):
        return loaded, (WordEncoder, self.definition)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text starts in them."""
        if len(self.words.index) > 2 * CACHED_WORDS:
            self.words = IdLists()
        found, ends = [], [0]
        for text in texts:
            # Python also splits at these four controls; the tokenizer takes them for symbols.
            whole = any(t in text for t in self.special) or any(c in text for c in "\x1c\x1d\x1e\x1f")
            # Far fewer runs than words are distinct, as punctuation and capitals make new words of known ones.
            found += [text] if whole else PARTS.findall(text) if OTHER.search(text) else RUNS.findall(text.lower())
            ends.append(len(found))
        numbers = self.words.numbers(found)
        if new := self.words.index.new:
            plain = [self.ends_show and LETTER_RUN.fullmatch(part) is not None for part in new]
            # Runs of letters are encoded as one text, as their last tokens show where each ends.
            runs = [part for part, letters in zip(new, plain) if letters]
            ids, counts = self._encode_each([" ".join(runs[i:i + 1000]) for i in range(0, len(runs), 1000)])
            last = np.flatnonzero(self.is_last[ids])
            if len(last) == len(runs):
                more, more_counts = self._encode_each([part for part, letters in zip(new, plain) if not letters])
                sizes, starts = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
                letters = np.array(plain, bool)
                sizes[letters], sizes[~letters] = np.diff(last, prepend=-1), more_counts
                starts[letters] = np.cumsum(sizes[letters]) - sizes[letters]
                starts[~letters] = len(ids) + np.cumsum(more_counts) - more_counts
                self.words.add(np.concatenate((ids, more))[gathered(starts, sizes)], sizes)
            else:
                self.words.add(*self._encode_each(new))
        ids, at = self.words.joined(numbers)
        return ids, at[ends]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has."""
        got = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, got), np.int64, len(got))
        return np.fromiter(chain.from_iterable(got), np.int64, int(counts.sum())), counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every document, append `end_id` and write the ids to `path` in ascending doc_id order.

    `tokenizer` is the path of a tokenizers file that drops white space. A NULL or empty text is `end_id` alone.
    Rows without an id come first; rows that repeat an id follow each other; other columns are ignored.
    """
    encoder = WordEncoder(tokenizer_text(docs, tokenizer))
    bits = max(1, (max(encoder.size - 1, end_id)).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, at = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ids = np.insert(ids, at[1:], end_id)
            ends = at[1:] + np.arange(1, batch.num_rows + 1)
            doc_ids = batch.column("doc_id")
            row = [shard, start, len(ids), bits, _long_bytes(doc_ids), ends.astype("<i8").tobytes(), pack(ids, bits)]
            start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES)], names=_NAMES)

    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, SCHEMA).write.option("compression", "zstd").parquet(path))


_NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
_NO_ID = np.iinfo(np.int64).min


def _long_bytes(ids: pa.Array) -> bytes:
    return ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ids_crc32 is the checksum of its ids, end id included, as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row for each file: what lies before a shard is a running sum over few rows.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, ends = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["ends"], "<i8")
                starts = np.append(0, ends[:-1])
                raw = unpack(row["ids"], row["bits"], 0, row["n_tokens"]).tobytes()
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(starts + row["start"] + row["shard_start"]),
                     pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(F.broadcast(offsets), "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """Ids `start` to `start + count` of a file set, reading only the blocks that hold them."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    place = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total")).orderBy("shard").toPandas()
    place["first"] = place["total"].cumsum() - place["total"]
    parts = []
    for shard, total, first in place[["shard", "total", "first"]].itertuples(index=False):
        if first < start + count and first + total > start:
            near = (F.col("shard") == int(shard)) & (F.col("start") + int(first) < start + count) & (
                F.col("start") + F.col("n_tokens") + int(first) > start)
            for row in blocks.where(near).orderBy("start").select("start", "n_tokens", "bits", "ids").toLocalIterator():
                a = max(0, start - int(first) - row["start"])
                b = min(row["n_tokens"], start + count - int(first) - row["start"])
                parts.append(unpack(row["ids"], row["bits"], a, b - a))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
