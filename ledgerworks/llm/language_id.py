"""Language identification with one bit-sliced Bloom filter over character n-grams.

A row of the filter holds one bit for each language. The rows of an n-gram's hashes, joined with AND,
are the mask of all languages whose common n-grams include it. A document's language is the one whose
bit is set most often, less what false positives of its filter would set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import id_and_text, mixed, slices, store, unlisted

NO_LETTER = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageOptions:
    #: Characters of an n-gram.
    sizes: tuple[int, ...] = (2, 4)
    #: An n-gram is common in a language if it makes at least this share of its n-grams, so a
    #: language has at most 1 / min_share of each size, whatever the corpus.
    min_share: float = 2e-5
    #: ... and is common there rather than rare: at least this part of its highest share in any language.
    min_ratio: float = 0.4
    #: About how many labelled documents of each language are learnt from.
    training_rows: int = 3000
    #: Rows of the filter, as a power of two, and hashes of an n-gram.
    filter_bits: int = 20
    hashes: int = 3


def _ngrams(texts: list[str], sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, hashes of the n-grams inside the texts, and the text of each.

    Runs of characters other than letters count as one space.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
    owner = np.repeat(np.arange(len(texts)), lengths)[:len(codes)]
    letter = (codes >= 0x61) & (codes <= 0x7A) | (codes >= 0xAA)
    kept = letter | np.concatenate(([False], letter[:-1]))
    codes, owner = np.where(letter, codes, 0x20)[kept].astype(np.uint64), owner[kept]
    for n in sizes:
        if len(codes) < n:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
            continue
        last = len(codes) - n + 1
        key = codes[:last].copy()
        for i in range(1, n):
            key = key * np.uint64(0x100000001B3) + codes[i:i + last]
        inside = owner[:last] == owner[n - 1:]
        yield mixed(key[inside] * np.uint64(31) + np.uint64(n)), owner[:last][inside]


class LanguageFilter:
    """The bit-sliced filter and what it takes to read languages off it."""

    def __init__(self, options: LanguageOptions, grams: dict[str, np.ndarray]):
        self.options, self.languages = options, sorted(grams)
        width = max(1, -(-len(grams) // 8))
        self.rows = np.zeros((1 << options.filter_bits, width), np.uint8)
        for bit, language in enumerate(self.languages):
            for row in self._places(grams[language]):
                self.rows[row, bit >> 3] |= 1 << (bit & 7)
        filled = self._bits(self.rows).mean(axis=0)
        self.false_share = filled ** options.hashes

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of each hash of the n-grams, cut from the two halves of their 64 bits."""
        low, high = grams & np.uint64(0xFFFFFFFF), grams >> np.uint64(32) | np.uint64(1)
        for i in range(self.options.hashes):
            yield (low + np.uint64(i) * high) & np.uint64((1 << self.options.filter_bits) - 1)

    def _bits(self, masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(masks, axis=1, bitorder="little")[:, :len(self.languages)]

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, how many n-grams each language holds, corrected, and how many there are."""
        found, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        every_byte = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        for grams, owner in _ngrams(texts, self.options.sizes):
            masks = None
            for row in self._places(grams):
                masks = self.rows[row] if masks is None else masks & self.rows[row]
            total += np.bincount(owner, minlength=len(texts))
            for byte in range(self.rows.shape[1]):
                seen = np.bincount(owner * 256 + masks[:, byte], minlength=len(texts) * 256).reshape(-1, 256)
                languages = slice(8 * byte, min(8 * byte + 8, len(self.languages)))
                found[:, languages] += (seen @ every_byte)[:, :languages.stop - languages.start]
        corrected = (found - total[:, None] * self.false_share) / np.maximum(1 - self.false_share, 1e-9)
        return np.maximum(corrected, 0), total


def learn_languages(labelled: DataFrame, options: LanguageOptions = LanguageOptions()) -> LanguageFilter:
    """Build the filter from documents with a known `lang`, about `training_rows` of each language."""
    labelled = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count()
    share = F.lit(options.training_rows) / F.col("count")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw < share).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for size, (grams, owner) in zip(options.sizes, _ngrams(texts, options.sizes)):
                for lang in np.unique(langs):
                    found, n = np.unique(grams[langs[owner] == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()),
                         pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "size", "gram", "n"])

    counts = store(sample.mapInArrow(counted, "lang string, size int, gram long, n long")
                   .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")), "ngram-counts")
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), ["lang", "size"]).withColumn("share", F.col("n") / F.col("total"))
    common = shares.where(F.col("share") >= options.min_share)
    highest = common.groupBy("size", "gram").agg(F.max("share").alias("highest"))
    chosen = common.join(highest, ["size", "gram"]).where(F.col("share") >= options.min_ratio * F.col("highest"))
    # At most len(sizes) / min_share n-grams of each language come to the driver.
    rows = chosen.select("lang", "gram").toPandas()
    return LanguageFilter(options, {lang: part["gram"].to_numpy(np.int64).view(np.uint64)
                                    for lang, part in rows.groupby("lang")})


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Predict the language of every whole text.

    Returns doc_id, lang_pred, score (the language's part of all corrected counts, 0 to 1) and known (the part
    of the text's n-grams that the language holds). A text that is NULL, empty or without a letter is `und`,
    with score 0. A tie goes to the language first in the alphabet. Each row of the input gives a row.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names = np.array([*model.languages, NO_LETTER], object)
            counts, total = model.counts(texts)
            lettered = np.array([LETTER.search(t) is not None for t in texts])
            best = counts.argmax(axis=1) if len(model.languages) else np.zeros(len(texts), int)
            most = counts.max(axis=1, initial=0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(names[np.where(lettered, best, -1)], pa.string()),
                pa.array(np.where(lettered, most / np.maximum(counts.sum(axis=1), 1e-9), 0.0)),
                pa.array(np.where(lettered, most / np.maximum(total, 1), 0.0)),
            ], names=["doc_id", "lang_pred", "score", "known"])

    return id_and_text(docs).mapInArrow(predicted, "doc_id long, lang_pred string, score double, known double")


def in_known_languages(docs: DataFrame, model: LanguageFilter, least_known: float = 0.2) -> DataFrame:
    """The documents written in a language of the model, with all their columns.

    Those go that have no letter, or whose language holds under `least_known` of their n-grams, as text in another language
    or script has. Rows without an id stay; rows that share an id go together if one of them goes.
    """
    found = identify_languages(docs, model)
    foreign = store(found.where((F.col("lang_pred") == NO_LETTER) | (F.col("known") < least_known)).where("doc_id is not null")
                    .select("doc_id"), "foreign")
    return unlisted(docs, foreign)
