"""The corpus operators over the tables of a data folder, each as one query."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.bpe import encode_and_decode
from ledgerworks.llm.decontamination import find_leaks
from ledgerworks.llm.jaccard_join import near_duplicates
from ledgerworks.llm.language_id import identify_languages, learn_languages
from ledgerworks.llm.language_model import score_texts
from ledgerworks.llm.line_dedup import repeated_lines
from ledgerworks.llm.personal_data import find_personal_data
from ledgerworks.llm.substring_dedup import without_repeated_passages
from ledgerworks.llm.texts import read_table
from ledgerworks.llm.token_counts import section_token_counts
from ledgerworks.llm.token_files import read_token_files, write_token_files
from ledgerworks.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def fold(parts: int) -> Column:
    """A document's part of the corpus, from 0, by the checksum of its id; NULL without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_digests(tokens: DataFrame) -> DataFrame:
    """Encoded documents in brief, to compare them without their contents.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers), decoded_sha256 (of the
    UTF-8 text) and lossless.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sizes = ids.value_lengths().to_numpy(zero_copy_only=False)
            raw, at = ids.flatten().to_numpy().astype("<u4").tobytes(), [0, *(4 * np.cumsum(sizes, dtype=np.int64)).tolist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string()),
                batch.column("decoded_sha256"), batch.column("lossless")],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lossless"])

    return tokens.select("doc_id", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "lossless").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, lossless boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside of fold 0 of 5."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(fold(5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "known")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with its place."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return token_digests(encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files and list its documents as read back from these."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(WORD_TOKENIZER))
    return read_token_files(spark, path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document by a model learnt from all documents outside of fold 0 of 10."""
    return score_texts(read_table(spark, data_dir, "documents"), fold(10) == 0)


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return section_token_counts(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and a digest of the words that stay."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
