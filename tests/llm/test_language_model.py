"""The hidden Markov model against sums over all state paths, and its use on documents."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerworks.llm.language_model import Chain, expected_counts, log_likelihoods, score_texts
from ledgerworks.llm.texts import share_package


def test_forward_recursion_sums_over_all_paths():
    chain, rng = Chain.at_random(5, 3, 1), np.random.default_rng(0)
    texts = [rng.integers(0, 5, n).astype("<u2") for n in (1, 4, 2, 4, 3)]

    def plain(text):
        return math.log10(sum(
            chain.start[path[0]] * math.prod(chain.emit[s, p] for s, p in zip(text, path))
            * math.prod(chain.move[a, b] for a, b in itertools.pairwise(path)) for path in itertools.product(range(3), repeat=len(text))))
    assert np.allclose(log_likelihoods(texts, chain), [plain(t) for t in texts])
    start, moves, emitted, likelihood = expected_counts(texts, chain, np.ones(len(texts), bool))
    assert math.isclose(likelihood / math.log(10), sum(map(plain, texts)))
    assert np.allclose([start.sum(), moves.sum(), emitted.sum()], [5, 9, 14])


def test_scores_of_small_documents(spark):
    share_package(spark)
    texts = ["The cat sat", "the cat", None, "", "a dog", "unseen words here", "the the the"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 7 == 5).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 5 for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_it_beats_single_words_on_held_out_documents(spark, data_root):
    share_package(spark)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    sums = score_texts(docs, F.col("doc_id") % 10 == 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
    assert score_texts(docs.limit(0), F.col("doc_id") % 10 == 0).count() == 0
