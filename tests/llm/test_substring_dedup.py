"""Repeated passages against a dictionary of all word runs. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from ledgerworks.llm import substring_dedup
from ledgerworks.llm.substring_dedup import SuffixAutomaton, without_repeated_passages
from ledgerworks.llm.texts import share_package

SCHEMA = "doc_id long, text string, home string, part int, spans string"


def plain(rows, least):
    words = [(i, re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - least + 1):
            run = tuple(w[k:k + least])
            first[run] = min(first.get(run, i), i) if i is not None else first.get(run, 1 << 60)
    for i, w in words:
        gone = [False] * len(w)
        for k in range(len(w) - least + 1):
            if i is not None and first[tuple(w[k:k + least])] < i:
                gone[k:k + least] = [True] * least
        yield i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)


def texts(seed):
    """Texts of shared passages with different or equal words around them, near copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É,", "é"]
    def some(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    passages = [some(rng.randint(40, 90)) for _ in range(12)] + [["same"] * 130]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (None, " ".join(passages[0] * 2)), (None, " ".join(passages[0] * 2))]
    for i in range(5, 260):
        parts = [some(rng.choice([0, 3, 12, 60]))]
        for _ in range(rng.randint(1, 3)):
            passage = rng.choice(passages[:3] if i % 2 else passages)
            cut = rng.choice([0, 0, 0, 5, 20])
            parts += [passage[cut:], some(rng.choice([0, 1, 2, 40]))]
        words = [w for p in parts for w in p]
        for _ in range(rng.choice([0, 0, 1])):
            words[rng.randrange(len(words))] = "edit"
        rows.append((i, rng.choice(["  ", "\n", " "]).join(words)))
    return rows + rows[-40:] + [(300, rows[-1][1]), (300, rows[-2][1])]


@pytest.mark.parametrize("least, hot", [(50, False), (50, True), (4, False)])
def test_removed_words_match_all_windows(spark, monkeypatch, least, hot):
    share_package(spark)
    if hot:
        monkeypatch.setattr(substring_dedup, "TASK_STRETCHES", 7)
    rows = texts(least)
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(3)
    found = without_repeated_passages(docs, least)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain(rows, least)))


def test_long_texts_fill_several_automata(spark):
    share_package(spark)
    words = [f"w{i}" for i in range(80_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[500:70_000])), (3, "x " * 90 + " ".join(words[39_970:40_030])), (4, "y " * 90_000)]
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (80_000, 0), 2: (69_500, 69_500), 3: (150, 60), 4: (90_000, 0)}


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_automaton_finds_every_run():
    rng = random.Random(2)
    for _ in range(200):
        known, text = ([rng.choice("abc") for _ in range(rng.randint(0, 40))] for _ in range(2))
        automaton = SuffixAutomaton()
        for word in known:
            automaton.add(word)
        held = {tuple(known[i:i + 4]) for i in range(len(known) - 3)}
        covered = {j for i in range(len(text) - 3) if tuple(text[i:i + 4]) in held for j in range(i, i + 4)}
        assert {j for a, b in automaton.repeats(text, 4) for j in range(a, b)} == covered
