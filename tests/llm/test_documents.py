"""Operators on documents, against plain versions of the same job over small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from ledgerworks.llm import bpe, jaccard_join, language_id, line_dedup, personal_data, token_counts, token_files
from ledgerworks.llm.decontamination import find_leaks, without_leaks
from ledgerworks.llm.queries import token_digests
from ledgerworks.llm.texts import share_package
from ledgerworks.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, hash string, row int"
# Invented texts; the numbers and addresses belong to nobody.
ODD = [None, "", " \t\n", "a", "A", "é" * 3000, "word " * 5000, "x\x1cy \x85 z\n\n\nlast", "<|endoftext|> in <|endoftext|>",
       "It's 1234 ###$$ 日本語 テスト", "Mail a.b@c.example.org or +1 (222) 555-0100, 10.1.2.3", "a", "\n\nend\n"]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def session(spark):
    share_package(spark)
    return spark


@pytest.fixture()
def frame(session):
    """Documents with columns whose names the operators use for themselves, too."""
    return lambda texts: session.createDataFrame([(i, t, None, "x", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def plain_components(texts):
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: (i, len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block_rows", [40, 100_000])
def test_near_duplicates_match_all_pairs(frame, block_rows):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 120))] for _ in range(9)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    texts = list(ODD)
    for i in range(400):
        words = list(rng.choice(bases[:2] if i % 2 else bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append("  ".join(words + passage * (rng.random() < 0.1)))
    got = rows(jaccard_join.near_duplicates(frame(texts), jaccard_join.JoinOptions(block_rows=block_rows)))
    assert {i: tuple(r) for i, r in got.items()} == plain_components(texts)


def test_near_duplicates_of_a_table_delivered_twice(frame):
    texts = [" ".join(f"{name}{i}" for i in range(60)) + end for name in "abc" for end in ("", " more")]
    found = jaccard_join.near_duplicates(frame(texts).union(frame(texts))).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted(2 * [(i, i - i % 2) for i in range(len(texts))])


def test_byte_tokens_match_the_library(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    tokens = bpe.encode_and_decode(frame(ODD), path)
    encoded, got = rows(tokens), rows(token_digests(tokens))
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (encoded[i]["ids"], encoded[i]["decoded"]) == (ids, text or "")
        assert (got[i]["n_tokens"], got[i]["ids_sha256"]) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert got[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert got[i]["lossless"]


def test_section_tokens_add_up(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for rule in token_counts.CROSSING_RULES:
        found = token_counts.section_token_counts(frame(ODD), path, rule).collect()
        for i, text in enumerate(ODD):
            mine = sorted((r["section"], r["start"], r["end"], r["n_tokens"]) for r in found if r["doc_id"] == i)
            assert [(text or "")[a:b] for _, a, b, _ in mine] == ((text or "").splitlines(True) if "\x1c" not in (text or "") else
                                                                  re.findall("[^\n]*\n|[^\n]+", text)) or [""]
            assert sum(n for *_, n in mine) == len(library.encode(text or "", add_special_tokens=False).ids)


def test_token_files_read_back(session, frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, files = Tokenizer.from_file(path), scratch_path(session, "token-files-test")
    token_files.write_token_files(frame(ODD), files, path)
    got, start, everything = rows(token_files.read_token_files(session, files)), 0, []
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start, everything = start + len(ids), everything + ids
    assert token_files.read_ids(session, files, 5, 900).tolist() == everything[5:905]


def test_strict_personal_data_matches_plain_patterns():
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        doubled = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
        return (True, kind != 1 or all(int(p) < 256 for p in found.split(".")), 14 <= len(digits) <= 19 and doubled % 10 == 0,
                10 <= len(digits) <= 15)[kind]
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("ab@..12 -+()0é") for _ in range(rng.randint(0, 40)))
        want = sorted((m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, text) if valid(k, m[0]))
        assert personal_data.strict_spans(text) == want


def test_personal_data_of_odd_texts(frame):
    got = rows(personal_data.find_personal_data(frame(ODD)))
    assert len(got) == len(ODD) and got[10]["spans"].startswith("email:5:22,phone:26:43,ip:45:53")
    assert personal_data.redact(ODD[10], got[10]["spans"]) == "Mail [email] or [phone], [ip]"


def test_leaks_are_found_with_edits_and_clean_texts_stay(session, frame):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(2000)]
    passages = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(3)]
    benchmark = session.createDataFrame([*enumerate(passages), (8, None), (9, "short"), (0, passages[0])], "item_id long, text string")
    edited = passages[1].replace(passages[1].split()[5], "q", 1).upper()
    texts = [*ODD, "before " + passages[0] + " after", edited, " ".join(rng.choice(words) for _ in range(3000))]
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(frame(texts), benchmark).collect()}
    assert found == {(len(ODD), 0), (len(ODD) + 1, 1)}
    assert without_leaks(frame(texts), benchmark).count() == len(texts) - 2
    assert find_leaks(frame(texts), benchmark.limit(0)).count() == 0


def test_excerpts_and_short_benchmark_texts_are_found(session, frame):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 6))) for _ in range(3000)]
    letters = ["".join(rng.choice(words) for _ in range(n)) for n in (200, 50, 20)]
    long, middle, brief = letters[0][:800], letters[1][:200], letters[2][:80]
    benchmark = session.createDataFrame([(0, long), (1, middle), (2, brief), (3, "Kiln no. 7"), (4, "Kiln"), (5, "..."), (6, "窯七")],
                                        "item_id long, text string")
    filler = " ".join(rng.choice(words) for _ in range(300))
    cases = [(long[50:750], {0}), (long[301:530], {0}), (middle[20:180], {1}), (brief[8:72], {2}), (long[100:200], set()),
             ("the kiln, No 7!", {3, 4}), ("kilns no 7", set()), ("no 7 kiln", {4}), ("那窯七是", {6})]
    found = find_leaks(frame([f"{filler} {text} {filler}" for text, _ in cases]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, item) for i, (_, items) in enumerate(cases) for item in items}
    place = next(r for r in found if r["doc_id"] == 5 and r["item_id"] == 3)
    assert (place["start"], place["end"], place["edits"]) == (len(filler) + 5, len(filler) + 15, 0)


def test_repeated_lines_within_one_edit(frame):
    line = "the quick brown fox jumps over the lazy dog"
    texts = [line + "\nshort", "another line that is long enough here\n" + line, line.replace("fox", "fax"), line.replace("quick", "quik"),
             line.replace("brown", "red"), None, "", line.replace("dog", "dög") + "\n" + line]
    got = rows(line_dedup.repeated_lines(frame(texts)))
    assert [got[i]["repeated"] for i in range(len(texts))] == [[], [1], [0], [0], [], [], [], [0, 1]]
    cleaned = rows(line_dedup.without_lines(frame(texts), line_dedup.repeated_lines(frame(texts))))
    assert cleaned[1]["text"] == "another line that is long enough here" and cleaned[7]["text"] == "" and cleaned[5]["text"] is None


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) <= 1 and any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


def test_repeated_lines_of_any_length(frame):
    rng = random.Random(6)
    lines = ["All rights reserved.", "}", "é"]
    for size in (1, 2, 3, 9, 20, 27, 29, 31, 32, 33, 35, 36, 40):
        for _ in range(3):
            line = "".join(rng.choice("abcdefgh é日") for _ in range(size))
            at = rng.randrange(size)
            lines += [line, line[:at] + "𝄞" + line[at:], line[:at] + "x" + line[at + 1:], line[:at] + "yz" + line[at:], line]
    rng.shuffle(lines)
    lines += ["All rights reserved.", "All rights reserved"]
    texts = ["\n\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)]
    for least in (1, 20):
        got, before = rows(line_dedup.repeated_lines(frame(texts), least)), []
        for i, text in enumerate(texts):
            want = []
            for number, line in enumerate(text.split("\n")):
                if len(line.encode()) >= least:
                    if any(line == other or one_edit(line, other) for other in before):
                        want.append(number)
                    before.append(line)
            assert got[i]["repeated"] == want


def test_languages_of_held_out_documents(session, data_root):
    docs = session.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.learn_languages(docs.where("doc_id % 5 != 0"))
    held_out = docs.where("doc_id % 5 = 0 and lang is not null and text is not null")
    got = language_id.identify_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.97 * len(got)


def test_languages_of_odd_texts(session, frame):
    labelled = session.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5)], "doc_id long, text string, lang string")
    got = rows(language_id.identify_languages(frame(ODD), language_id.learn_languages(labelled)))
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {0, 1, 2}
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_rows_that_share_an_id_link_by_their_own_texts(session):
    rows = [(0, " ".join(f"a{i}" for i in range(60))), (1, " ".join(f"a{i}" for i in range(61))), (1, " ".join(f"b{i}" for i in range(60))),
            (2, " ".join(f"b{i}" for i in range(61))), (3, "c d")]
    found = jaccard_join.near_duplicates(session.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == [
        (0, 56, 0), (1, 56, 1), (1, 57, 0), (2, 57, 1), (3, 1, 3)]


def test_phrases_common_to_many_benchmark_texts():
    """Exam questions, made up for the test, that all begin alike; a text that repeats their beginning must stay cheap."""
    import tracemalloc
    from ledgerworks.llm.decontamination import PassageIndex, PassageOptions, _codes
    rng, phrase = random.Random(3), "Which of the following statements is true about "
    items = [phrase + " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(18)) for _ in range(1500)]
    codes = [c[c > 0] for c in map(_codes, items)]
    index = PassageIndex(list(enumerate(codes)), [False] * len(items), [], PassageOptions())
    tracemalloc.start()
    found = list(index.search([phrase * 1600, "x " * 50 + items[7].replace("e", "i", 3) + " y" * 50]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {f[:2] for f in found} == {(1, 7)} and peak < 300e6, peak
