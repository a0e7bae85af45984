"""Personal data: strict patterns, and more spans that boosted trees find likely.

Strict patterns with checks (octets, check digits, lengths) give spans that always stand. Loose generators
propose more, overlapping ones. Gradient-boosted trees score these by format and context. They learn from strict
spans and from the same spans rewritten in looser formats, where they stand in the text, against proposals that fail
a check. All other proposals may be personal data or not: they count against it with a small weight, so a format that
is common in the corpus for other reasons, such as dates, isn't taken for personal data. Each kind's threshold is set
where its precision reaches the target on rewritten spans and failed checks of documents held out from training. What
remains is taken best first, without overlaps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import id_and_text, slices, store

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address can only start where a run of digits does; looking elsewhere would take quadratic time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Loose patterns and the kind that each proposes.
GENERATORS = (
    (EMAIL, re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}")),
    (EMAIL, re.compile(r"\b[\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,64}){1,5}")),
    (IP, re.compile(r"(?<![0-9.])[0-9]{1,3}(?:[.:][0-9]{1,3}){3}(?![0-9])")),
    (CARD, re.compile(r"(?<![0-9])[0-9]{3,6}(?:[ .-]?[0-9]{3,6}){2,5}(?![0-9])")),
    (PHONE, re.compile(r"(?<![0-9])[+(]?[0-9]{1,4}[) ./-]{0,2}(?:[0-9(]{2,5}[) ./-]{0,2}){1,5}[0-9]{2,4}(?![0-9])")),
)
#: Looser ways to write a strict span of each kind.
REWRITES = (
    (lambda s: _spelt(s, " [at] ", " [dot] "), lambda s: _spelt(s, " (at) ", "."), lambda s: _spelt(s, "[at]", "[dot]")),
    (lambda s: s.replace(".", ":"),),
    (lambda s: ".".join(re.findall("[0-9]{1,4}", re.sub("[ -]", "", s))),),
    (lambda s: s[1:], lambda s: "00" + s[1:], lambda s: re.sub(r"^\+[0-9]+[ ().-]+", "", s), lambda s: re.sub("[ ()-]+", ".", s[1:])),
)
#: Characters around a span that its features look at.
CONTEXT = 24
#: Words before a span that hint at personal data.
CUES = frozenset("call phone tel telephone mobile fax mail email e-mail contact card visa ip address from at by".split())
SPAN = "struct<kind:int,start:int,end:int>"
PROPOSAL = "struct<kind:int,start:int,end:int,strict:boolean,good:boolean,features:array<double>>"


@dataclass(frozen=True)
class PersonalDataOptions:
    #: About how many proposals the trees learn from.
    training_rows: int = 20_000
    #: Precision that each kind must reach on rewritten spans and failed checks of held-out documents.
    precision: float = 0.98
    #: Weight, as a counterexample, of a proposal of which nothing is known.
    unknown_weight: float = 0.1
    trees: int = 10
    depth: int = 3
    seed: int = 7


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span that a strict pattern and its check accept, in order."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, EMAIL, free))
        at = text.find("@", free)
    found += [(m.start(), IP, m.end()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD_NUMBER.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _check_digit(digits):
            found.append((m.start(), CARD, m.end()))
    if "+" in text:
        found += [(m.start(), PHONE, m.end()) for m in PHONE_NUMBER.finditer(text)
                  if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _check_digit(digits: str) -> bool:
    """The Luhn check."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _spelt(address: str, at: str, dot: str) -> str:
    name, domain = address.split("@")
    return name + at + domain.replace(".", dot)


def _possible(kind: int, span: str) -> bool:
    """False if a check shows that the span can't be of its kind, however it is written."""
    digits = "".join(re.findall("[0-9]", span))
    if kind == EMAIL:
        return "." in span.rpartition("@")[2] or "dot" in span
    if kind == IP:
        return all(int(part) <= 255 for part in re.findall("[0-9]+", span))
    if kind == CARD:
        return 14 <= len(digits) <= 19 and _check_digit(digits)
    return 7 <= len(digits) <= 15


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits = sum(map(str.isdigit, span))
    words = before.split()
    groups = re.findall(r"[0-9]+", span)
    return [float(x) for x in (
        kind, len(span), digits, sum(map(str.isalpha, span)), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), max((int(g[-4:]) for g in groups), default=0), span.count("."),
        span[0] == "+", "(" in span, "@" in span, span[-1].isalnum(), bool(words) and words[-1].lower().strip(":,.") in CUES,
        before[-1:].isalnum(), text[end:end + 1].isalnum(), sum(map(str.isdigit, text[end:end + 12])), _possible(kind, span))]


def _proposal(text: str, kind: int, start: int, end: int, strict: bool, good: bool | None) -> dict:
    return {"kind": kind, "start": start, "end": end, "strict": strict, "good": good, "features": _features(text, kind, start, end)}


def _rewritten(text: str, start: int, kind: int, end: int) -> Iterator[dict]:
    """Examples of a strict span in looser formats that a generator would propose; they have no place in the text."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    for rewrite in REWRITES[kind]:
        span = rewrite(text[start:end])
        changed, a, b = before + span + after, len(before), len(before) + len(span)
        if any(k == kind and (m := pattern.search(changed, a)) and m.span() == (a, b) for k, pattern in GENERATORS):
            yield _proposal(changed, kind, a, b, False, True) | {"start": -1, "end": -1}


def _propose(text: str, strict: list[tuple[int, int, int]]) -> list[dict]:
    """Strict spans, looser examples of them, and all proposals that overlap no strict span."""
    taken = bytearray(strict and max(end for _, _, end in strict) or 0)
    for start, _, end in strict:
        taken[start:end] = b"\1" * (end - start)
    spans = {(kind, m.start(), m.end()) for kind, pattern in GENERATORS for m in pattern.finditer(text)
             if not any(taken[m.start():m.end()])}
    found = [_proposal(text, k, a, b, False, None if _possible(k, text[a:b]) else False) for k, a, b in sorted(spans)]
    found += [_proposal(text, k, a, b, True, True) for a, k, b in strict]
    return found + [example for span in strict for example in _rewritten(text, *span)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        strict, proposed = [], []
        for text in batch.column("text").to_pylist():
            found = text and ("@" in text or "[at]" in text or "(at)" in text or DIGIT.search(text))
            spans = strict_spans(text) if found else []
            strict.append([{"kind": k, "start": a, "end": b} for a, k, b in spans])
            proposed.append(_propose(text, spans) if found else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(strict, _STRICT), pa.array(proposed, _PROPOSED)],
                                         names=["doc_id", "strict", "proposed"])


DIGIT = re.compile("[0-9]")
_FIELDS = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
_STRICT = pa.list_(pa.struct(_FIELDS))
_PROPOSED = pa.list_(pa.struct([*_FIELDS, ("strict", pa.bool_()), ("good", pa.bool_()), ("features", pa.list_(pa.float64()))]))


def _score(proposals: DataFrame, options: PersonalDataOptions) -> DataFrame | None:
    """Proposals with `p`, the trees' probability, or None where there is nothing to tell apart."""
    sizes = proposals.agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good")).first()
    if not sizes["good"] or sizes["good"] == sizes["n"]:
        return None
    rows = proposals.withColumn("x", array_to_vector("features"))
    label = F.coalesce(F.col("good"), F.lit(False)).cast("double")
    weight = F.when(F.col("good").isNull(), options.unknown_weight).otherwise(1.0)
    sample = store(rows.where(~F.col("held_out")).sample(min(1.0, options.training_rows / sizes["n"]), options.seed)
                   .select("features", label.alias("y"), weight.alias("w")), "proposal-sample")
    if sample.select("y").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="x", labelCol="y", weightCol="w", maxIter=options.trees, maxDepth=options.depth, seed=options.seed)
    model = trees.fit(sample.coalesce(2).select(array_to_vector("features").alias("x"), "y", "w"))
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1]).drop(
        "x", "features", "rawPrediction", "probability", "prediction")


def _thresholds(scored: DataFrame, precision: float) -> dict[int, float]:
    """Per kind, the lowest probability, at least one half, from which on the held-out examples reach the precision."""
    examples = scored.where(F.col("held_out") & ~F.col("strict") & F.col("good").isNotNull() & (F.col("p") >= 0.5))
    bins = examples.groupBy("kind", F.floor(F.col("p") * 200).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good")).orderBy(F.desc("bin")).collect()
    lowest: dict[int, float] = {}
    for kind in {row["kind"] for row in bins}:
        held = [row for row in bins if row["kind"] == kind]  # at most 101
        n = good = 0
        for row, after in zip(held, [*held[1:], None]):
            n, good = n + row["n"], good + row["good"]
            if good >= precision * n:  # it holds down to the next examples
                lowest[kind] = (after["bin"] + 1) / 200 if after else 0.5
    return lowest


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strict spans, and the likeliest others that overlap neither these nor each other."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            strict = [(s["start"], s["kind"], s["end"]) for s in row["strict"]]
            likely = sorted(((-s["p"], s["start"], s["kind"], s["end"]) for s in row["likely"] or ()))
            taken = bytearray(max([0, *(s[-1] for s in strict + likely)])) if likely else b""
            for a, _, b in strict if likely else ():
                taken[a:b] = b"\1" * (b - a)
            spans = list(strict)
            for _, a, kind, b in likely:
                if not any(taken[a:b]):
                    taken[a:b] = b"\1" * (b - a)
                    spans.append((a, kind, b))
            written = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(s)) for s in (strict, spans)]
            out.append({"doc_id": row["doc_id"], **{f"n_{name}": sum(s[1] == k for s in strict) for k, name in enumerate(KINDS)},
                        "base_sha256": hashlib.sha256(written[0].encode()).hexdigest(), "spans": written[1]})
        yield pa.RecordBatch.from_pylist(out, schema=_RESULT)


_RESULT = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS),
                     ("base_sha256", pa.string()), ("spans", pa.string())])


def find_personal_data(docs: DataFrame, options: PersonalDataOptions = PersonalDataOptions()) -> DataFrame:
    """Spans of email addresses, IP addresses, card and phone numbers in every whole text.

    Returns doc_id, n_email, n_ip, n_card and n_phone (strict spans), base_sha256 (digest of the strict spans as
    kind:start:end, joined by commas) and spans (strict and likely ones, written likewise). Places count characters.
    A NULL or empty text has none. Each row of the input gives a row; rows that repeat an id share their likely spans
    only if their texts are equal. Without strict spans to learn from, only strict patterns count.
    """
    found = store(id_and_text(docs).mapInArrow(_scan, f"doc_id long, strict array<{SPAN}>, proposed array<{PROPOSAL}>")
                  .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    proposals = found.select("row", F.pmod(F.xxhash64("doc_id"), F.lit(5)).eqNullSafe(0).alias("held_out"),
                             F.explode("proposed").alias("s")).select("row", "held_out", "s.*")
    scored = _score(proposals, options)
    likely = F.lit(None).cast("array<struct<p:double,kind:int,start:int,end:int>>")
    rows = found.select("row", "doc_id", "strict")
    if scored is None:
        rows = rows.withColumn("likely", likely)
    else:
        scored = store(scored, "scored-proposals")
        lowest = _thresholds(scored, options.precision)
        enough = F.lit(False)
        for kind, p in lowest.items():
            enough = enough | ((F.col("kind") == kind) & (F.col("p") >= p))
        chosen = scored.where(~F.col("strict") & (F.col("start") >= 0) & enough).groupBy("row").agg(
            F.collect_list(F.struct("p", "kind", "start", "end")).alias("likely"))
        rows = rows.join(chosen, "row", "left")
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.drop("row").mapInArrow(_joined, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: str) -> str:
    """The text with each span replaced by its kind in brackets."""
    parts, last = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= last:
            parts += [text[last:int(start)], f"[{kind}]"]
        last = max(last, int(end))
    return "".join(parts) + text[last:]
