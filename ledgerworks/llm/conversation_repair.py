"""Repair of conversations that lost, repeated or mislabelled turns, by the cheapest edits.

A sound conversation is empty, or has turns of user and assistant in pairs, after a system turn at most. Iterative-deepening A*
finds the edits that lead there: a depth-first search tries them in alphabetical order under a bound on the cost, which
rises until a path fits. States that failed keep what they are known to cost at least, so that no later search enters them in
vain. The first path that fits is the cheapest, and the first of these by its letters.

Long conversations are searched in segments, for every state in which a segment may begin and end. As each turn has exactly
one letter besides those of inserted turns, the best path of the whole is made of best paths of segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.places import numbered

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns that are searched at once.
SEGMENT = 48
#: What may follow: at the start, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that an inserted or relabelled turn takes, and the state after it.
_NEW = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
#: Edits that complete a conversation that ends in each state.
_CLOSING = ("", "II", "I", "")
#: Codes of turns: s, u, a and x for system, user, assistant and other roles, in capitals if truncated; b blank, d duplicate.
_GONE = "bd"

def _least(code: str) -> int:
    """What a turn costs at least, whatever stands around it."""
    return DELETE if code in _GONE or code.isupper() else REROLE if code == "x" else KEEP


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, entry: int = START, goal: int | None = None) -> tuple[int, str] | None:
    """Cost and letters of the best edits (Delete, Insert, Keep, Rerole) of some turns.

    They lead from the state `entry` to `goal`, or without one to a complete conversation; None if nothing leads there.
    """
    if goal == START and entry != START or goal == SYSTEM and entry != SYSTEM and (entry != START or not set("sS") & set(codes)):
        return None
    n = len(codes)
    known = [[0] * 4 for _ in range(n + 1)]
    for row in range(n - 1, -1, -1):
        known[row] = [known[row + 1][0] + _least(codes[row])] * 4
    path: list[str] = []

    def fits(row: int, state: int, budget: int) -> bool:
        if known[row][state] > budget:
            return False
        if row == n:
            if goal is None:
                if INSERT * len(_CLOSING[state]) <= budget:
                    path.append(_CLOSING[state])
                    return True
                known[row][state] = INSERT * len(_CLOSING[state])
                return False
            known[row][state] = 0 if state == goal else 1 << 30
            return state == goal
        code = codes[row]
        edits = [("D", DELETE, row + 1, state), ("I", INSERT, row, _NEW[state][1])]
        if code not in _GONE:
            extra = TRUNCATED if code.isupper() else 0
            if code.lower() in _NEXT[state]:
                edits.append(("K", KEEP + extra, row + 1, _NEXT[state][code.lower()]))
            edits.append(("R", REROLE + extra, row + 1, _NEW[state][1]))
        for letter, cost, to, after in edits:
            path.append(letter)
            if cost <= budget and fits(to, after, budget - cost):
                return True
            path.pop()
        known[row][state] = max(budget + 1, min(cost + known[to][after] for _, cost, to, after in edits))
        return False

    bound = known[0][entry]
    while not fits(0, entry, bound):
        bound = known[0][entry]
    return bound, "".join(path)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment the best edits between every two states; a conversation of one segment only needs one search."""
    for batch in batches:
        found = []
        for segment, codes in zip(batch.column("segment").to_pylist(), batch.column("codes").to_pylist()):
            if segment == 0 and len(codes) < SEGMENT:
                found.append([(START, None, *cheapest_edits(codes))])
                continue
            found.append([(entry, goal, *best) for entry in ((START,) if segment == 0 else range(4)) for goal in range(4)
                          if (best := cheapest_edits(codes, entry, goal))])
        fields = ["entry", "goal", "cost", "edits"]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("segment"), batch.column("codes"), pa.array(
            [[dict(zip(fields, option)) for option in options] for options in found],
            pa.list_(pa.struct([("entry", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))],
            names=["conv_id", "segment", "codes", "options"])


class _Conversation:
    """One conversation as its segments and then its turns pass by, in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.counts = [0, 0, 0]
        # Per state the cost so far, the rank of the edits among those of all states, and the edits as a chain.
        self.best: dict[int | None, tuple[int, int, tuple | None]] = {START: (0, 0, None)}
        self.audit: str | None = None
        self.cost = self.illegal = self.row = self.place = self.turns = self.written = 0
        self.first_turn = self.turn = self.initial = None
        self.state = START
        self.hash, self.started = hashlib.sha256(), False

    def add_segment(self, codes: str, options: list[dict]) -> None:
        for kind, letters in enumerate(("b", "d", "SUAX")):
            self.counts[kind] += sum(map(codes.count, letters))
        found: dict[int | None, tuple] = {}
        for o in options:
            if o["entry"] in self.best:
                cost, rank, chain = self.best[o["entry"]]
                # Edits that lead to different states differ before either ends, so their ranks decide between equal costs.
                one = (cost + o["cost"], rank, o["edits"], chain)
                if o["goal"] not in found or one[:2] < found[o["goal"]][:2]:
                    found[o["goal"]] = one
        order = sorted(found, key=lambda state: found[state][1:3])
        self.best = {state: (found[state][0], rank, (found[state][3], found[state][2])) for rank, state in enumerate(order)}

    def decide(self) -> None:
        closed = [(cost + INSERT * len(end), rank, end, chain) for state, (cost, rank, chain) in self.best.items()
                  for end in ["" if state is None else _CLOSING[state]]]
        self.cost, _, end, chain = min(closed, key=lambda c: c[:2])
        edits = [end]
        while chain:
            chain, piece = chain
            edits.append(piece)
        self.audit = "".join(reversed(edits))

    def _inserted(self) -> Iterator[tuple[str, str]]:
        while self.place < len(self.audit) and self.audit[self.place] == "I":
            role, self.state = _NEW[self.state]
            self.place += 1
            yield role, ""

    def add_turn(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str]]:
        """Take one more turn and give the repaired turns that it leads to."""
        if self.audit is None:
            self.decide()
        if self.row and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        self.row += 1
        if turn is not None and turn != self.turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turn, self.turns = turn, self.turns + 1
        yield from self._inserted()
        edit = self.audit[self.place]
        self.place += 1
        if edit == "R":
            role, self.state = _NEW[self.state]
        elif edit == "K":
            self.state = _NEXT[self.state][role[:1]]
        if edit != "D":
            yield role, text

    def end(self) -> Iterator[tuple[str, str]]:
        yield from self._inserted()

    def write(self, turns: Iterator[tuple[str, str]]) -> None:
        for role, text in turns:
            self.hash.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
            self.started = True

    def report(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, *self.counts, self.illegal, self.cost, self.audit, self.hash.hexdigest())


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[tuple[str, str]], bool]]:
    """Each conversation again and again, with the next repaired turns and whether they are the last."""
    now = None
    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now.conv_id:
                if now is not None:
                    yield now, now.end(), True
                now = _Conversation(row["conv_id"])
            if row["options"] is not None:
                now.add_segment(row["codes"], row["options"])
            else:
                yield now, now.add_turn(row["turn"], row["role"], row["text"]), False
    if now is not None:
        yield now, now.end(), True


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conversation, turns, complete in _passing(batches):
            conversation.write(turns)
            if complete:
                yield conversation.report()
    yield from _batches(rows(), ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"],
                        [pa.int64()] * 7 + [pa.string()] * 2)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conversation, turns, _ in _passing(batches):
            for role, text in turns:
                yield conversation.conv_id, conversation.written, role, text
                conversation.written += 1
    yield from _batches(rows(), ["conv_id", "turn", "role", "text"], [pa.int64()] * 2 + [pa.string()] * 2)


def _streams(conversations: DataFrame) -> DataFrame:
    """Per conversation first the best edits of its segments and then its turns, each in order and never held as a whole."""
    blank = F.lit(" ")
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"),
                                 F.coalesce("text", blank).alias("text")).withColumn("text_key", F.sha2("text", 256))
    initial = F.left("role", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(
        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), code).otherwise(F.upper(code))
    placed = numbered(turns.select("conv_id", "turn", "role", "text_key", code.alias("code")), ["conv_id"], ["turn", "role"], "turns",
                      ties=("text_key",))
    told = ["conv_id", "role", "text_key"]
    first = placed.groupBy(*told).agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *(F.col(c).alias(f"{c}_told") for c in told), "first_place")
    again = F.coalesce((F.col("place") > F.col("first_place")) & (F.col("code") != "b"), F.lit(False))
    coded = placed.join(first, [F.col(c).eqNullSafe(F.col(f"{c}_told")) for c in told], "left").select(
        "conv_id", "place", F.when(again, "d").otherwise(F.col("code")).alias("code"))
    segments = coded.groupBy("conv_id", F.floor(F.col("place") / SEGMENT).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("place", "code"))).alias("rows")).select(
        "conv_id", "segment", F.array_join("rows.code", "").alias("codes"))
    options = "options array<struct<entry:int,goal:int,cost:bigint,edits:string>>"
    searched = segments.mapInArrow(_searched, f"conv_id long, segment long, codes string, {options}")
    order = ["conv_id", "segment", "turn", "role", "text_key"]
    return searched.unionByName(turns, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("segment").asc_nulls_last(), *order[2:]).drop("text_key")


def conversation_faults(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest repair.

    Turns follow each other by `turn` (NULL first), then by role and by digest of the text; a NULL role or text counts as one
    space. A turn is blank without anything but white space, else duplicate if the conversation had its role and text before,
    else truncated unless it ends with a full stop, an exclamation or a question mark. Blank and duplicate turns have to
    go. Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles can't
    follow each other), cost and audit (the edits' initials: Delete, Insert, Keep, Rerole) and repaired_sha256 (of the repaired
    `role:text`, joined by line feeds). Rows without a conversation id form one conversation. An empty table has none. Other columns
    are ignored.
    """
    return _streams(conversations).mapInArrow(_reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                                        "cost long, audit string, repaired_sha256 string")


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) that the edits of `conversation_faults` lead to, numbered from 0."""
    return _streams(conversations).mapInArrow(_repaired, "conv_id long, turn long, role string, text string")
