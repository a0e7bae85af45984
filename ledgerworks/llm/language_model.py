"""A hidden Markov language model, trained and applied on Spark.

Frequent words are symbols of their own; all others share the symbol of their ending, below which each has its share of
the ending's count. Baum-Welch counts are summed over all partitions to train the states. The scaled forward
recursion then gives the exact likelihood of each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import LOWER, WHITE, SpanHasher, id_and_text, pieces, slices, store, text_bytes

#: Added to every count, so that unknown words have a probability.
SMOOTHING = 0.1
ENDINGS = 1024
#: Tokens of the runs into which training cuts documents; scoring doesn't cut them.
RUN = 256


@dataclass(frozen=True)
class LanguageModelOptions:
    states: int = 8
    #: Share of all tokens from which a word is a symbol of its own, so there are at most 1 / symbol_share.
    symbol_share: float = 1e-4
    #: Share from which a word's count travels to the tasks: at most 1 / known_share words, 16 bytes each.
    known_share: float = 5e-7
    #: Rounds of training, each over all training documents; they end once one gains less than `least_gain` of the likelihood's logarithm.
    rounds: int = 10
    least_gain: float = 5e-4
    seed: int = 11


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each word, and per text the index of its first word."""
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = pieces(data, offsets, WHITE)
    ending = np.zeros(len(starts), np.int64)
    for back in (1, 2, 3):
        ending = ending * 257 + np.where(ends - back >= starts, data[ends - back], 256)
    return SpanHasher(data).spans(starts, ends).view(np.int64), ending % 65521 % ENDINGS, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, summed within the task as far as memory allows."""
    words, endings, counts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings), pa.array(counts)], names=["word", "ending", "n"])

    for batch in slices(batches):
        word, ending, _ = _tokens(batch)
        found, at, n = np.unique(word, return_index=True, return_counts=True)
        words, back, first = (lambda u: (u[0], u[2], u[1]))(
            np.unique(np.concatenate((words, found)), return_index=True, return_inverse=True))
        endings = np.concatenate((endings, ending[at]))[first]
        counts = np.bincount(back, np.concatenate((counts, n)), len(words)).astype(np.int64)
        if len(words) > 1_000_000:
            yield rows()
            words, endings, counts = (x[:0] for x in (words, endings, counts))
    yield rows()


@dataclass(frozen=True)
class Lexicon:
    """Counts of the frequent words and of what shares a symbol."""
    words: np.ndarray          # hashes of known words, sorted
    counts: np.ndarray
    symbols: np.ndarray        # symbol of each known word, or -1
    ending_logs: np.ndarray    # log10 of each ending's smoothed count
    tokens: int                # all training tokens, ends included
    distinct: int
    documents: int

    @property
    def size(self) -> int:
        """Symbols: the endings, the end of a text, and frequent words."""
        return ENDINGS + 1 + int((self.symbols >= 0).sum())


def _lexicon(counts: DataFrame, documents: int, options: LanguageModelOptions) -> Lexicon:
    totals = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, distinct = (totals["n"] or 0) + documents, totals["v"] + (documents > 0)
    known = counts.where(F.col("n") >= options.known_share * tokens).select("word", "n").toPandas().sort_values("word")
    words, n = known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    own = n >= options.symbol_share * tokens
    symbols = np.where(own, ENDINGS + np.cumsum(own), -1)
    shared = np.zeros((ENDINGS, 2))
    for row in counts.where(F.col("n") < options.symbol_share * tokens).groupBy("ending").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():  # a row for each ending
        shared[row["ending"]] = row["n"], row["v"]
    return Lexicon(words, n, symbols, np.log10(shared[:, 0] + SMOOTHING * (shared[:, 1] + 1)), tokens, distinct, documents)


def _encode(lexicon: Lexicon):
    """Symbols of every text, what its known words add to the scores, and its other words."""
    end = ENDINGS
    end_log = np.log10(lexicon.documents + SMOOTHING)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, ending, first = _tokens(batch)
            at = np.searchsorted(lexicon.words, word)
            at[at == len(lexicon.words)] = 0
            known = lexicon.words[at] == word if len(lexicon.words) else np.zeros(len(word), bool)
            log, symbol = np.zeros(len(word)), np.full(len(word), -1)
            log[known], symbol[known] = np.log10(lexicon.counts[at[known]] + SMOOTHING), lexicon.symbols[at[known]]
            own = symbol >= 0
            within = np.where(own, 0.0, log - lexicon.ending_logs[ending])
            symbols = np.insert(np.where(own, symbol, ending), first[1:], end).astype("<u2").tobytes()
            cuts = (2 * (first + np.arange(len(first)))).tolist()
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[first]) for x in (log, within, known)]
            others = np.concatenate(([0], np.cumsum(~known)))[first]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first) + 1),
                pa.array(sums[2].astype(np.int64) + (lexicon.documents > 0)), pa.array(sums[0] + end_log), pa.array(sums[1]),
                pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(word[~known])),
                pa.array([symbols[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=["doc_id", "held_out", "n_tokens", "n_known", "log", "within", "others", "symbols"])
    return encode


@dataclass(frozen=True)
class Chain:
    """Start, transition and emission probabilities of the hidden states."""
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # (symbols, states)

    @staticmethod
    def at_random(size: int, states: int, seed: int) -> Chain:
        rng = np.random.default_rng(seed)
        emit = rng.random((size, states)) + 0.5
        move = np.full((states, states), 0.1 / max(1, states - 1)) if states > 1 else np.ones((1, 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return Chain(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _by_length(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequences side by side, longest first: the order, where each starts, the symbols, and how many reach each step."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    reach = len(texts) - np.cumsum(np.bincount(lengths, minlength=lengths.max(initial=0) + 1))[:-1]
    return order, starts, np.concatenate([*texts, np.zeros(0, "<u2")]).astype(np.int64), reach


def log_likelihoods(texts: list[np.ndarray], chain: Chain) -> np.ndarray:
    """log10 probability of each symbol sequence, by the scaled forward recursion."""
    order, starts, symbols, reach = _by_length(texts)
    total, ahead = np.zeros(len(texts)), np.broadcast_to(chain.start, (len(texts), len(chain.start)))
    for step, n in enumerate(reach):
        now = (ahead[:n] if step == 0 else ahead[:n] @ chain.move) * chain.emit[symbols[starts[:n] + step]]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        ahead = now / scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(texts: list[np.ndarray], chain: Chain, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch: expected starts, moves and emissions of the states over the sequences, and their log likelihood.

    `whole` tells which sequences begin a text. The others go on from the states' long-run shares and count no start.
    """
    order, starts, symbols, reach = _by_length(texts)
    states = len(chain.start)
    begin = np.where(whole[order][:, None], chain.start, np.linalg.matrix_power(chain.move, 64)[0])
    forward, likely, scales = [], [], []
    for step, n in enumerate(reach):
        likely.append(chain.emit[symbols[starts[:n] + step]])
        now = (begin if step == 0 else forward[-1][:n] @ chain.move) * likely[-1]
        scales.append(now.sum(axis=1, keepdims=True))
        forward.append(now / scales[-1])
    moves, emitted = np.zeros((states, states)), np.zeros((len(symbols), states))
    after = np.zeros((0, states))
    for step in range(len(reach) - 1, -1, -1):
        n, further = reach[step], len(after)
        behind = np.ones((n, states))
        if further:
            onward = likely[step + 1] * after / scales[step + 1]
            moves += forward[step][:further].T @ onward
            behind[:further] = onward @ chain.move.T
        emitted[starts[:n] + step] = forward[step] * behind
        after = behind
    counts = np.stack([np.bincount(symbols, emitted[:, s], len(chain.emit)) for s in range(states)], axis=1)
    return emitted[starts[whole[order]]].sum(axis=0), moves * chain.move, counts, float(sum(np.log(s).sum() for s in scales))


def _improved(rows: DataFrame, chain: Chain) -> tuple[Chain, float]:
    """One round of Baum-Welch over all rows, and the log likelihood before it; tasks send a row for each symbol, state and start."""
    states, size = len(chain.start), len(chain.emit)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + states + 2, states))
        for batch in slices(batches, "symbols", 1 << 20):
            runs = [(s[i:i + RUN], i == 0) for s in (np.frombuffer(b, "<u2") for b in batch.column("symbols").to_pylist())
                    for i in range(0, len(s), RUN)]
            start, moves, emitted, likelihood = expected_counts([r for r, _ in runs], chain, np.array([w for _, w in runs], bool))
            total += np.vstack((emitted, moves, start, np.full(states, likelihood)))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, s]) for s in range(states))],
                                         names=["place", *(f"s{s}" for s in range(states))])

    columns = [f"s{s}" for s in range(states)]
    sums = rows.select("symbols").mapInArrow(expect, "place long, " + ", ".join(f"{c} double" for c in columns))
    total = np.zeros((size + states + 2, states))
    # One row for each symbol comes back, however large the corpus.
    found = sums.groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    total[found["place"].to_numpy(np.int64)] = found[columns].to_numpy()
    emitted, moves, start = total[:size], total[size:size + states] + 1e-3, total[-2] + 1e-3
    common = (emitted.sum(axis=1) + 0.01) / (emitted.sum() + 0.01 * size)
    emitted = emitted + 10 * common[:, None]
    return Chain(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0)), total[-1, 0]


def score_texts(docs: DataFrame, held_out: Column, options: LanguageModelOptions = LanguageModelOptions()) -> DataFrame:
    """Train on the documents that aren't held out, and score every whole text.

    Tokens are words between white space with A to Z lower-cased, then one end. Returns doc_id, held_out, n_tokens,
    n_known (tokens that training has seen), train_tokens, base_score (log10 probability of the tokens taken singly,
    each count plus 0.1) and score (that of the whole text by the hidden Markov model). A NULL or empty text is
    its end alone. Rows without an id are held out. Each row of the input is scored, so repeated rows repeat; other
    columns are ignored. Without training documents every symbol is as likely as its smoothing.
    """
    docs = id_and_text(docs, F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = store(training.select("text").mapInArrow(_count, "word long, ending long, n long")
                   .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    lexicon = _lexicon(counts, training.count(), options)
    schema = ("doc_id long, held_out boolean, n_tokens long, n_known long, log double, within double, "
              "others array<long>, symbols binary")
    coded = store(docs.mapInArrow(_encode(lexicon), schema).withColumn("row", F.monotonically_increasing_id()), "symbols")

    chain = Chain.at_random(lexicon.size, options.states, options.seed)
    learnt = coded.where(~F.col("held_out"))
    if lexicon.documents:
        before = -np.inf
        for _ in range(options.rounds):
            chain, likelihood = _improved(learnt, chain)
            if likelihood - before < options.least_gain * abs(likelihood):
                break
            before = likelihood

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "symbols", 4 << 20):
            texts = [np.frombuffer(b, "<u2") for b in batch.column("symbols").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(log_likelihoods(texts, chain))],
                                             names=[*batch.schema.names[:-1], "hidden"])

    scored = coded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "log", "within", "symbols").mapInArrow(
        forward, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, log double, within double, hidden double")
    # Words that are rare everywhere meet their counts in a join; none of them is frequent enough to skew it.
    rare = (coded.select("row", F.explode("others").alias("word")).join(
        counts.where(F.col("n") < options.known_share * lexicon.tokens).select("word", "n"), "word", "left")
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare"), F.count("n").alias("rare_known")))
    each = float(np.log10(lexicon.tokens + SMOOTHING * (lexicon.distinct + 1)))
    rest = F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"), (F.col("log") + rest - F.col("n_tokens") * each).alias("base_score"),
        (F.col("hidden") + F.col("within") + rest).alias("score"))
