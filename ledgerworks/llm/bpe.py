"""Byte-level BPE: encode with a segment tree over the ranks of adjacent pairs, and decode."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerworks.llm.texts import gathered, id_and_text, slices, text_bytes

#: What a byte-level pre-tokenizer takes as one word.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose class differs between versions of Unicode lie outside these ranges; texts that
#: hold others are cut into words by the tokenizer's own pre-tokenizer.
SETTLED = regex.compile("[^\x00-՗ -⁤₠-₿、-〩ぁ-ゖ一-鿯가-힣]")
#: Words whose ids a task keeps; beyond that it starts afresh.
CACHED_WORDS = 300_000
#: Fewer words of a length than this are merged one by one, which is faster for very long ones.
SIDE_BY_SIDE = 10
_NONE = np.iinfo(np.int64).max


def _byte_characters() -> dict[str, int]:
    """The character by which vocabulary files write each byte: itself if visible, else the next one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Numbered(dict):
    """Numbers strings in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        self.new.append(key)
        return n


@lru_cache(maxsize=2)
def loaded(kind: type, definition: str):
    """The encoder of a tokenizer file, one for all tasks of a Python worker, so that they share what it knows."""
    return kind(definition)


class ByteBpe:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizers file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        as_byte = _byte_characters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in vocab.items():
            self.tokens[i] = bytes(as_byte[c] for c in text)
        for text, i in self.special.items():
            self.tokens[i] = text.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, b in as_byte.items():
            self.byte_ids[b] = vocab[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.token_sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._definition, self._library, self._pairs = definition, None, None
        marks = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self._special = regex.compile(f"({marks})") if marks else None
        self._forget()

    def __reduce__(self):
        return loaded, (ByteBpe, self._definition)

    # --- merging -----------------------------------------------------------------------------

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or the largest integer where it can't merge."""
        key = left << 32 | right
        at = np.searchsorted(self.pair_keys, key)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        ids, counts = self.byte_ids[data], sizes.copy()
        kept = np.ones(len(data), bool)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for width in np.unique(widths[sizes > 1]):
            same = np.flatnonzero((widths == width) & (sizes > 1))
            step = max(1, (1 << 17) // int(width))
            for i in range(0, len(same), step):
                part = same[i:i + step]
                if len(part) >= SIDE_BY_SIDE:
                    self._merge_equal(int(width), part, starts, sizes, ids, kept, counts)
                    continue
                for w in part.tolist():
                    place = slice(starts[w], starts[w] + sizes[w])
                    ids[place], kept[place] = self._merge_one(int(width), ids[place])
                    counts[w] = kept[place].sum()
        return ids[kept], counts

    def _merge_one(self, width: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge one word with a segment tree like those of `_merge_equal`; returns its tokens and which of them are left."""
        if self._pairs is None:
            self._pairs = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        n, none, pairs, merged = len(ids), int(_NONE), self._pairs, self.merged
        ranks = self._rank(ids[:-1], ids[1:])
        levels = [np.full(width, _NONE)]
        levels[0][:n - 1] = np.where(ranks < _NONE, ranks * width + np.arange(n - 1), _NONE)
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]
        token, after, before = [*ids.tolist(), -1], list(range(1, n + 2)), list(range(-1, n))

        def change(i: int, value: int) -> None:
            node = width + i
            tree[node] = value
            while node > 1:
                least = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == least:
                    return
                tree[node] = least

        def pair(i: int) -> int:
            rank = pairs.get(token[i] << 32 | token[after[i]]) if after[i] < n else None
            return none if rank is None else rank * width + i

        while tree[1] < none:
            rank, i = divmod(tree[1], width)
            gone = after[i]
            token[i], token[gone], after[i] = int(merged[rank]), -1, after[gone]
            before[after[i]] = i
            change(gone, none)
            change(i, pair(i))
            if before[i] >= 0:
                change(before[i], pair(before[i]))
        left = np.array(token[:n], np.int64)
        return left, left >= 0

    def _merge_equal(self, width, chosen, starts, sizes, ids, kept, counts) -> None:
        """Merge words of at most `width` bytes side by side, each with a segment tree of its own.

        Leaf i of a tree holds rank * width + i for the pair that starts at byte i, so the root is
        the leftmost pair of the lowest rank. A merge changes three leaves and their ancestors.
        """
        n, at = len(chosen), np.arange(len(chosen))
        start, size = starts[chosen], sizes[chosen]
        place = np.arange(width)[:, None]
        held = place < size
        token = np.full((width + 1, n), -1, np.int64)
        token[:-1][held] = ids[(start + np.minimum(place, size - 1))[held]]
        after = np.broadcast_to(np.arange(1, width + 2)[:, None], (width + 1, n)).copy()
        before = after - 2
        alive = token[:-1] >= 0

        def leaf(i, w):
            right = after[i, w]
            right = np.minimum(right, width)
            rank = self._rank(token[i, w], token[right, w])
            return np.where((rank < _NONE) & (token[right, w] >= 0), rank * width + i, _NONE)

        tree = np.full((2 * width, n), _NONE, np.int64)
        i, w = np.nonzero(alive)
        tree[width + i, w] = leaf(i, w)
        for level in range(width.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[low:2 * low] = np.minimum(tree[2 * low:4 * low:2], tree[2 * low + 1:4 * low:2])
        w = at
        while True:
            w = w[tree[1, w] < _NONE]
            if not len(w):
                break
            rank, i = np.divmod(tree[1, w], width)
            gone = after[i, w]
            right = np.minimum(after[gone, w], width)
            token[i, w], alive[gone, w] = self.merged[rank], False
            after[i, w], before[right, w] = right, i
            tree[width + gone, w] = _NONE
            tree[width + i, w] = leaf(i, w)
            left = before[i, w]
            has = left >= 0
            tree[width + left[has], w[has]] = leaf(left[has], w[has])
            node = np.concatenate((i, gone, left[has])) + width
            tall = np.concatenate((w, w, w[has]))
            while node[0] > 1:
                node = node >> 1
                tree[node, tall] = np.minimum(tree[2 * node, tall], tree[2 * node + 1, tall])
        i, w = np.nonzero(held)
        ids[start[w] + i], kept[start[w] + i] = token[i, w], alive[i, w]
        counts[chosen] = alive.sum(axis=0)

    # --- whole texts -------------------------------------------------------------------------

    def _forget(self) -> None:
        self._index = Numbered()
        self._ids, self._starts, self._counts = (np.zeros(0, np.int64) for _ in range(3))

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order; joined, they are the text."""
        if self._special is not None and any(t in text for t in self.special):
            return [w for part in self._special.split(text) if part
                    for w in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not SETTLED.search(text):
            return WORD.findall(text)
        if self._library is None:
            from tokenizers import Tokenizer
            self._library = Tokenizer.from_str(self._definition)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text starts in them."""
        if len(self._index) > CACHED_WORDS:
            self._forget()
        found, ends = [], [0]
        for text in texts:
            found += self.split(text)
            ends.append(len(found))
        code = np.fromiter(map(self._index.__getitem__, found), np.int64, len(found))
        if self._index.new:
            self._learn(self._index.new)
            self._index.new = []
        counts = self._counts[code]
        total = np.concatenate(([0], np.cumsum(counts)))
        return self._ids[gathered(self._starts[code], counts)], total[ends]

    def _learn(self, words: list[str]) -> None:
        ids, counts = self.merge([b"" if w in self.special else w.encode() for w in words])
        starts = np.cumsum(counts) - counts + len(self._ids)
        special = [i for i, w in enumerate(words) if w in self.special]
        starts[special] = len(self._ids) + len(ids) + np.arange(len(special))
        counts[special] = 1
        self._ids = np.concatenate((self._ids, ids, np.array([self.special[words[i]] for i in special], np.int64)))
        self._starts, self._counts = np.concatenate((self._starts, starts)), np.concatenate((self._counts, counts))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """UTF-8 text of each run of ids; bytes that are no character become U+FFFD."""
        sizes = self.token_sizes[ids]
        data = self.token_bytes[gathered(self.token_starts[ids], sizes)].tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes)))[starts].tolist()
        return [_valid(data[a:b]) for a, b in zip(ends, ends[1:])]


def _valid(data: bytes) -> bytes:
    try:
        data.decode()
        return data
    except UnicodeDecodeError:
        return data.decode(errors="replace").encode()


def tokenizer_text(docs: DataFrame, path: str) -> str:
    """The tokenizer file, read once by the driver through Spark or from its own disk."""
    if "://" in path:
        return docs.sparkSession.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and the text decoded from them for every document.

    `tokenizer` is the path of a byte-level BPE file of the tokenizers library. Returns doc_id, ids, decoded (the
    text that the ids stand for) and lossless (the decoded text is the text). A row of the input gives a row of the result, so repeated
    rows repeat; NULL and empty texts have no tokens; other columns are ignored.
    """
    bpe = ByteBpe(tokenizer_text(docs, tokenizer))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, starts = bpe.encode(texts)
            decoded = bpe.decode(ids, starts)
            data, offsets = text_bytes(batch.column("text"))
            data, cuts = data.tobytes(), offsets.tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())),
                pa.array(decoded, pa.binary()).cast(pa.string()),
                pa.array([t == data[a:b] for t, a, b in zip(decoded, cuts, cuts[1:])], pa.bool_()),
            ], names=["doc_id", "ids", "decoded", "lossless"])

    return id_and_text(docs).mapInArrow(tokens, "doc_id long, ids array<int>, decoded string, lossless boolean")
