"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections alone would change the tokens at their edges. Here a document is encoded once, the spans
of its tokens are joined with the spans of its sections, and a token that crosses an edge goes by a rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerworks.llm.bpe import ByteBpe, tokenizer_text
from ledgerworks.llm.texts import id_and_text, slices, text_bytes

#: Which section gets a token that lies in several: the one of its first or of its last byte.
CROSSING_RULES = ("first", "last")


def section_token_counts(docs: DataFrame, tokenizer: str, crossing: str = "first") -> DataFrame:
    """Tokens of every line of every document, as encoded within the whole document.

    A section is a line with its line break. Returns doc_id, section (from 0), start and end (characters, end
    exclusive), n_tokens and n_crossing (those of n_tokens that also lie in another section). The counts of a
    document's sections add up to its tokens. A NULL or empty text has one empty section. Each row of the input
    is counted on its own, so repeated rows repeat; other columns are ignored.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")
    bpe = ByteBpe(tokenizer_text(docs, tokenizer))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            ids, _ = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            breaks = np.flatnonzero(data == 0x0A) + 1
            inner = breaks[~np.isin(breaks, offsets)]
            # A text's first section starts with the text, so that empty texts keep their place.
            starts = np.concatenate((offsets[:-1], inner))
            owner = np.concatenate((np.arange(batch.num_rows), np.searchsorted(offsets, inner, side="right") - 1))
            order = np.lexsort((starts, owner))
            starts, owner = starts[order], owner[order]
            ends = np.append(starts[1:], len(data))
            token_ends = np.cumsum(bpe.token_sizes[ids])
            token_starts = token_ends - bpe.token_sizes[ids]
            first = np.searchsorted(starts, token_starts, side="right") - 1
            last = np.searchsorted(starts, token_ends - 1, side="right") - 1
            home = first if crossing == "first" else last
            characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            first_section = np.searchsorted(owner, owner)
            base = characters[starts[first_section]]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner)), pa.array(np.arange(len(owner)) - first_section),
                pa.array(characters[starts] - base), pa.array(characters[ends] - base),
                pa.array(np.bincount(home, minlength=len(starts))),
                pa.array(np.bincount(home[first != last], minlength=len(starts))),
            ], names=["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])

    return id_and_text(docs).mapInArrow(
        counted, "doc_id long, section long, start long, end long, n_tokens long, n_crossing long")
