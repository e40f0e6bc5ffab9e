"""Token counts of the sections of a text, from encoding the whole text once.

Encoding sections on their own miscounts, as tokens can reach across a border.
Here each token of the whole text keeps its span, and the spans are joined with
those of the sections. A token within one section counts there; for one that
crosses a border, a rule decides: ``first`` or ``last`` of the sections it
touches, or ``most``, the one that holds most of its bytes (of equals the first).
The counts of a text's sections always add up to its tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

if TYPE_CHECKING:
    from tiktoken import Encoding

#: Splits text into the pieces that byte-pair merges stay within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[Encoding, np.ndarray]:
    """The encoding of a rank file's content, and the number of bytes of each token."""
    from tiktoken import Encoding

    tokens = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}
    size = np.zeros(max(tokens.values()) + 1, np.int64)
    size[list(tokens.values())] = [len(t) for t in tokens]
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}), size


def tokens_by_section(sizes: np.ndarray, starts: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens of each section: ``sizes`` has the bytes of each token in order, ``starts`` where sections begin."""
    end = np.cumsum(sizes)
    begin = end - sizes
    first = np.searchsorted(starts, begin, "right") - 1
    last = np.searchsorted(starts, end - 1, "right") - 1
    if rule == "last":
        first = last
    elif rule == "most":
        borders = np.append(starts, end[-1] if len(end) else 0)
        for i in np.flatnonzero(first != last):
            touched = np.arange(first[i], last[i] + 1)
            held = np.minimum(borders[touched + 1], end[i]) - np.maximum(borders[touched], begin[i])
            first[i] = touched[np.argmax(held)]
    return np.bincount(first, minlength=len(starts))


def _line_starts(text: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], ends[ends < len(text)]])


def count_section_tokens(docs: DataFrame, ranks: bytes, rule: str = "most") -> DataFrame:
    """Tokens of each line of ``docs`` (doc_id, text), where a line includes its line feed.

    ``ranks`` is the content of a tiktoken rank file. Returns one row per document:
    doc_id, n_tokens and sections, an array with the start of each line in
    characters and its tokens. Null and empty texts have no tokens and no sections.
    Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = encoding(ranks)
        for batch in batches:
            total, starts, counts = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column("text").to_pylist():
                ids = np.array(encoder.encode_ordinary(text or ""), np.int64)
                total.append(len(ids))
                if not text:
                    starts.append(starts[0])
                    continue
                data = text.encode()
                at = _line_starts(data)
                counts.append(tokens_by_section(size[ids], at, rule))
                whole = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # characters begun so far
                starts.append(whole[at] - 1)
            ends = np.cumsum([len(s) for s in starts])
            sections = pa.StructArray.from_arrays([pa.array(np.concatenate(starts)), pa.array(np.concatenate(counts))], ["start", "tokens"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sections)],
                ["doc_id", "n_tokens", "sections"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id long, n_tokens long, sections array<struct<start:bigint,tokens:bigint>>"
    )
