"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read as a protobuf message, and its normaliser, white-space
marker, pieces with scores and byte fallback are rebuilt as a tokenizers
pipeline, which encodes whole batches in several threads. ``differences`` holds
the result against the sentencepiece library; every task compares a few probe
texts before it starts, and fails if one differs. Where two ways to cut a text have
exactly the same score in a unigram model, the two libraries can choose differently.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import TYPE_CHECKING

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

MARK = "▁"
#: A character that stands for none and so occurs in no text.
NOWHERE = "\uffff"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
PROBES = ("", " ", "Two  spaces, one\ttab\nand a line.", "déjà vu, Größe, ñandú", "日本語 \U0001f9ea <s> 0x0A", "aaaaaaaa 1234567890 ...")
#: Texts are encoded in runs of about this many characters, which bounds the memory that token lists take.
RUN_CHARS = 500_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message; fixed-size values come as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at : at + size]
        at += size


def _pieces(model: bytes) -> Iterator[tuple[str, float, int]]:
    for number, value in _fields(model):
        if number == 1:
            piece = {1: b"", 2: bytes(4), 3: NORMAL} | dict(_fields(value))
            yield piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> Tokenizer:
    """The tokenizers pipeline of a SentencePiece model file's content."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    parts = dict(_fields(model))
    trained, rules = dict(_fields(parts.get(2, b""))), {3: 1, 4: 1, 5: 1} | dict(_fields(parts.get(3, b"")))
    pieces = list(_pieces(model))
    ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
    unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
    fallback = any(p[2] == BYTE for p in pieces)

    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules[4]:
        steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Replace(Regex(r"\A | \z"), "")]
    if rules[5]:
        steps.append(normalizers.Replace(" ", MARK))
    if rules[3]:
        steps.append(normalizers.Prepend(MARK if rules[5] else " "))

    if trained.get(3, UNIGRAM) == UNIGRAM:
        # control, unused and byte pieces keep their ids, but text that looks like them must not become them
        # (bytes need their names, so a score below that of any other way to write them keeps them out)
        names = [p if kind in (NORMAL, USER_DEFINED, BYTE) else f"{NOWHERE}{p}" for p, _, kind in pieces]
        worst = 10 * min(-1.0, *(s for _, s, _ in pieces))
        # a user-defined piece beats all ways to write it with others: its score is that of the best piece for each byte
        best = max((s for _, s, kind in pieces if kind == NORMAL), default=0.0)
        scores = [{BYTE: worst, USER_DEFINED: len(p.encode()) * best - 0.1}.get(kind, s) for p, s, kind in pieces]
        found = list(zip(names, scores, strict=True))
        built = Tokenizer(models.Unigram(found, unk_id=unknown, byte_fallback=fallback))
    else:
        usable = {p: s for p, s, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        merges = sorted(
            (-score, ids[piece[:i]], ids[piece[i:]], piece[:i], piece[i:])
            for piece, score in usable.items()
            for i in range(1, len(piece))
            if piece[:i] in usable and piece[i:] in usable
        )
        built = Tokenizer(
            models.BPE(ids, [m[3:] for m in merges], unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
        )
        built.add_tokens([AddedToken(p, normalized=False) for p, _, kind in pieces if kind == USER_DEFINED])
    built.normalizer = normalizers.Sequence(steps)
    back = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    built.decoder = decoders.Sequence(back + ([decoders.Strip(" ", 1, 0)] if rules[3] else []))
    return built


def encode(model: bytes, texts: Sequence[str]) -> list[list[int]]:
    """Token ids of each text."""
    return [e.ids for e in tokenizer(model).encode_batch_fast(list(texts), add_special_tokens=False)]


def decode(model: bytes, ids: Sequence[Sequence[int]]) -> list[str]:
    return tokenizer(model).decode_batch(list(ids), skip_special_tokens=False)


def differences(model: bytes, texts: Sequence[str]) -> list[str]:
    """Those texts whose ids differ from the sentencepiece library's."""
    import sentencepiece

    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = encode(model, texts)
    return [t for t, a, b in zip(texts, ids, reference.encode(list(texts)), strict=True) if a != b]


def _ready(model: bytes) -> None:
    task = TaskContext.get()
    os.environ.setdefault("RAYON_NUM_THREADS", str(task.cpus() if task else 1))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    if wrong := differences(model, PROBES):
        raise ValueError(f"the rebuilt tokenizer encodes {wrong} differently from sentencepiece")


def _runs(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in runs of bounded size, each with the row that it starts at."""
    start, chars = 0, 0
    size = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    for i, n in enumerate([*size, RUN_CHARS]):
        if i > start and chars + n > RUN_CHARS or i == len(size) > start:
            yield start, [t or "" for t in column.slice(start, i - start).to_pylist()]
            start, chars = i, 0
        chars += n


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of each text of ``docs`` (doc_id, text): doc_id, n_tokens, ids and decoded.

    ``model`` is the content of a SentencePiece model file. ``decoded`` says
    whether decoding the ids gives the text back. Null and empty texts have no
    tokens. Other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _ready(model)
        for batch in batches:
            for at, texts in _runs(batch.column("text")):
                ids = encode(model, texts)
                same = [a == b for a, b in zip(decode(model, ids), texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encoded, "doc_id long, n_tokens long, ids array<int>, decoded boolean"
    )


def decode_texts(tokens: DataFrame, model: bytes) -> DataFrame:
    """Texts of token lists: from ``tokens`` (doc_id, ids) to doc_id and text; null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _ready(model)
        for batch in batches:
            texts = decode(model, [ids or [] for ids in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decoded, "doc_id long, text string")
