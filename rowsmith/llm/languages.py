"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier per bit predicts it
from hashed character n-grams, and the text gets the language whose codeword
costs least, where each wrong bit costs the more the surer its classifier is and
the better it did in training. A close second language marks a text as ambiguous.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

UNKNOWN = "und"
FEATURES = 1 << 13
#: Labelled texts per language from which the classifiers are fitted, on average.
SAMPLE_PER_LANGUAGE = 300
RIDGE = 0.05
#: A second language whose share of the score is at least this part of the first one's makes a text ambiguous.
AMBIGUOUS = 0.8


@cache
def _lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            out[i] = ord(c.lower()[0])
    return out


def ngrams(text: str | None) -> np.ndarray:
    """Hashed runs of two and three letters, where a gap between words counts as one letter; empty without letters."""
    letters = _lower_letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not letters.any():
        return np.empty(0, np.int64)
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    two = letters[:-1] * np.uint32(0x9E3779B1) ^ letters[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) ^ letters[2:] * np.uint32(0x27D4EB2F)
    both = np.concatenate([two, three])
    return ((both ^ both >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - int(math.log2(FEATURES)))).astype(np.int64)


def _vector(grams: np.ndarray) -> np.ndarray:
    x = np.sqrt(np.bincount(grams, minlength=FEATURES)).astype(np.float32)
    return x / max(float(np.linalg.norm(x)), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: all ways to split few languages in two, or the farthest apart of random rows."""
    if languages < 2:
        return np.ones((languages, 1), np.float32)
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.float32)
    random, best, most = np.random.default_rng(7), None, -1
    for _ in range(200):
        rows = random.choice(np.array([-1, 1], np.float32), (languages, math.ceil(10 * math.log2(languages))))
        apart = int(((rows.shape[1] - rows @ rows.T) / 2 + np.eye(languages) * rows.shape[1]).min())
        if apart > most:
            best, most = rows, apart
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score (0 to 1) and whether a second language is close; ``und`` without letters."""
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        bits = _vector(grams) @ self.weights
        loss = (np.exp(-np.clip(2 * self.codes * bits, -20, 20)) * self.trust).sum(axis=1) / self.trust.sum()
        share = np.exp(-4 * (loss - loss.min()))
        share /= share.sum()
        first, second = np.argsort(-share, kind="stable")[:2]
        return self.languages[first], float(share[first]), bool(share[second] >= AMBIGUOUS * share[first])


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the bit classifiers on about ``per_language`` texts of each language.

    ``labelled`` needs doc_id, text and lang; rows with a null label or text are
    ignored. The sample is drawn by a hash of doc_id, so it is the same in each
    run. Only n-gram vectors of the sampled texts and the label counts reach the
    driver process.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((FEATURES, 1), np.float32), np.ones(1))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_vector(ngrams(t)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(rows, pa.binary())], ["doc_id", "lang", "x"])

    sample = drawn.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(vectors, "doc_id long, lang string, x binary").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("x", "ascending")])
    codes = codewords(len(languages))
    x = np.frombuffer(b"".join(sample.column("x").to_pylist()), np.float32).reshape(-1, FEATURES)
    y = codes[[languages.index(k) for k in sample.column("lang").to_pylist()]].reshape(-1, codes.shape[1])
    near = x @ x.T
    inverse = np.linalg.inv(near.astype(np.float64) + RIDGE * np.eye(len(x)))
    dual = inverse @ y
    left_out = y - dual / np.diag(inverse)[:, None]
    trust = np.clip(2 * (np.sign(left_out) == y).mean(axis=0) - 1, 0.01, 1)
    return LanguageModel(languages, codes, (x.T @ dual).astype(np.float32), trust)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each text of ``docs`` (doc_id, text): doc_id, lang_pred, score and ambiguous.

    The whole text counts. Null texts and texts without a letter are ``und`` with score 0.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            lang, score, ambiguous = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def held_out(doc_id: Column) -> Column:
    """Marks a quarter of the documents, which no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns.

    The decision is made row by row, also where doc_id repeats or is null.
    """
    lang = F.pandas_udf(lambda texts: texts.map(lambda t: model.predict(t)[0]), "string")
    return docs.where(lang(F.col("text").cast("string")) != UNKNOWN)
