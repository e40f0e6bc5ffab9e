"""Each text operator applied to whole tables: functions of ``(spark, base)``.

``base`` is a folder of Parquet tables named ``<table>.parquet``. Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from rowsmith.llm.chats import maximal_chats
from rowsmith.llm.clusters import cluster_vectors
from rowsmith.llm.contamination import contained_items
from rowsmith.llm.extraction import extract_main_text
from rowsmith.llm.languages import LanguageModel, fit_languages, held_out, identify_languages
from rowsmith.llm.licences import licence_notices, notices
from rowsmith.llm.near_duplicates import near_duplicate_groups
from rowsmith.llm.pieces import encode_texts
from rowsmith.llm.repeated_lines import without_repeated_lines
from rowsmith.llm.surrogates import replace_entities
from rowsmith.llm.token_counts import count_section_tokens
from rowsmith.llm.whitening import whitened_components
from rowsmith.sources.tables import read_table

def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def surrogate_key() -> bytes:
    """The secret that the environment variable SURROGATE_KEY gives, or a random one, which differs between runs."""
    return os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)


def language_model(spark: SparkSession, base: str) -> LanguageModel:
    """Fitted on the labelled documents that are not held out."""
    return fit_languages(read_table(spark, base, "documents").where(~held_out(F.col("doc_id"))))


def documents_without_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """All documents, with surrogates in place of the personal data in their texts."""
    return replace_entities(read_table(spark, base, "documents"), surrogate_key())


def documents_with_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they contain."""
    return contained_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-identical texts of each document, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, base, "documents"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licence_notices(read_table(spark, base, "documents"), notices(spark))


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of each web page as plain text."""
    return extract_main_text(read_table(spark, base, "pages"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    return encode_texts(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_section_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return count_section_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def chat_texts(spark: SparkSession, base: str) -> DataFrame:
    """Training text of each conversation that no longer one repeats from its start."""
    return maximal_chats(read_table(spark, base, "conversations"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each document, and whether the model could have learned from it."""
    found = identify_languages(read_table(spark, base, "documents"), language_model(spark, base))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of each embedding, with a hash of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, base, "embeddings"))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid, "measurements")


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the lines that many documents share, as a hash."""
    found = without_repeated_lines(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The strongest whitened components of each embedding; a deviation too large for 64 bits is null."""
    found = whitened_components(read_table(spark, base, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
