"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the other tables. Stages that run Python set the session's number of
rows per Arrow batch to ``TEXTS_PER_BATCH``. ``run`` applies them to the table of documents and
writes what each stage keeps to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm.contamination import without_contained_items
from rowsmith.llm.languages import in_known_language
from rowsmith.llm.near_duplicates import without_near_duplicates
from rowsmith.llm.pieces import encode_texts
from rowsmith.llm.queries import language_model, surrogate_key, tokenizer_file
from rowsmith.llm.storage import stored
from rowsmith.llm.surrogates import replace_entities
from rowsmith.sources.tables import read_table


#: Rows that Spark hands to Python at a time. Texts can be long, and the default of 10,000 takes much memory.
TEXTS_PER_BATCH = "500"


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a letter, for which no language can be told."""
    _in_small_batches(spark)
    return in_known_language(docs, language_model(spark, base))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-identical texts."""
    _in_small_batches(spark)
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_contained_items(docs, read_table(spark, base, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    _in_small_batches(spark)
    return replace_entities(docs, surrogate_key())


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    _in_small_batches(spark)
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
