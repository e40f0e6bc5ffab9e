"""Find benchmark items inside training documents.

An item is a short text, a document may be a very long one, so their similarity
as sets says little; what counts is the share of the item's five-word shingles
that the document contains. Items are partitioned by size. Each partition has a
MinHash sketch per item, whose hashes the search looks up among the document's
shingles, and a document too short to hold an item of the partition is passed over.

Hashes are ordered by how many items share the shingle, and only then by value, so
that a sketch holds what is special about its item: wording that many items share,
such as a common question stem, makes no candidates. A sketch has one hash more than
a contained item can lack, so every contained item has one in the document. Each
candidate pair is then checked on all shingles.

Items of fewer than five words are searched by runs of their own length.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from rowsmith.llm.storage import small, stored
from rowsmith.llm.words import plain_words, runs

SHINGLE_WORDS = 5


def _shingled(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """(doc_id, shingles): hashes of all runs of the given numbers of words."""
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    return words.select("doc_id", F.concat(*[runs(F.col("words"), w) for w in widths]).alias("shingles"))


def _items(items: DataFrame) -> DataFrame:
    """(item_id, width, shingles): distinct shingles of each item with words."""
    words = items.where("item_id is not null").select("item_id", "text").distinct()
    words = words.select("item_id", plain_words(F.col("text")).alias("words")).where("size(words) > 0")
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    by_width = [F.when(width == w, F.array_distinct(runs(F.col("words"), w))) for w in range(1, SHINGLE_WORDS + 1)]
    return words.select("item_id", width.alias("width"), F.coalesce(*by_width).alias("shingles"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """Pairs of a document and an item of which it contains ``percent`` or more.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Words are compared without case and punctuation; in scripts without
    spaces each letter is a word. An item of fewer than five words is found wherever
    its words follow one another, so an item of one frequent word is found in many
    documents. An item or document without words matches nothing. Rows with a null
    id are ignored.

    Returns one row per pair: doc_id, item_id, item_shingles, shared_shingles and
    containment (0 to 1). If an id has several texts, the best match counts.
    """
    items = stored(_items(items), "items").withColumn("item_shingles", F.size("shingles"))
    widths = [r.width for r in items.select("width").distinct().collect()] or [SHINGLE_WORDS]
    found = stored(_candidates(docs, items, widths, percent), "candidates")

    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    texts = docs.join(small(found.select("doc_id").distinct()), "doc_id", "left_semi")
    pairs = (
        _shingled(texts, widths)
        .withColumnRenamed("shingles", "of_doc")
        .join(found, "doc_id")
        .join(small(items), "item_id")
        .withColumn("shared_shingles", F.size(F.array_intersect("shingles", "of_doc")))
        .where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent)
    )
    best = F.max(F.struct(F.col("shared_shingles") / F.col("item_shingles"), "item_shingles", "shared_shingles")).alias("best")
    return pairs.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.item_shingles", "best.shared_shingles", F.col("best.col1").alias("containment")
    )


def _candidates(docs: DataFrame, items: DataFrame, widths: Sequence[int], percent: int) -> DataFrame:
    """(doc_id, item_id): documents with a hash of the item's sketch."""
    each = items.select("item_id", "item_shingles", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("items"))
    ordered = F.array_sort(F.collect_list(F.struct("items", "shingle")))
    # an item may lack so many shingles and still count as contained
    lacking = F.floor(F.col("item_shingles") * (100 - percent) / 100)
    sketches = each.join(shared, "shingle").groupBy("item_id", "item_shingles").agg(ordered.alias("ordered"))
    sketches = sketches.select("item_id", "item_shingles", F.explode(F.slice("ordered", 1, (lacking + 1).cast("int"))).alias("s"))
    # the smallest number of shingles that a document holding an item of the partition can have
    least = F.ceil(F.pow(2.0, F.floor(F.log2("item_shingles"))) * percent / 100)
    by_hash = stored(sketches.select(F.col("s.shingle").alias("shingle"), "item_id", least.alias("least")).distinct(), "sketches")

    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    each = _shingled(docs, widths).select("doc_id", F.size("shingles").alias("n"), F.explode_outer("shingles").alias("shingle"))
    return each.join(small(by_hash), "shingle").where("n >= least").select("doc_id", "item_id").distinct()


def without_contained_items(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """The documents that contain none of the items, with all their columns; a null doc_id stays."""
    found = contained_items(docs, items, percent).select("doc_id").distinct()
    return docs.join(small(stored(found, "contaminated")), "doc_id", "left_anti").select(docs.columns)
