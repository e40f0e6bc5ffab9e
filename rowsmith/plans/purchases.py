"""Ranking queries and layouts over ``purchases (id, item, price)``.

Shop ``1`` alone may hold a large share of rows; every per-id ranking trims
groups inside each task (``WindowGroupLimit``) before the shuffle, and the
global sort range-partitions on the full ordering so a hot id is split across
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.ranking import (
    positions_of_written_runs, running_totals, sort_within_groups, top_n, top_n_per_group,
)
from rowsmith.plans.scratch import new_run_folder
from rowsmith.sinks.layout import ensure_column, write_fanout, write_sorted_runs
from rowsmith.sources.tables import read_table
from rowsmith.sources.text import LINE_FEED, read_lines

FANOUT_NAMES = ["l1", "l2", "l3"]

TOP_N_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, id, item) AS INTEGER) AS rank, id, item, price
FROM purchases WHERE price IS NOT NULL ORDER BY price DESC, id, item LIMIT 3
"""

TOP_N_PER_BUCKET_SQL = """
WITH ranked AS (
  SELECT CAST(id % 2 AS INTEGER) AS bucket,
         CAST(row_number() OVER (PARTITION BY id % 2 ORDER BY price DESC, id, item) AS INTEGER) AS rank,
         id, item, price
  FROM purchases WHERE price IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 3
"""

SORTED_BY_GROUP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, price DESC NULLS LAST, item) AS BIGINT) AS pos,
       id, item, price
FROM purchases
"""

TOP_PRICES_PER_ID_SQL = """
WITH ranked AS (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY price DESC) AS INTEGER) AS rank, price
  FROM purchases WHERE price IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 2
"""

TOP_ROWS_PER_ID_SQL = """
WITH ranked AS (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY price DESC, item) AS INTEGER) AS rank,
         item, price
  FROM purchases WHERE price IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 2
"""

FIRST_FIELD_FANOUT_SQL = """
SELECT o.output, p.id FROM (SELECT DISTINCT id FROM purchases) p,
  (SELECT unnest(['l1', 'l2', 'l3']) AS output) o
"""


def _priced(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases").where(F.col("price").isNotNull())


def top_n_values(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the largest price; ties by id, then item (byte order)."""
    order = [F.col("price").desc(), F.col("id").asc(), F.col("item").asc()]
    ranked = top_n(_priced(spark, base).select("id", "item", "price"), n, order)
    return ranked.select(F.col("rank").cast("int"), "id", "item", "price")


def top_n_per_bucket(spark: SparkSession, base: str, n: int = 3, buckets: int = 2) -> DataFrame:
    """Per bucket ``pmod(id, buckets)``, the ``n`` rows with the largest price."""
    rows = _priced(spark, base).withColumn("bucket", F.pmod(F.col("id"), F.lit(buckets)).cast("int"))
    order = [F.col("price").desc(), F.col("id").asc(), F.col("item").asc()]
    ranked = top_n_per_group(rows, ["bucket"], n, order)
    return ranked.select("bucket", F.col("rank").cast("int"), "id", "item", "price")


def top_prices_per_id(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Per shop id its ``n`` largest prices; equal prices each take a slot."""
    ranked = top_n_per_group(_priced(spark, base).select("id", "price"), ["id"], n,
                             [F.col("price").desc()])
    return ranked.select("id", F.col("rank").cast("int"), "price")


def top_rows_per_id(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Per shop id the ``n`` whole rows with the highest price, ties by item."""
    ranked = top_n_per_group(_priced(spark, base), ["id"], n,
                             [F.col("price").desc(), F.col("item").asc()])
    return ranked.select("id", F.col("rank").cast("int"), "item", "price")


def sort_by_group_job(spark: SparkSession, purchases: DataFrame, output_path: str) -> DataFrame:
    """Secondary sort (id ascending, price descending, NULL prices last, then item).

    The sort range-partitions on the whole ordering, so a hot id is split over
    several tasks; each written file holds a contiguous sorted run. Positions
    are derived from the written files (file order and row index), so the
    data is sorted and written once. Returns ``(pos, id, item, price)``.
    """
    order = [F.col("id").asc(), F.col("price").desc_nulls_last(), F.col("item").asc()]
    write_sorted_runs(sort_within_groups(purchases.select("id", "item", "price"), order), output_path)
    return positions_of_written_runs(spark, output_path)


def sorted_by_group(spark: SparkSession, base: str) -> DataFrame:
    """All purchases in secondary-sort order with their positions."""
    return sort_by_group_job(spark, read_table(spark, base, "purchases"),
                             new_run_folder(spark, "sorted_by_group"))


def fanout_ids_job(spark: SparkSession, purchases: DataFrame, output_path: str,
                   names=tuple(FANOUT_NAMES)) -> DataFrame:
    """Write the distinct shop ids to each named output in one committed write."""
    ids = purchases.select("id").distinct()
    write_fanout(ids, output_path, list(names))
    back = ensure_column(read_lines(spark, output_path, line_sep=LINE_FEED), "output", "string")
    return back.select(F.col("output").cast("string"), F.col("value").cast("long").alias("id"))


def first_field_fanout_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shop ids written to outputs l1, l2 and l3."""
    return fanout_ids_job(spark, read_table(spark, base, "purchases"),
                          new_run_folder(spark, "first_field_fanout"))


SHOP_REVENUE_SHARES_SQL = """
WITH r AS (
  SELECT id, sum(CAST(price AS DECIMAL(18, 2))) AS revenue FROM purchases WHERE price IS NOT NULL GROUP BY id
)
SELECT row_number() OVER by_revenue AS rank, id, revenue,
       CAST(sum(revenue) OVER by_revenue AS DOUBLE) / CAST(nullif(sum(revenue) OVER (), 0) AS DOUBLE) AS running_share
FROM r WINDOW by_revenue AS (ORDER BY revenue DESC, id)
"""


def revenue_shares(purchases: DataFrame) -> DataFrame:
    """``(rank, id, revenue, running_share)``: shops by revenue, ties by id.

    Revenue is the exact sum of the prices, which have two decimals; refunds lower it.
    ``running_share`` is NULL if all shops together have a revenue of 0.
    """
    priced = purchases.where(F.col("price").isNotNull())
    revenue = priced.groupBy("id").agg(F.sum(F.col("price").cast("decimal(18,2)")).alias("revenue"))
    ranked = running_totals(revenue, [F.col("revenue").desc(), F.col("id").asc()], "revenue")
    whole = priced.agg(F.sum(F.col("price").cast("decimal(18,2)"))).scalar().cast("double")
    share = F.when(whole != 0, F.col("running_total").cast("double") / whole)
    return ranked.select("rank", "id", "revenue", share.alias("running_share"))


def shop_revenue_shares(spark: SparkSession, base: str) -> DataFrame:
    """All shops by revenue with the running share of the total."""
    return revenue_shares(read_table(spark, base, "purchases"))
