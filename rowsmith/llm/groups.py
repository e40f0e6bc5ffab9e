"""Connected groups of a link table, found on the cluster.

``union_find`` joins links within one task. ``connected_groups`` applies it to
each partition first, and then lets all links of a node point to its smallest
neighbour, turn by turn, until nothing changes. Links of a very frequent node
are pre-aggregated and joined, never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rowsmith.plans.scratch import new_run_folder

LINKS = "a long, b long"


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest node of its group."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, k in zip(at[: len(a)].tolist(), at[len(a) :].tolist(), strict=True):
        i, k = root(i), root(k)
        parent[max(i, k)] = min(i, k)
    return nodes, nodes[[root(i) for i in range(len(nodes))]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, least = union_find(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        keep = node != least
        yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(least[keep])], ["a", "b"])


def _saved(links: DataFrame) -> tuple[DataFrame, tuple]:
    spark = links.sparkSession
    folder = new_run_folder(spark, "links")
    links.write.parquet(folder)
    links = spark.read.schema(LINKS).parquet(folder)
    state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(state)


def connected_groups(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links`` (a, b: long; either order, repeats allowed).

    Returns one row (node, group) per node of a link between two different
    nodes; ``group`` is the smallest node that can be reached. Links with a null
    end are ignored; no links give no rows.
    """
    links, state = _saved(
        links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").mapInArrow(_contract, LINKS)
    )
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = larger.where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select("b", "least").where("b != least")
        links, new = _saved(smaller.toDF("a", "b").union(least.toDF("a", "b")).distinct())
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
    )
