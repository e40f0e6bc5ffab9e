"""Remove lines that many documents share, with an index of sorted runs.

The index holds a hash of every line seen so far. It is a set of runs, each one
sorted and dealt to the same buckets, in levels: a new batch of documents becomes a
run of the lowest level, and as soon as a level has ``FANOUT`` runs, they are merged
into one of the next level. So the index has few runs however many batches it took,
and a line is rewritten only as often as there are levels.

A batch is merge-anti-joined with the runs: the lines that no run holds are new and
go into the batch's own run. Only the others, which are repeats, are looked at again
to count their documents. Batches go from the largest doc_id down, so a
line's entry in the index names the document that keeps it.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rowsmith.llm.storage import stored
from rowsmith.llm.words import once
from rowsmith.plans.scratch import new_run_folder

#: Runs of a level that are merged into one of the next.
FANOUT = 4
BATCHES = 8
#: Tables of up to so many narrow rows are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: A line held by more than this share of all documents' lines is joined by broadcast: there can be 1,000 at most.
HOT = 0.001

KEY = ["hash", "check"]
_BLANK = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineIndex:
    """Sorted runs of line hashes in levels, as bucketed tables in the session's shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def new(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` (hash, check, ...) that no run holds."""
        return reduce(lambda rows, run: rows.join(run, KEY, "left_anti"), self.runs(), lines)

    def known(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` (hash, check, ...) that a run holds; no two runs hold the same line."""
        return reduce(DataFrame.union, [lines.join(run, KEY, "left_semi") for run in self.runs()], lines.limit(0))

    def add(self, lines: DataFrame) -> None:
        """Add ``lines``, which no run may hold yet, as a run, and merge full levels."""
        self._put(lines, 0)

    def _put(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        sorted_run = lines.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
        sorted_run.option("path", new_run_folder(self.spark, "line-runs")).saveAsTable(name, format="parquet")
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == FANOUT:
            merged = [self.spark.table(n) for n in self.levels[level]]
            full, self.levels[level] = self.levels[level], []
            self._put(reduce(DataFrame.union, merged), level + 1)
            self._forget(full)

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Take the runs' names out of the catalog."""
        self._forget([name for level in self.levels for name in level])
        self.levels = []


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashed(text: Column, least_chars: int) -> Column:
    """(pos, hash, check) of each line of at least ``least_chars`` characters, without outer blanks and with A-Z in lower case."""
    lower = _lines(F.translate(text, _UPPER, _UPPER.lower()))
    keys = F.transform(lower, lambda line, i: F.struct(i.alias("pos"), F.btrim(line, F.lit(_BLANK)).alias("key")))
    long = F.filter(keys, lambda k: F.length(k["key"]) >= least_chars)
    return F.transform(
        long, lambda k: F.struct(k["pos"].alias("pos"), F.xxhash64(k["key"]).alias("hash"), F.xxhash64(F.lit(1), k["key"]).alias("check"))
    )


def _dealt(docs: DataFrame, least_chars: int, batches: int) -> tuple[DataFrame, int]:
    """The long lines of all documents in batches by falling doc_id, and the number of batches."""
    folder = new_run_folder(docs.sparkSession, "lines")
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(batches)])).first()[0] or [0]))
    batch = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col("doc_id")))
    lines = docs.where("doc_id is not null").select("doc_id", "version", batch.alias("batch"), F.inline(_hashed(F.col("text"), least_chars)))
    lines.write.partitionBy("batch").parquet(folder)
    schema = "doc_id long, version long, pos int, hash long, check long, batch int"
    return docs.sparkSession.read.schema(schema).parquet(folder), len(cuts)


def _frequent(lines: DataFrame, batches: int, min_docs: int) -> DataFrame:
    """(hash, check, keeper, docs): the lines of at least ``min_docs`` documents, and the largest doc_id that holds each."""
    index, repeats = LineIndex(lines.sparkSession), []
    for batch in range(batches):
        own = lines.where(F.col("batch") == batch).groupBy(*KEY)
        own = stored(own.agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper")), "batch-lines")
        if batch:
            repeats.append(stored(index.known(own).select(*KEY, "docs"), "repeats"))
        index.add(index.new(own))
    more = reduce(DataFrame.union, repeats, lines.select(*KEY, F.lit(0).cast("long").alias("docs")).limit(0))
    more = stored(more.groupBy(*KEY).agg(F.sum("docs").alias("more")), "repeats")
    docs = F.col("docs") + F.coalesce("more", F.lit(0))
    found = [run.join(more, KEY, "left").select(*KEY, "keeper", docs.alias("docs")).where(F.col("docs") >= min_docs) for run in index.runs()]
    found = stored(reduce(DataFrame.union, found), "frequent-lines")
    index.close()
    return found


def _held(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """The rows of ``lines`` that are ``frequent``, with their keeper."""
    frequent = frequent.select(*KEY, "keeper", "docs")
    if frequent.count() <= BROADCAST_ROWS:
        return lines.join(F.broadcast(frequent), KEY)
    least = HOT * frequent.agg(F.sum("docs")).first()[0]
    hot = F.broadcast(frequent.where(F.col("docs") > least))
    rest = lines.join(hot, KEY, "left_anti").join(frequent.where(F.col("docs") <= least), KEY)
    return lines.join(hot, KEY).union(rest)


def without_repeated_lines(docs: DataFrame, least_chars: int = 20, min_docs: int = 3, batches: int = BATCHES) -> DataFrame:
    """Drop lines of ``least_chars`` or more that ``min_docs`` or more documents hold, except in the largest doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. Lines end at a line
    feed and are compared without blanks at their ends and without the case of A-Z.
    Shorter lines always stay.

    Returns a row per document: doc_id, text (the lines that stay, joined by line
    feeds), n_lines (before) and n_dropped. Null and empty texts are one empty line.
    Rows with the same doc_id count as one document. Rows without a doc_id stay as
    they are and count for nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("version", F.xxhash64("text"))
    lines, n = _dealt(docs, least_chars, batches)
    held = _held(lines, _frequent(lines, n, min_docs)).where("doc_id != keeper")
    dropped = held.groupBy("doc_id", "version").agg(F.collect_set("pos").alias("dropped"))

    def kept(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    text = F.coalesce("text", F.lit(""))
    return docs.join(dropped, ["doc_id", "version"], "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), text).otherwise(once(_lines(F.col("text")), kept)).alias("text"),
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
