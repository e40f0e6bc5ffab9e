"""Reports over a storage inventory ``(path, length)``, to plan compaction.

The inventory can be any listing table, or a ``binaryFile`` scan without its
``content`` column.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 134217728  # 128 MiB, the default storage block size
#: Files of one folder that are assigned to outputs together.
FILES_PER_CHUNK = 100_000


def dir_of(path: Column) -> Column:
    """``path`` up to, not including, its last ``/`` (empty if it has none)."""
    name = F.substring_index(path, "/", -1)
    return F.substr(path, F.lit(1), F.length(path) - F.length(name) - 1)


def name_of(path: Column) -> Column:
    """The part of ``path`` after its last ``/``."""
    return F.substring_index(path, "/", -1)


def suffix_counts(manifest: DataFrame, suffix: str, path: str = "path") -> DataFrame:
    """``(dir, n_files)``: files whose name ends with ``.suffix`` (case-sensitive)."""
    p = F.col(path)
    matches = manifest.where(name_of(p).endswith("." + suffix))
    return matches.groupBy(dir_of(p).alias("dir")).agg(F.count(F.lit(1)).alias("n_files"))


def block_fill(manifest: DataFrame, block_size: int = BLOCK_SIZE, path: str = "path",
               length: str = "length") -> DataFrame:
    """``(path, blocks, partial_blocks)``: blocks used and whether the last is partial."""
    n = F.col(length)
    b = F.lit(block_size)
    blocks = ((n + b - 1) - F.pmod(n + b - 1, b)) / b
    return manifest.select(
        F.col(path).alias("path"),
        blocks.cast("long").alias("blocks"),
        (F.pmod(n, b) != 0).cast("int").alias("partial_blocks"),
    )


def compaction_candidates(manifest: DataFrame, block_size: int = BLOCK_SIZE, min_small: int = 2,
                          path: str = "path", length: str = "length") -> DataFrame:
    """``(dir, small_files, small_bytes, files)`` for folders with several small files.

    Names starting with ``_`` or ``.`` (markers, hidden files) are skipped; a
    small file has ``0 < length < block_size``.
    """
    p = F.col(path)
    visible = manifest.where(~name_of(p).startswith("_") & ~name_of(p).startswith("."))
    small = (F.col(length) > 0) & (F.col(length) < block_size)
    per_dir = visible.groupBy(dir_of(p).alias("dir")).agg(
        F.count_if(small).alias("small_files"),
        F.sum(F.when(small, F.col(length)).otherwise(F.lit(0))).alias("small_bytes"),
        F.count(F.lit(1)).alias("files"),
    )
    return per_dir.where(F.col("small_files") >= min_small)


def directory_usage(manifest: DataFrame, path: str = "path", length: str = "length") -> DataFrame:
    """``(dir, files, bytes)`` for each folder with files in it or below, up to the root ``/``."""
    own = manifest.groupBy(dir_of(F.col(path)).alias("dir")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(length).alias("bytes")
    )
    names = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    return (
        own.select(F.explode(above).alias("dir"), "files", "bytes")
        .groupBy(F.when(F.col("dir") == "", "/").otherwise(F.col("dir")).alias("dir"))
        .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    )


def _fill(lengths: list[int], most: int) -> tuple[list[int], list[int]]:
    """Put lengths into bins of ``most``: the bin of each, and the sum of each bin.

    Longest first, a new bin is begun when the next length does not fit. Every bin
    but the last is thus more than half full, so no two of them fit together.
    """
    bins, sums = [0] * len(lengths), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if not sums or sums[-1] + lengths[i] > most:
            sums.append(0)
        sums[-1] += lengths[i]
        bins[i] = len(sums) - 1
    return bins, sums


def compaction_plan(manifest: DataFrame, most: int = BLOCK_SIZE, chunk: int = FILES_PER_CHUNK) -> DataFrame:
    """``(path, dir, length, output_no)``: which small files of a folder to merge into which output.

    Small files are chosen as in ``compaction_candidates``. No output is larger
    than ``most``, and no two outputs of a folder would fit together. A folder's files
    are packed in chunks of about ``chunk``; then only the last output of each chunk,
    the one that may be less than half full, is packed again with those of the others.
    """
    name = name_of(F.col("path"))
    small = manifest.where(~name.startswith("_") & ~name.startswith(".") & (F.col("length") > 0) & (F.col("length") < most))
    small = small.select("path", dir_of(F.col("path")).alias("dir"), "length")
    counts = small.groupBy("dir").count().where("count >= 2")
    chunks = F.ceil(F.col("count") / chunk)
    chunked = small.join(counts, "dir").withColumn("chunk", F.pmod(F.xxhash64("path"), chunks)).drop("count")

    def pack(files: pd.DataFrame) -> pd.DataFrame:
        files = files.sort_values(["length", "path"], ascending=[False, True])
        bins, sums = _fill(files["length"].tolist(), most)
        return files.assign(bin=bins, filled=[sums[b] for b in bins], last=len(sums) - 1)

    def number(rests: pd.DataFrame) -> pd.DataFrame:
        rests = rests.sort_values("chunk")
        first = rests["last"].cumsum() - rests["last"] + 1  # number of each chunk's first output
        bins, sums = _fill(rests["rest"].tolist(), most)
        outputs = [int(rests["last"].sum()) + 1 + b for b in bins]
        # the last output of all joins the emptiest of the others if it fits there
        full = [(s, int(rests["last"].sum()) + 1 + b) for b, s in enumerate(sums[:-1])]
        full += [(s, int(n + b)) for s, b, n in zip(rests["least"], rests["least_bin"], first, strict=True) if s > 0]
        if full and min(full)[0] + sums[-1] <= most:
            outputs = [min(full)[1] if b == len(sums) - 1 else o for b, o in zip(bins, outputs, strict=True)]
        return pd.DataFrame({"dir": rests["dir"], "chunk": rests["chunk"], "first": first, "rest_no": outputs})

    packed = chunked.groupBy("dir", "chunk").applyInPandas(
        pack, "path string, dir string, length long, chunk long, bin long, filled long, last long"
    )
    is_rest = F.col("bin") == F.col("last")
    least = F.min(F.when(~is_rest, F.struct("filled", "bin")))
    rests = packed.groupBy("dir", "chunk").agg(
        F.max("last").alias("last"), F.max(F.when(is_rest, F.col("filled"))).alias("rest"),
        F.coalesce(least["filled"], F.lit(0)).alias("least"), F.coalesce(least["bin"], F.lit(0)).alias("least_bin"),
    )
    numbers = rests.groupBy("dir").applyInPandas(number, "dir string, chunk long, first long, rest_no long")
    output = F.when(is_rest, F.col("rest_no")).otherwise(F.col("first") + F.col("bin"))
    return packed.join(numbers, ["dir", "chunk"]).select("path", "dir", "length", output.cast("int").alias("output_no"))
