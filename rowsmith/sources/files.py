"""Reading many small files and Hadoop archives as one table of lines.

Small files are packed into few read tasks by size. Spark decides the packing
from session settings read when the scan runs, so ``read_small_files``
returns a frame bound to a child session that carries the caller's SQL
settings plus the packing limits; the caller's session is left untouched.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.paths import metadata_path, relative_path

MiB = 1024 * 1024


def packing_session(spark: SparkSession, max_bytes: int, open_cost_bytes: int) -> SparkSession:
    """A child session (same context and catalog cache) with file-packing limits.

    ``max_bytes`` caps the bytes per read task; ``open_cost_bytes`` is the
    size each file is charged on top of its length, which bounds how many tiny
    files one task opens. Inputs smaller than ``max_bytes`` per core are still
    spread over the cores; large inputs fill each task up to ``max_bytes``.
    """
    child = spark.newSession()
    try:
        settings = spark.conf.getAll
    except Exception:
        settings = {}
    for key, value in dict(settings).items():
        if key.startswith("spark.sql.") and value is not None:
            try:
                child.conf.set(key, value)
            except Exception:
                pass
    child.conf.set("spark.sql.files.maxPartitionBytes", str(int(max_bytes)))
    child.conf.set("spark.sql.files.openCostInBytes", str(int(open_cost_bytes)))
    return child


def read_small_files(spark: SparkSession, root: str, max_bytes: int = 32 * MiB,
                     open_cost_bytes: int = 64 * 1024) -> DataFrame:
    """``(path, value)``: every line of every file below ``root``.

    ``path`` is the file's path relative to ``root`` (starting with ``/``).
    Files are packed into read tasks of up to ``max_bytes``; the rows do not
    depend on the packing.
    """
    session = packing_session(spark, max_bytes, open_cost_bytes)
    lines = session.read.option("recursiveFileLookup", "true").text(root)
    return lines.select(relative_path(metadata_path(), root).alias("path"), "value")


def har_uri(archive_path: str) -> str:
    """The ``har://`` URI that lists the member files of an archive folder."""
    parsed = urlparse(archive_path)
    if parsed.scheme in ("", "file"):
        return "har://" + os.path.abspath(parsed.path)
    return f"har://{parsed.scheme}-{parsed.netloc}{parsed.path}"


def read_archive(spark: SparkSession, archive_path: str, as_members: bool = True) -> DataFrame:
    """``(value)``: the lines of an archive's member files.

    ``as_members`` reads through the archive index (one file per member);
    otherwise the archive folder is read as plain files, which yields the
    concatenated part files and skips the ``_index`` and ``_masterindex``
    files. Both give the same lines when every member ends with a newline.
    """
    if as_members:
        return spark.read.option("recursiveFileLookup", "true").text(har_uri(archive_path))
    return spark.read.text(archive_path)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """``(path, length, modified)`` for every file below ``root``, without reading contents.

    A storage inventory for the manifest reports. Like every file source it
    leaves out files whose names start with ``_`` or ``.``.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return listing.select(
        relative_path(F.col("path"), root).alias("path"),
        F.col("length"),
        F.col("modificationTime").alias("modified"),
    )
