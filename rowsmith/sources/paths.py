"""Locations as the session's file systems see them."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, location: str) -> str:
    """``location`` with scheme and host, so that two names of one folder are equal."""
    system, path = _path(spark, location)
    return system.makeQualified(path).toString().rstrip("/")


def part_files(spark: SparkSession, location: str) -> dict[int, str]:
    """Names of the ``part-NNNNN...`` files in a folder by task number (of several, one)."""
    system, path = _path(spark, location)
    names = [status.getPath().getName() for status in system.listStatus(path)]
    return {int(m[1]): name for name in names if (m := re.match(r"part-(\d+)", name))}


def create_empty(spark: SparkSession, location: str) -> None:
    """Create an empty file where there is none."""
    system, path = _path(spark, location)
    system.create(path, False).close()


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a few words to a file (replaced)."""
    system, path = _path(spark, location)
    out = system.create(path, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, location: str) -> str:
    """The words written to a file; none if it is missing."""
    system, path = _path(spark, location)
    if not system.exists(path):
        return ""
    stream = system.open(path)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text


def exists(spark: SparkSession, location: str) -> bool:
    system, path = _path(spark, location)
    return system.exists(path)


def relative_path(path: Column, root: str) -> Column:
    """``/...`` part of a full ``path`` below ``root``."""
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root_path = re.sub(scheme, "", qualified(SparkSession.active(), root))
    return F.substr(F.regexp_replace(path, scheme, ""), F.lit(len(root_path) + 1))


def metadata_path() -> Column:
    """The full path of each row's file, which Spark gives as an encoded URI."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
