"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME_AND_HOST = r"^[^/:]+:(?://[^/]*)?"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def relative_path(url: Column | str, root: str) -> Column:
    """Convert a file URL reported by Spark to a decoded path relative to `root`."""
    path = F.url_decode(
        F.replace(F.regexp_replace(url, _SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(path, F.lit(len(strip_scheme_and_host(root)) + 2))


def strip_scheme_and_host(location: str) -> str:
    return re.sub(_SCHEME_AND_HOST, "", location)


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list non-hidden files as `url` and `size`. A file may have several rows, so sum `size` per `url`."""
    files_df = spark.read.load(
        [escape_glob(path) for path in locations],
        "binaryFile",
        recursiveFileLookup=True,
    )
    # The scan skips empty files, but the file index includes them. Read its paths without leaving the JVM.
    jvm = spark._jvm
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    urls_jdf = spark._jsparkSession.createDataset(
        urls, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    combined_df = files_df.select("_metadata.file_path", "length").union(
        DataFrame(urls_jdf, spark).select("value", F.lit(0))
    )
    return combined_df.toDF("url", "size")


class Folder:
    """A location on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._path(""))

    def size(self) -> int:
        """Return the total size in bytes of all files under this location."""
        return self._fs.getContentSummary(self._path("")).getLength()

    def names(self, name: str = "") -> list[str]:
        """List a folder's entries in sorted order. As in Spark, names starting with `_` or `.` are skipped."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob, without fetching the others from the JVM."""
        sorted_matches = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.location)}/{pattern}")
        )
        return (
            sorted_matches[len(sorted_matches) - 1].getPath().getName()
            if sorted_matches
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file. An existing file is never overwritten."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def rename(self, src: str, dst: str) -> bool:
        """Rename `src` to `dst` unless `dst` exists. Return whether the rename succeeded."""
        return not self.exists(dst) and self._fs.rename(
            self._path(src), self._path(dst)
        )

    def _path(self, name: str):
        return self._path_class(self / name)
