"""Versioned Parquet tables: write a new version, then publish it.

Parquet folders cannot be updated in place, and overwriting a folder that the
same job reads from destroys the input. A versioned table therefore lives
under one root folder:

- ``<root>/versions/<version>/``   one complete Parquet dataset per version
- ``<root>/published/version=<version>/``   a one-line marker per published version

A new version is written in full first; only when that write has committed is
its marker written, so readers (which take the newest marker) never see a
partial version. Old versions stay in place for readers still using them.

Of a table in parts, such as days, an update writes only the parts it changes:

- ``<root>/versions/version=<version>/<column>=<value>/``   the parts that one update wrote
- ``<root>/published/version=<version>/``   for every part of the table, the version that holds it
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("version", T.StringType())]
)


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A Parquet table whose updates are published as whole new versions."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def current_version(self) -> str | None:
        try:
            markers = self.spark.read.schema(_MARKER_SCHEMA).text(f"{self.root}/published")
            row = markers.agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return None
        return row["v"] if row is not None else None

    def read(self) -> DataFrame | None:
        """The newest published version, or None when nothing is published."""
        version = self.current_version()
        return None if version is None else self.read_version(version)

    def read_version(self, version: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a new version that readers don't see yet, and return its name."""
        version = _new_version()
        rows = df.select(*[f.name for f in self.schema.fields])
        rows.write.mode("errorifexists").parquet(self.version_path(version))
        return version

    def release(self, version: str) -> DataFrame:
        """Publish a written version and return its read-back."""
        marker = self.spark.createDataFrame([(version,)], "value string")
        marker.coalesce(1).write.mode("errorifexists").text(f"{self.root}/published/version={version}")
        return self.read_version(version)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version, publish it, and return its read-back."""
        return self.release(self.write(df))


class VersionedParts:
    """A Parquet table in parts, one for each value of the text column ``column``.

    An update replaces the parts that it has rows for and leaves the files of all
    others alone. There should be few enough parts to list them, and one writer
    at a time. An empty value is stored as NULL.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.column = column

    def _lists(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("part string, held_in string, version string").json(f"{self.root}/published")
        except AnalysisException:
            return None

    def _held(self) -> dict[str | None, str]:
        """The version that holds each part."""
        lists = self._lists()
        if lists is None:
            return {}
        newest = lists.agg(F.max("version").alias("v")).first()["v"]
        return {r["part"]: r["held_in"] for r in lists.where(F.col("version") == F.lit(newest)).collect()}

    def _stored(self, versions: set[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.StringType())])
        folders = [f"{self.root}/versions/version={v}" for v in sorted(versions)]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/versions").parquet(*folders)

    def read(self) -> DataFrame | None:
        """The newest version of every part, or None when nothing is published."""
        held = self._held()
        if not held:
            return None
        # Both columns name folders, so only the folders of these parts are read.
        newest = [version if part is None else f"{version}/{part}" for part, version in held.items()]
        rows = self._stored(set(held.values())).where(F.concat_ws("/", "version", self.column).isin(newest))
        return rows.select(*self.schema.names)

    def has_update(self, name: str) -> bool:
        """Whether an update of this name has been published."""
        lists = self._lists()
        return lists is not None and not lists.where(F.col("version").endswith(f"-{name}")).isEmpty()

    def publish(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Replace the parts that ``rows`` belong to and return the whole table."""
        version = f"{time.time_ns():020d}-{name or uuid.uuid4().hex[:8]}"
        # Rows are gathered by part, so that each folder gets few files; adaptive
        # execution splits a large part across tasks.
        gathered = rows.select(*self.schema.names).hint("rebalance", self.column)
        gathered.write.mode("errorifexists").partitionBy(self.column).parquet(f"{self.root}/versions/version={version}")
        written = self._stored({version}).select(self.column).distinct().collect()
        held = self._held() | {r[self.column]: version for r in written}
        listed = self.spark.createDataFrame(list(held.items()), "part string, held_in string")
        listed.coalesce(1).write.mode("errorifexists").json(f"{self.root}/published/version={version}")
        table = self.read()
        return self.spark.createDataFrame([], self.schema) if table is None else table
