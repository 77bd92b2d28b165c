"""Session-level helpers: the shared work folder and bounded broadcasts.

Jobs that cut lineage or write new versions of a store need a folder every
executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; this module reads it from the session and never
invents a machine-local path on a cluster.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bounds on a side we are willing to broadcast: its rows and its
# approximate size in bytes. Dimension tables (app dictionary, stopwords,
# business-area cache) sit far below them; anything larger is joined with a
# shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext). Only a local-mode session without one gets a fresh
    temporary folder, which is then registered as its checkpoint folder; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="adpulse-checkpoints-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{checkpoint_root(spark)}/adpulse/{purpose}/{stamp}"


def stored_table(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    read it back: the plan runs once, lineage is cut, and a lost executor costs
    nothing already written. Returns the table and its path."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_stored_table(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`stored_table` wrote for the caller."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _approx_bytes(df: DataFrame) -> list:
    """Aggregates estimating the in-memory size of ``df``: UTF-8 bytes of string
    columns plus eight bytes for every other value."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            parts.append(F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0)))
        else:
            parts.append(F.count(F.lit(1)) * F.lit(8))
    return parts


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count and size.

    One aggregation measures both. Above either bound the frame is written as a
    table and the planner falls back to a shuffle join of that table. Adaptive
    execution splits the hot keys of a join only when both sides come straight
    from a shuffle, which a stored table does and an aggregate does not.
    """
    sizes = _approx_bytes(df)
    total = sizes[0] if sizes else F.lit(0)
    for part in sizes[1:]:
        total = total + part
    row = df.agg(F.count(F.lit(1)).alias("n"), total.alias("bytes")).first()
    small = row["n"] <= max_rows and (row["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else stored_table(df, "join-sides")[0]
