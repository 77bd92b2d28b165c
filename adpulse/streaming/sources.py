"""The ad log read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schema import AD_LOG_SCHEMA


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def ad_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the typed ad log from ``path``, a Parquet folder or a single file.

    A folder is watched for new files; each new file is read once, in full.
    A single file is streamed by watching its parent folder for that one name.
    ``max_files_per_trigger`` bounds the files taken into one micro-batch.
    """
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")
