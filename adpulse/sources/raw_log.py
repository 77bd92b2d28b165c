"""Raw ad-log lines to the typed log.

A raw line holds the 85 ad-log fields separated by commas, with no header and
no quoting: a quote is an ordinary character and every comma separates. Lines
with fewer than 85 fields (or shorter than 85 characters, which rules out a
line of bare commas) are dropped; extra trailing fields are ignored. Numeric
fields that do not parse become 0 and text fields stay exactly as written, so
ingest never produces NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numbers import lenient_double, lenient_int, parse_double, parse_int
from adpulse.schema import AD_LOG_COLUMNS, N_FIELDS


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as ``(src_file, value)``, one row per line."""
    return spark.read.text(path).select(
        F.input_file_name().alias("src_file"), F.col("value")
    )


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def _is_complete(value: Column) -> Column:
    return F.coalesce(
        (F.size(_fields(value)) >= F.lit(N_FIELDS)) & (F.length(value) >= F.lit(N_FIELDS)),
        F.lit(False),
    )


def scan_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep complete lines and add ``fields``: every comma-separated field, in order."""
    value = F.col(value_col)
    return lines.where(_is_complete(value)).withColumn("fields", _fields(value))


def typed_columns(fields: Column) -> list[Column]:
    """The 85 typed ad-log columns built from a field array."""
    out = []
    for pos, (name, kind) in enumerate(AD_LOG_COLUMNS):
        raw = F.get(fields, pos)
        if kind == "int":
            out.append(lenient_int(raw).alias(name))
        elif kind == "double":
            out.append(lenient_double(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def typed_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The typed ad log from raw lines (85 columns, never NULL)."""
    kept = scan_fields(lines, value_col)
    return kept.select(*typed_columns(F.col("fields")))


def ingest_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that ingest drops, or keeps with numeric fields that did not parse.

    ``reason`` is ``too_few_fields`` for dropped lines (``bad_fields`` 0) and
    ``bad_number`` for kept lines where at least one non-empty INT or DOUBLE
    field failed to parse; ``bad_fields`` counts those fields.
    """
    value = F.col(value_col)

    def bad_in(fields: Column, kind: str, parse) -> Column:
        # Count the non-empty fields of this type at their positions that fail to parse.
        positions = F.array(*[F.lit(pos) for pos, (_, k) in enumerate(AD_LOG_COLUMNS) if k == kind])
        return F.size(
            F.filter(positions, lambda pos: (F.get(fields, pos) != F.lit("")) & parse(F.get(fields, pos)).isNull())
        )

    def judge(fields: Column) -> Column:
        complete = F.coalesce((F.size(fields) >= F.lit(N_FIELDS)) & (F.length(value) >= F.lit(N_FIELDS)), F.lit(False))
        bad = bad_in(fields, "int", parse_int) + bad_in(fields, "double", parse_double)
        return F.struct(
            F.when(~complete, F.lit("too_few_fields")).when(bad > 0, F.lit("bad_number")).alias("reason"),
            F.when(~complete, F.lit(0)).otherwise(bad).cast("int").alias("bad_fields"),
        )

    # The line is split once: the field array is bound as the argument of an
    # outer lambda, so the per-position checks all read the same array.
    verdict = F.get(F.transform(F.array(_fields(value)), judge), 0)
    judged = lines.select(*[c for c in lines.columns if c != value_col], verdict.alias("_verdict")).select(
        *[c for c in lines.columns if c != value_col], "_verdict.reason", "_verdict.bad_fields"
    )
    return judged.where(F.col("reason").isNotNull())


def write_parquet(df: DataFrame, path: str) -> None:
    """Write the typed log as Snappy Parquet; fails if ``path`` already exists."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
