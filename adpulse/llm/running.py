"""Running totals inside groups of any size.

A window over a whole group puts that group into one task. Here each group is
cut into buckets by the leading bits of an evenly spread order value, the
buckets' totals are summed first, and the window then runs inside one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def running_totals(
    rows: DataFrame, group: list[str], order: str, value: str, total: str, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` over the rows before it in its group.

    ``order`` is a LONG without NULLs whose values spread over the whole range,
    such as a hash; rows of equal order follow each other in any order. NULL is
    a group of its own. ``rows`` is read twice, so pass a stored table or a
    cheap plan.
    """
    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.struct(*[F.col(c) for c in group]).alias("in_group"),
        F.shiftright(F.col(order), 64 - bucket_bits).alias("bucket"),
        F.col(order).alias("at"),
        F.col(value).cast("long").alias("amount"),
    )
    earlier_buckets = Window.partitionBy("in_group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Each bucket starts with a row that carries what the buckets before it hold.
    starts = keyed.groupBy("in_group", "bucket").agg(F.sum("amount").alias("amount")).select(
        F.lit(None).cast(keyed.schema["row"].dataType).alias("row"),
        "in_group",
        "bucket",
        F.lit(None).cast("long").alias("at"),
        F.coalesce(F.sum("amount").over(earlier_buckets), F.lit(0)).alias("amount"),
    )
    before = (
        Window.partitionBy("in_group", "bucket")
        .orderBy(F.col("at").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = keyed.unionByName(starts).withColumn("before", F.sum("amount").over(before))
    return summed.where(F.col("row").isNotNull()).select("row.*", F.col("before").alias(total))
