"""Broadcasts are marked only for sides that are small in rows and in bytes."""

from __future__ import annotations

from adpulse.session import bounded_broadcast


def _is_broadcast(df, capsys) -> bool:
    big = df.sparkSession.range(0, 10).withColumnRenamed("id", "k")
    capsys.readouterr()
    big.join(df, "k").explain(extended=True)
    return "broadcast" in capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("==")[0].lower()


def test_bounds_on_rows_and_bytes(spark, capsys):
    small = spark.createDataFrame([(i, "x" * 10) for i in range(5)], "k long, v string")
    assert _is_broadcast(bounded_broadcast(small), capsys)
    assert not _is_broadcast(bounded_broadcast(small, max_rows=4), capsys)
    # Five rows of a ten-byte string and an eight-byte key: 90 bytes.
    assert not _is_broadcast(bounded_broadcast(small, max_bytes=89), capsys)
    assert _is_broadcast(bounded_broadcast(small, max_bytes=90), capsys)


def test_hot_key_is_split_above_the_bound(spark):
    """A side beyond the bound joins as a stored table, whose hot key adaptive
    execution splits, with the rows of the broadcast join."""
    low = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    events = spark.range(0, 20_000, 1, 8).selectExpr("if(id % 10 < 9, 7, id) AS k", "id")
    names = events.groupBy("k").count()
    want = events.join(bounded_broadcast(names), "k").selectExpr("sum(count)", "count(*)").first()
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        joined = events.join(bounded_broadcast(names, max_rows=10), "k")
        rows = joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert (sum(r["count"] for r in rows), len(rows)) == tuple(want)
