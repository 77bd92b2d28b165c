"""Funnel reports and row counts over the ad log.

Every report is one hash aggregation with map-side partial aggregation, so a
hot key (one city or app holding a large share of the log) is combined inside
each task before the shuffle and never lands whole in one task. Only the
columns a report needs are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import MEASURES, row_measures, summed_measures

# Device-class labels by devicetype: phone, tablet, and "other" for anything else.
DEVICE_LABELS = {1: "手机", 2: "平板"}
# Operating-system labels by client code; anything else is "other".
OS_LABELS = {1: "android", 2: "ios", 3: "wp"}
OTHER_LABEL = "其他"


def _label(col_name: str, labels: dict[int, str]) -> Column:
    expr = None
    for code, label in labels.items():
        cond = F.coalesce(F.col(col_name) == F.lit(code), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_LABEL))


def device_label() -> Column:
    return _label("devicetype", DEVICE_LABELS)


def os_label() -> Column:
    return _label("client", OS_LABELS)


def region_counts(log: DataFrame) -> DataFrame:
    """Row count per (provincename, cityname) as ``(ct, provincename, cityname)``."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct")).select(
        "ct", "provincename", "cityname"
    )


def funnel_flags(log: DataFrame, rules: str = "sql") -> DataFrame:
    """The nine funnel measures of every row (counts 0/1, money in units)."""
    return log.select(*row_measures(rules))


def funnel_report(log: DataFrame, keys: list[Column | str], rules: str = "sql") -> DataFrame:
    """Funnel measures summed per group of ``keys`` under the given rules."""
    return log.groupBy(*keys).agg(*summed_measures(rules))


def funnel_by_region(log: DataFrame, rules: str = "core") -> DataFrame:
    return funnel_report(log, ["provincename", "cityname"], rules)


def funnel_by_carrier(log: DataFrame, rules: str = "core") -> DataFrame:
    return funnel_report(log, ["ispname"], rules)


def funnel_by_network(log: DataFrame, rules: str = "core") -> DataFrame:
    return funnel_report(log, ["networkmannername"], rules)


def funnel_by_device(log: DataFrame, rules: str = "core") -> DataFrame:
    return funnel_report(log, [device_label().alias("device")], rules)


def funnel_by_os(log: DataFrame, rules: str = "sql") -> DataFrame:
    return funnel_report(log, [os_label().alias("client")], rules)


def funnel_by_media(enriched_log: DataFrame, rules: str = "core") -> DataFrame:
    """Funnel per display app name; expects ``app_display`` from app-name enrichment."""
    return funnel_report(enriched_log, [F.col("app_display").alias("appname")], rules)


def funnel_by_slot(log: DataFrame, rules: str = "sql") -> DataFrame:
    return funnel_report(log, ["adspacetype"], rules)


def device_reports_by_rules(log: DataFrame) -> DataFrame:
    """``(rules, dimension, name)`` and the nine measures for carrier, network, device and OS.

    One aggregation over grouping sets sums both rule sets in a single scan.
    """
    names = ["carrier", "network", "device", "os"]
    keyed = log.select(
        F.col("ispname").alias("carrier"),
        F.col("networkmannername").alias("network"),
        device_label().alias("device"),
        os_label().alias("os"),
        *_MEASURE_INPUTS,
    )
    keys = [F.col(n) for n in names]
    grouped = keyed.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id(*keys).alias("_gid"), *summed_measures("core", "_core"), *summed_measures("sql", "_sql")
    )
    block = F.lit(None).cast("struct<dimension:string,name:string>")
    for name in names:
        here = F.struct(F.lit(name).alias("dimension"), F.col(name).alias("name"))
        block = F.when(F.col("_gid") == _grouping_id(names, (name,)), here).otherwise(block)
    by_rules = F.array(
        *[
            F.struct(F.lit(rules).alias("rules"), *[F.col(f"{m}_{rules}").alias(m) for m in MEASURES])
            for rules in ("core", "sql")
        ]
    )
    found = grouped.select(block.alias("block"), F.explode(by_rules).alias("sums"))
    return found.select("sums.rules", "block.*", *[F.col(f"sums.{m}") for m in MEASURES])


_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def request_day() -> Column:
    """Day of a well-formed ``yyyy-MM-dd HH:mm:ss`` request time, else NULL."""
    rd = F.col("requestdate")
    well_formed = rd.rlike(_TIME_PATTERN)
    valid = F.try_to_timestamp(rd, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(F.coalesce(well_formed & valid, F.lit(False)), F.substring(rd, 1, 10))


def request_time() -> Column:
    """A well-formed request time as TIMESTAMP_NTZ, else NULL."""
    rd = F.col("requestdate")
    return F.when(rd.rlike(_TIME_PATTERN), rd.try_cast("timestamp_ntz"))


def request_hour() -> Column:
    """Hour of a well-formed request time as TIMESTAMP_NTZ, else NULL."""
    day = request_day()
    return F.when(
        day.isNotNull(),
        F.to_timestamp_ntz(F.concat(F.substring(F.col("requestdate"), 1, 13), F.lit(":00:00"))),
    )


def funnel_by_day_region(log: DataFrame, rules: str = "sql") -> DataFrame:
    return funnel_report(log, [request_day().alias("day"), "provincename", "cityname"], rules)


# The six reports of the suite: dimension name, key columns, rule set.
SUITE_DIMENSIONS = (
    ("region", ("provincename", "cityname"), "core"),
    ("carrier", ("ispname",), "core"),
    ("network", ("networkmannername",), "core"),
    ("device", ("_device",), "core"),
    ("os", ("_os",), "sql"),
    ("media", ("app_display",), "core"),
)


def funnel_report_suite(enriched_log: DataFrame) -> DataFrame:
    """All six funnel reports from one scan, in long form.

    One grouping-sets aggregation computes both rule sets for every dimension:
    the scan is read once, rows are expanded per dimension before the map-side
    partial aggregation, and a single shuffle carries only partial groups.
    Output: ``dimension, key1, key2`` and the nine measures; ``key2`` is NULL
    outside the region block.
    """
    keyed = enriched_log.select(
        "provincename",
        "cityname",
        "ispname",
        "networkmannername",
        device_label().alias("_device"),
        os_label().alias("_os"),
        "app_display",
        *[F.col(c) for c in _MEASURE_INPUTS],
    )
    all_keys = ["provincename", "cityname", "ispname", "networkmannername", "_device", "_os", "app_display"]
    sets = [[F.col(k) for k in keys] for _, keys, _ in SUITE_DIMENSIONS]
    aggs = summed_measures("sql", "_sql") + summed_measures("core", "_core")
    grouped = keyed.groupingSets(sets, *[F.col(k) for k in all_keys]).agg(
        F.grouping_id(*[F.col(k) for k in all_keys]).alias("_gid"), *aggs
    )
    blocks = None
    for name, keys, rules in SUITE_DIMENSIONS:
        gid = _grouping_id(all_keys, keys)
        key1 = F.col(keys[0])
        key2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        expr = F.struct(
            F.lit(name).alias("dimension"),
            key1.alias("key1"),
            key2.alias("key2"),
            *[F.col(m + "_" + rules).alias(m) for m in MEASURES],
        )
        blocks = F.when(F.col("_gid") == F.lit(gid), expr) if blocks is None else blocks.when(
            F.col("_gid") == F.lit(gid), expr
        )
    return grouped.select(blocks.alias("r")).select("r.*")


_MEASURE_INPUTS = (
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
)


def _grouping_id(all_keys: list[str], present: tuple[str, ...]) -> int:
    """Spark's grouping id: one bit per grouping column, set when it is absent."""
    gid = 0
    for k in all_keys:
        gid = (gid << 1) | (0 if k in present else 1)
    return gid
