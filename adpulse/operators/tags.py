"""Event tagging: each ad-log row yields a list of tags of weight 1.

All families are array expressions over the row, concatenated and exploded
once, so tagging is a single narrow pass over the log. Dimension lookups (app
registry, stopwords, business-area cache) are joins against small tables that
are broadcast only after their size is checked.

Families:

- slot      ``LC`` + slot type as two digits or more (types 1 and up), and
            ``LN`` + slot name when not blank
- app       ``APP`` + app name; a blank name falls back to the registry name of
            the app ID, else ``APP其他``; no tag when name and ID are blank
- channel   ``CN`` + ad platform provider ID
- device    three codes: operating system, network, carrier
- keyword   ``K`` + each ``|``-separated keyword of 3 to 8 UTF-16 units that
            is not a stopword (repeats count)
- location  ``ZP`` + province and ``ZC`` + city when not blank
- area      one unprefixed tag per business area of the row's geohash cell
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geohash import log_cell
from adpulse.functions.text import not_blank, utf16_length
from adpulse.operators.reports import OTHER_LABEL
from adpulse.session import bounded_broadcast

SLOT, APP, CHANNEL, DEVICE, KEYWORD, LOCATION, AREA = (
    "slot",
    "app",
    "channel",
    "device",
    "keyword",
    "location",
    "area",
)
EVENT_FAMILIES = (SLOT, APP, CHANNEL, DEVICE, KEYWORD, LOCATION)
ALL_FAMILIES = EVENT_FAMILIES + (AREA,)

# Operating-system codes by client: android, ios, windows phone, anything else.
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
# Network codes by exact network name; anything else (including "WIFI") is other.
NETWORK_CODES = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
# Carrier codes by exact carrier name: China Mobile, China Unicom, China Telecom.
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

KEYWORD_MIN_LEN = 3
KEYWORD_MAX_LEN = 8

_ITEM = "struct<tag:string,word:string>"


def _item(tag: Column, word: Column | None = None) -> Column:
    return F.struct(tag.alias("tag"), (word if word is not None else F.lit(None).cast("string")).alias("word"))


def _items(*tags: Column) -> Column:
    return F.filter(F.array(*[_item(t) for t in tags]), lambda x: x["tag"].isNotNull())


def _coded(col_name: str, codes: dict, other: str) -> Column:
    expr = None
    for value, code in codes.items():
        cond = F.coalesce(F.col(col_name) == F.lit(value), F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(other))


def slot_tags() -> Column:
    slot = F.col("adspacetype")
    lc = F.when(F.coalesce(slot >= F.lit(1), F.lit(False)), F.format_string("LC%02d", slot))
    name = F.col("adspacetypename")
    ln = F.when(not_blank(name), F.concat(F.lit("LN"), name))
    return _items(lc, ln)


def app_tags(registry_name: Column) -> Column:
    name, appid = F.col("appname"), F.col("appid")
    tag = F.when(not_blank(name), F.concat(F.lit("APP"), name)).when(
        not_blank(appid),
        F.when(not_blank(registry_name), F.concat(F.lit("APP"), registry_name)).otherwise(
            F.lit("APP" + OTHER_LABEL)
        ),
    )
    return _items(tag)


def channel_tags() -> Column:
    provider = F.col("adplatformproviderid")
    return _items(F.when(provider.isNotNull(), F.concat(F.lit("CN"), provider.cast("string"))))


def device_tags() -> Column:
    return _items(
        _coded("client", OS_CODES, OS_OTHER),
        _coded("networkmannername", NETWORK_CODES, NETWORK_OTHER),
        _coded("ispname", CARRIER_CODES, CARRIER_OTHER),
    )


def keyword_tokens() -> Column:
    """Keywords of tagging length, repeats kept; empty for NULL keywords."""
    tokens = F.coalesce(F.split(F.col("keywords"), r"\|", -1), F.array().cast("array<string>"))
    return F.filter(
        tokens, lambda w: utf16_length(w).between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN)
    )


def keyword_tags() -> Column:
    """Keyword candidates; ``word`` carries the raw keyword for the stopword filter."""
    return F.transform(keyword_tokens(), lambda w: _item(F.concat(F.lit("K"), w), w))


def location_tags() -> Column:
    prov, city = F.col("provincename"), F.col("cityname")
    return _items(
        F.when(not_blank(prov), F.concat(F.lit("ZP"), prov)),
        F.when(not_blank(city), F.concat(F.lit("ZC"), city)),
    )


def area_tags(areas: Column) -> Column:
    """One tag per non-empty comma-separated name of the cell's cache entry."""
    names = F.coalesce(F.split(areas, ",", -1), F.array().cast("array<string>"))
    return F.transform(F.filter(names, lambda n: n != F.lit("")), lambda n: _item(n))


def with_registry_name(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join the published registry name of each row's app ID as ``_registry_name``."""
    names = registry.select(F.col("appid").alias("_reg_appid"), F.col("appname").alias("_registry_name"))
    return log.join(bounded_broadcast(names), log["appid"] == F.col("_reg_appid"), "left").drop("_reg_appid")


def with_cell_areas(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """Add ``geohash`` (NULL outside the service area) and the cached ``_areas`` of that cell."""
    cache = area_cache.select(F.col("geohash").alias("_cache_cell"), F.col("areas").alias("_areas"))
    cells = log.withColumn("geohash", log_cell())
    return cells.join(bounded_broadcast(cache), cells["geohash"] == F.col("_cache_cell"), "left").drop(
        "_cache_cell"
    )


def tag_events(
    log: DataFrame,
    families: Sequence[str] = EVENT_FAMILIES,
    registry: DataFrame | None = None,
    stopwords: DataFrame | None = None,
    area_cache: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per emitted tag: the ``keep`` columns of the event and ``tag``.

    ``registry`` is needed for the app family, ``area_cache`` for the area
    family; ``stopwords`` (a table of exact words) filters keyword tags.
    """
    unknown = set(families) - set(ALL_FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    df = log
    if APP in families:
        if registry is None:
            raise ValueError("the app family needs the app registry")
        df = with_registry_name(df, registry)
    if AREA in families:
        if area_cache is None:
            raise ValueError("the area family needs the business-area cache")
        df = with_cell_areas(df, area_cache)
    parts = {
        SLOT: lambda: slot_tags(),
        APP: lambda: app_tags(F.col("_registry_name")),
        CHANNEL: lambda: channel_tags(),
        DEVICE: lambda: device_tags(),
        KEYWORD: lambda: keyword_tags(),
        LOCATION: lambda: location_tags(),
        AREA: lambda: area_tags(F.col("_areas")),
    }
    arrays = [parts[f]() for f in families]
    items = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    exploded = df.select(*[F.col(k) for k in keep], F.explode(items).alias("_item")).select(
        *keep, F.col("_item.tag").alias("tag"), F.col("_item.word").alias("_word")
    )
    if KEYWORD in families and stopwords is not None:
        words = stopwords.select(F.col("word").alias("_stopword")).where(F.col("_stopword").isNotNull()).distinct()
        exploded = exploded.join(
            bounded_broadcast(words), exploded["_word"] == F.col("_stopword"), "left_anti"
        )
    return exploded.drop("_word")


def tag_counts(tagged: DataFrame) -> DataFrame:
    """Emissions per distinct tag as ``(tag, n)``."""
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
