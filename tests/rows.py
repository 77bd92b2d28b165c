"""Building small typed ad-log tables for unit tests."""

from __future__ import annotations

from adpulse.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def ad_rows(spark, *overrides: dict):
    """A typed ad log with one row per dict; unspecified columns take ''/0."""
    data = []
    for o in overrides:
        unknown = set(o) - {n for n, _ in AD_LOG_COLUMNS}
        assert not unknown, unknown
        data.append(tuple(o.get(n, _DEFAULTS[k]) for n, k in AD_LOG_COLUMNS))
    return spark.createDataFrame(data, AD_LOG_SCHEMA)


def raw_line(**fields) -> str:
    """A raw 85-field log line; unspecified fields are empty."""
    values = ["" for _ in AD_LOG_COLUMNS]
    names = [n for n, _ in AD_LOG_COLUMNS]
    for k, v in fields.items():
        values[names.index(k)] = v
    return ",".join(values)
