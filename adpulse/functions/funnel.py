"""The nine funnel measures of an ad-log row, under two rule sets.

``sql`` and ``core`` are the two historical definitions of the report. They
agree on initial requests, bids, shows and clicks; ``core`` never counts valid
or ad requests and gates wins and money on ``isbid = 1`` and ``adorderid <> 0``
as well. A NULL in a tested column fails the test; NULL money adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = (
    "ct_initial_request",
    "ct_valid_request",
    "ct_ad_request",
    "ct_join_bidding",
    "ct_success_bidding",
    "ct_show",
    "ct_click",
)
MONEY_MEASURES = ("winprice", "adpayment")
MEASURES = COUNT_MEASURES + MONEY_MEASURES

RULES = ("sql", "core")


def _is(name: str, value: int) -> Column:
    return F.coalesce(F.col(name) == F.lit(value), F.lit(False))


def _test(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def conditions(rules: str) -> dict[str, Column]:
    """The boolean test behind each measure (money columns: when it is paid)."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    request = _is("requestmode", 1)
    billed = _is("iseffective", 1) & _is("isbilling", 1)
    bid = _is("isbid", 1)
    win = _is("iswin", 1)
    ordered = _test(F.col("adorderid") != F.lit(0))
    never = F.lit(False)
    if rules == "sql":
        valid = request & _test(F.col("processnode") >= F.lit(2))
        ad_req = request & _is("processnode", 3)
        success = billed & win & ordered
        paid = billed & win
    else:
        valid = never
        ad_req = never
        success = billed & bid & win & ordered
        paid = billed & bid & win & ordered
    return {
        "ct_initial_request": request & _test(F.col("processnode") >= F.lit(1)),
        "ct_valid_request": valid,
        "ct_ad_request": ad_req,
        "ct_join_bidding": billed & bid,
        "ct_success_bidding": success,
        "ct_show": _is("requestmode", 2) & _is("iseffective", 1),
        "ct_click": _is("requestmode", 3) & _is("iseffective", 1),
        "winprice": paid,
        "adpayment": paid,
    }


def row_measures(rules: str = "sql") -> list[Column]:
    """Per-row measures: counts as INT 0/1, money divided by 1000 or 0."""
    conds = conditions(rules)
    cols = [F.when(conds[m], 1).otherwise(0).alias(m) for m in COUNT_MEASURES]
    cols += [
        F.when(conds[m], F.coalesce(F.col(m), F.lit(0.0)) / F.lit(1000.0))
        .otherwise(F.lit(0.0))
        .alias(m)
        for m in MONEY_MEASURES
    ]
    return cols


def summed_measures(rules: str = "sql", suffix: str = "") -> list[Column]:
    """Aggregate expressions for a report: counts as BIGINT, money as DOUBLE.

    Money is summed in thousandths and divided once at the end, so whole-number
    inputs give the same total in any summation order.
    """
    conds = conditions(rules)
    cols = [F.count_if(conds[m]).alias(m + suffix) for m in COUNT_MEASURES]
    cols += [
        (
            F.coalesce(F.sum(F.when(conds[m], F.col(m))), F.lit(0.0)) / F.lit(1000.0)
        ).alias(m + suffix)
        for m in MONEY_MEASURES
    ]
    return cols
