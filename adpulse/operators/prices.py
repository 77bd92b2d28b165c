"""What ad slots cost: price quantiles that merge over time, and the chance to win by bid price."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import conditions
from adpulse.operators.reports import request_time

#: Size of a price summary. Ranks err by less than 1 % in nearly all cases.
SKETCH_SIZE = 400
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _number(price: Column) -> Column:
    return price.isNotNull() & ~F.isnan(price)


def daily_price_summaries(log: DataFrame) -> DataFrame:
    """``(provincename, cityname, day, n, summary)``: a mergeable summary of each day's won prices.

    ``summary`` is a KLL sketch of bounded size, so a busy region needs no more room than a quiet one.
    """
    won = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1) & _number(F.col("winprice"))
    day = request_time().cast("date")
    prices = log.where(won & day.isNotNull()).withColumns({"day": day, "price": F.col("winprice") / 1000})
    return prices.groupBy("provincename", "cityname", "day").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("summary")
    )


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """``(provincename, cityname, span, start, n, p10, p50, p90)`` by day and by week, which starts on Monday.

    Made from daily summaries alone; each quantile is one of the prices.
    """
    spans = F.array(
        F.struct(F.lit("day").alias("span"), F.col("day").alias("start")),
        F.struct(F.lit("week").alias("span"), F.date_trunc("week", "day").cast("date").alias("start")),
    )
    each = summaries.select("provincename", "cityname", F.explode(spans).alias("of"), "n", "summary")
    merged = each.groupBy("provincename", "cityname", "of").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("summary")
    )
    values = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("provincename", "cityname", "of.span", F.col("of.start").cast("string").alias("start"), "n", *values)


def win_rate_curve(log: DataFrame) -> DataFrame:
    """``(bidprice, bids, wins, win_rate)`` for every bid price, ``win_rate`` never falling as the price rises.

    The curve is the isotonic regression of the outcomes, which is the closest of all such curves.
    """
    core = conditions("core")
    won = F.coalesce(core["ct_success_bidding"], F.lit(False))
    bids = log.where(core["ct_join_bidding"] & _number(F.col("bidprice"))).groupBy("bidprice").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if(won).alias("wins")
    )
    points = bids.withColumns({"share": F.col("wins") / F.col("bids"), "weight": F.col("bids").cast("double")})
    points = VectorAssembler(inputCols=["bidprice"], outputCol="price").transform(points)
    if points.isEmpty():
        return bids.withColumn("win_rate", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="price", labelCol="share", weightCol="weight", predictionCol="win_rate")
    return curve.fit(points).transform(points).select("bidprice", "bids", "wins", "win_rate")
