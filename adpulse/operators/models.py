"""Learned models over the ad log and the tag store, built with Spark ML.

Both models hash their categorical features into a fixed-width sparse space
(the hashing trick), so no vocabulary is ever collected to the driver and the
feature width does not grow with the data.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import new_work_folder, remove_stored_table, stored_table

# Features of a shown ad: slot, app, device, network and region columns.
CLICK_FEATURES = (
    "adspacetype",
    "adspacetypename",
    "appid",
    "client",
    "devicetype",
    "networkmannerid",
    "ispid",
    "provincename",
    "cityname",
)
# Integer codes among them that name categories rather than amounts.
CLICK_CATEGORICAL_CODES = ("adspacetype", "client", "devicetype", "networkmannerid", "ispid")
HASH_WIDTH = 1 << 18
# Interest vectors are narrower: k-means keeps its centres as dense vectors,
# so the width sets the size of every centre sent to the tasks each iteration.
SEGMENT_HASH_WIDTH = 1 << 16


def _flag(name: str, value: int):
    return F.col(name) == F.lit(value)


def shown_ads(log: DataFrame) -> DataFrame:
    """Effective impressions with ``label`` 1.0 when their session has an effective click.

    Click sessions are reduced to one row per session before the join, so a
    session with many rows on the impression side meets at most one click row
    (adaptive execution splits such a hot partition).
    """
    shows = log.where(_flag("requestmode", 2) & _flag("iseffective", 1)).select("sessionid", *CLICK_FEATURES)
    clicks = (
        log.where(_flag("requestmode", 3) & _flag("iseffective", 1))
        .select(F.col("sessionid").alias("_clicked_session"))
        .distinct()
    )
    labelled = shows.join(clicks, shows["sessionid"] == F.col("_clicked_session"), "left")
    return labelled.withColumn("label", F.col("_clicked_session").isNotNull().cast("double")).drop(
        "_clicked_session"
    )


def held_out(salt: int = 0):
    """Deterministic fifth of the sessions, chosen by hashing the session ID:
    every row of a session lands on the same side, so a session's clicks never
    leak from the fitting side into the evaluation side. ``salt`` draws an
    independent fifth (used for the validation fold inside training)."""
    return F.pmod(F.xxhash64(F.lit(salt), "sessionid"), F.lit(5)) == F.lit(0)


# Regularisation strengths tried on the validation fold.
REG_PARAMS = (0.01, 0.1, 1.0, 10.0)


def _mean_log_loss(scored: DataFrame) -> float:
    eps = 1e-12
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(F.avg(loss)).first()[0]


def click_through_model(log: DataFrame, reg_params=REG_PARAMS, max_iter: int = 50) -> DataFrame:
    """Fit a logistic click model on the training sessions and score every impression.

    The regularisation strength is chosen by log loss on a validation fold of
    the training sessions, then the model is refit on all training sessions.
    Returns one row per effective impression: ``sessionid``, ``held_out``
    (true for the evaluation sessions, about a fifth), ``label`` and
    ``p_click``, the predicted click probability.
    """
    hasher = FeatureHasher(
        inputCols=list(CLICK_FEATURES),
        categoricalCols=list(CLICK_CATEGORICAL_CODES),
        outputCol="features",
        numFeatures=HASH_WIDTH,
    )
    rows = hasher.transform(shown_ads(log).withColumn("held_out", held_out()))
    train = (
        rows.where(~F.col("held_out"))
        .select("features", "label", held_out(salt=1).alias("_validation"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:

        def fit(data: DataFrame, reg: float):
            return LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter
            ).fit(data)

        fitting, validation = train.where(~F.col("_validation")), train.where(F.col("_validation"))
        best = reg_params[0]
        if len(reg_params) > 1:
            # The candidate fits are independent Spark jobs; submitting them from
            # parallel threads lets them share the executors.
            with ThreadPoolExecutor(max_workers=len(reg_params)) as pool:
                scores = pool.map(lambda reg: _mean_log_loss(fit(fitting, reg).transform(validation)), reg_params)
                losses = dict(zip(reg_params, scores))
            best = min(reg_params, key=lambda reg: (losses[reg] if losses[reg] is not None else math.inf, -reg))
        model = fit(train, best)
    finally:
        train.unpersist()
    scored = model.transform(rows)
    return scored.select(
        "sessionid",
        "held_out",
        "label",
        vector_to_array("probability")[1].alias("p_click"),
    )


def click_model_quality(scored: DataFrame) -> DataFrame:
    """Log loss of the model and of the base-rate guess, per side of the split.

    The base rate is the click rate of the training side, the best constant
    predictor a model must beat on held-out sessions.
    """
    eps = 1e-12
    base = scored.where(~F.col("held_out")).agg(F.avg("label").alias("rate")).first()["rate"]
    base = min(max(base if base is not None else 0.5, eps), 1 - eps)
    p = F.least(F.greatest(F.col("p_click"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    base_loss = -(F.col("label") * F.lit(math.log(base)) + (1 - F.col("label")) * F.lit(math.log(1 - base)))
    return scored.groupBy("held_out").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("label").alias("click_rate"),
        F.avg(loss).alias("log_loss"),
        F.avg(base_loss).alias("base_rate_log_loss"),
    )


def interest_vectors(cells: DataFrame) -> DataFrame:
    """One L2-normalised sparse interest vector per user with a positive weight.

    Tags are hashed into ``SEGMENT_HASH_WIDTH`` slots. A slot's value is the sum
    of ``log(1 + weight)`` over the user's cells in it, times the smoothed
    inverse user frequency of the slot, so tags nearly everyone carries (a
    province, an OS) weigh little and rare interests weigh much. The table of
    frequencies has at most one row per slot, which bounds its broadcast.

    Spark SQL has no constructor for ML vectors, but Parquet stores a vector as
    a plain struct: the structs are written under the shared checkpoint folder
    and read back as vectors.
    """
    spark = cells.sparkSession
    slot = F.pmod(F.xxhash64("tag"), F.lit(SEGMENT_HASH_WIDTH)).cast("int")
    positive = cells.where(F.col("weight") > F.lit(0)).select(
        "user_key", slot.alias("_i"), F.log1p(F.col("weight").cast("double")).alias("_v")
    )
    entries, entries_path = stored_table(
        positive.groupBy("user_key", "_i").agg(F.sum("_v").alias("_v")), "interest_entries"
    )
    n_users = entries.select("user_key").distinct().count()
    rarity = F.log(F.lit(n_users + 1.0) / (F.count(F.lit(1)) + F.lit(1.0))) + F.lit(1.0)
    weighted = entries.join(F.broadcast(entries.groupBy("_i").agg(rarity.alias("_idf"))), "_i")
    gathered = weighted.groupBy("user_key").agg(
        F.array_sort(F.collect_list(F.struct("_i", (F.col("_v") * F.col("_idf")).alias("_v")))).alias("_e")
    )
    sparse = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(SEGMENT_HASH_WIDTH).alias("size"),
        F.col("_e._i").alias("indices"),
        F.col("_e._v").alias("values"),
    )
    target = new_work_folder(spark, "interest_vectors")
    gathered.select("user_key", sparse.alias("raw")).write.parquet(target)
    remove_stored_table(spark, entries_path)
    schema = T.StructType([cells.schema["user_key"], T.StructField("raw", VectorUDT())])
    raw = spark.read.schema(schema).parquet(target)
    return Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(raw).select("user_key", "features")


def interest_segments(cells: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster users into ``k`` interest segments by cosine k-means.

    Returns ``user_key`` and ``segment`` for every user in ``cells``; a user
    whose cells all have weight zero or less has no interest vector and gets a
    NULL segment. The vectors are built once and kept (memory, then disk) for
    the fit and the assignment; the assignment is written as a table under the
    shared checkpoint folder and returned read back, so the kept vectors can
    be released.
    """
    spark = cells.sparkSession
    vectors = interest_vectors(cells).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, distanceMeasure="cosine", featuresCol="features", predictionCol="segment"
        ).fit(vectors)
        assigned = model.transform(vectors).select("user_key", F.col("segment").cast("int").alias("segment"))
        users = cells.select("user_key").distinct()
        target = new_work_folder(spark, "interest_segments")
        users.join(assigned, "user_key", "left").write.parquet(target)
    finally:
        vectors.unpersist()
    return spark.read.parquet(target)
