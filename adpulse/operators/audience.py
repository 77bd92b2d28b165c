"""Audiences: who resembles a seed audience, which apps share users, what interests go together.

A user's tags form a vector of length 1 with an entry ``ln(1 + weight)`` for
each tag. The seed profile is the mean vector of the users who hold the seed
tag; all others are scored by the cosine between their vector and the profile.
Everything stays one row per user and tag, so no user's tags are collected.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import bounded_broadcast, stored_table


def most_held_tag(tag_store: DataFrame, prefix: str) -> str | None:
    """The tag with this prefix that most users hold; of equals the smallest."""
    held = tag_store.where(F.col("tag").startswith(prefix) & (F.col("weight") > 0))
    top = held.groupBy("tag").agg(F.count(F.lit(1)).alias("users")).orderBy(F.desc("users"), "tag").first()
    return top["tag"] if top else None


def lookalikes(tag_store: DataFrame, seed_tag: str | None) -> DataFrame:
    """``(user_key, score, shared)`` for every user with some tag but not ``seed_tag``.

    ``tag_store`` has one row per user and tag; those without a positive weight
    do not count. ``shared`` is the number of the user's tags that seed users hold.
    """
    is_seed_tag = F.col("tag").eqNullSafe(F.lit(seed_tag))
    of_user = Window.partitionBy("user_key")
    cells = tag_store.where(F.col("weight") > 0).select(
        "user_key", "tag", F.log1p("weight").alias("entry"), F.max(is_seed_tag).over(of_user).alias("seed")
    )
    length = F.sqrt(F.sum(F.col("entry") * F.col("entry")).over(of_user))
    vectors = cells.where(~is_seed_tag).withColumn("entry", F.col("entry") / length)
    of_seeds, _ = stored_table(vectors.where("seed").groupBy("tag").agg(F.sum("entry").alias("of_seeds")), "audience")
    profile = bounded_broadcast(of_seeds)
    size = profile.agg(F.sqrt(F.sum(F.col("of_seeds") * F.col("of_seeds"))).alias("size")).first()["size"]
    product = F.coalesce(F.sum(F.col("entry") * F.col("of_seeds")) / F.lit(size or 1.0), F.lit(0.0))
    return vectors.where(~F.col("seed")).join(profile, "tag", "left").groupBy("user_key").agg(
        F.least(product, F.lit(1.0)).alias("score"), F.count("of_seeds").alias("shared")
    )


#: The tag of apps without a name.
UNKNOWN_APP = "APP其他"


def app_sets(tag_store: DataFrame) -> DataFrame:
    """``(apps, users)``: the distinct sets of apps that users hold, in order, and how many users hold each.

    A set has no more entries than there are apps; users with the same taste become one row.
    """
    tag = F.col("tag")
    held = tag_store.where(tag.startswith("APP") & (tag != UNKNOWN_APP) & (F.col("weight") > 0))
    by_user = held.groupBy("user_key").agg(F.array_sort(F.collect_set("tag")).alias("apps"))
    return by_user.groupBy("apps").agg(F.count(F.lit(1)).alias("users"))


def audience_overlap(tag_store: DataFrame) -> DataFrame:
    """``(app_a, app_b, users_a, users_b, shared)`` for every two apps that some user holds both of."""
    sets, _ = stored_table(app_sets(tag_store), "audience")
    place = F.posexplode("apps").alias("at", "app_a")
    firsts = sets.where(F.size("apps") > 1).select("apps", "users", place)
    others = F.explode(F.slice("apps", F.col("at") + 2, F.size("apps"))).alias("app_b")
    shared = firsts.select("app_a", "users", others).groupBy("app_a", "app_b").agg(F.sum("users").alias("shared"))
    by_app = sets.select(F.explode("apps").alias("app"), "users").groupBy("app").agg(F.sum("users").alias("n"))
    reach = bounded_broadcast(by_app)
    of_a = reach.select(F.col("app").alias("app_a"), F.col("n").alias("users_a"))
    of_b = reach.select(F.col("app").alias("app_b"), F.col("n").alias("users_b"))
    return shared.join(of_a, "app_a").join(of_b, "app_b").select("app_a", "app_b", "users_a", "users_b", "shared")


def app_cover(tag_store: DataFrame, n_apps: int = 10) -> DataFrame:
    """``(step, app, added, reached)``: apps picked one after another, each the one that reaches most new users.

    Of equal apps the smallest tag is picked. Picking ends early when no app adds a user. An app adds at
    most the users that it reaches alone, so each step counts only the apps that reach most.
    """
    spark = tag_store.sparkSession
    left, _ = stored_table(app_sets(tag_store), "audience")
    counts = left.select(F.explode("apps").alias("app"), "users").groupBy("app").agg(F.sum("users").alias("most"))
    bounds, _ = stored_table(counts, "audience")
    picked: list[tuple[int, str, int, int]] = []
    reached = 0
    while len(picked) < n_apps:
        best, looked_at = None, 8
        while True:
            # An app that is not among these adds at most as many users as the last of them.
            names = [p[1] for p in picked]
            top = bounds.where(~F.col("app").isin(names)).orderBy(F.desc("most"), "app").limit(looked_at).collect()
            apps = [row["app"] for row in top]
            found = left.select(F.explode(F.array_intersect("apps", F.lit(apps).cast("array<string>"))).alias("app"), "users")
            added = found.groupBy("app").agg(F.sum("users").alias("added")).collect()
            best = min(((-row["added"], row["app"]) for row in added), default=None)
            if len(top) < looked_at or (best and -best[0] > top[-1]["most"]):
                break
            looked_at *= 4
        if best is None:
            break
        reached -= best[0]
        picked.append((len(picked) + 1, best[1], -best[0], reached))
        left = left.where(~F.array_contains("apps", best[1]))
    return spark.createDataFrame(picked, "step int, app string, added long, reached long")


def interest_rules(tag_store: DataFrame, min_share: float = 0.02, min_confidence: float = 0.3) -> DataFrame:
    """``(given_tags, then_tag, users, confidence, lift)``: users who hold all ``given_tags`` often hold ``then_tag``.

    Interests are app and keyword tags. Frequent sets come from frequent-pattern trees, each task growing
    those of its own tags. ``users`` hold all tags of a rule and are at least ``min_share`` of all users
    with interests; ``lift`` compares ``confidence`` with the share of users who hold ``then_tag``.
    """
    interest = F.col("tag").startswith("APP") | F.col("tag").startswith("K")
    held = tag_store.where(interest & (F.col("weight") > 0))
    users, _ = stored_table(held.groupBy("user_key").agg(F.collect_set("tag").alias("items")), "audience")
    n = users.count()
    schema = "given_tags array<string>, then_tag string, users long, confidence double, lift double"
    if not n:
        return tag_store.sparkSession.createDataFrame([], schema)
    # The search starts half a user lower, so that rounding loses no set right at the limit.
    model = FPGrowth(minSupport=max(min_share - 0.5 / n, 0.0), minConfidence=0.0).fit(users)
    frequent, _ = stored_table(model.freqItemsets.select(F.array_sort("items").alias("tags"), "freq"), "audience")
    frequent = frequent.where(F.col("freq") / n >= min_share)
    rules = frequent.where(F.size("tags") > 1).select("tags", F.col("freq").alias("users"), F.explode("tags").alias("then_tag"))
    rules = rules.withColumn("given_tags", F.array_remove("tags", F.col("then_tag")))
    given = frequent.select(F.col("tags").alias("given_tags"), F.col("freq").alias("given"))
    then = frequent.where(F.size("tags") == 1).select(F.get("tags", F.lit(0)).alias("then_tag"), F.col("freq").alias("then"))
    confidence = F.col("users") / F.col("given")
    found = rules.join(given, "given_tags").join(then, "then_tag").where(confidence >= min_confidence)
    return found.select(
        "given_tags", "then_tag", "users", confidence.alias("confidence"), (confidence / (F.col("then") / n)).alias("lift")
    )
