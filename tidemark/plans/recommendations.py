"""Products to recommend to each user, learned from what all users did.

Two things are learned.  ``appeal`` is the share of users who are expected to buy a
product.  ``interest`` is how often users buy a product after they viewed it or put it
in their cart; it is averaged per user first, so an automated account counts once.
A product's score for a user is the sum of both.

No user is paired with the whole catalog: a user who bought n products finds the
ten best others among the n + 10 most appealing ones and those they looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.tables import assign_ids
from tidemark.plans.replicas import EXPORT_CUT, load_export_and_feed
from tidemark.session import run_dir
from tidemark.sources.tables import read_products, table_path

#: Products recommended to each user.
TOP = 10


def user_products(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per user and product: when it was first viewed, put in the cart and
    bought, its purchases, and whether the catalog still holds it (``listed``)."""
    first = lambda event_type: F.min(F.when(F.col("event_type") == event_type, F.col("timestamp")))
    bought = F.col("event_type") == "purchase"
    pairs = activity.where("user_id is not null").groupBy("user_id", "product_id").agg(
        first("view").alias("viewed"), first("add_to_cart").alias("carted"), first("purchase").alias("bought"), F.count_if(bought).alias("n_bought"))
    listed = catalog.select("product_id").distinct().withColumn("listed", F.lit(True))
    return pairs.join(listed, "product_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def learn_interest(pairs: DataFrame) -> DataFrame:
    """One row: the chance of a purchase after a view and after a cart addition."""
    after = lambda event: F.avg(F.when(F.col("bought").isNull() | (F.col("bought") > F.col(event)), F.when(F.col(event).isNotNull(), F.col("bought").isNotNull().cast("double"))))
    per_user = pairs.groupBy("user_id").agg(after("viewed").alias("view"), after("carted").alias("cart"))
    return per_user.agg(F.count("*").alias("n_users"), *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("view", "cart")])


def with_interest(pairs: DataFrame, view: float, cart: float) -> DataFrame:
    """Pairs with the ``interest`` that the user showed and has not followed by a purchase."""
    shown = F.when(F.col("carted").isNotNull(), F.lit(max(view, cart))).when(F.col("viewed").isNotNull(), F.lit(view))
    return pairs.withColumn("interest", F.coalesce(F.when(F.col("bought").isNull(), shown), F.lit(0.0)))


def learn_appeal(pairs: DataFrame, n_users: int) -> DataFrame:
    """Per listed product: the share of users who bought it or, by their interest, will."""
    buys = F.sum(F.col("bought").isNotNull().cast("double") + F.col("interest"))
    return pairs.where("listed").groupBy("product_id").agg(F.round(buys / n_users, 12).alias("appeal"))


def best_products(pairs: DataFrame, products: DataFrame, top: int = TOP) -> DataFrame:
    """(user_id, rank, product_id, score): for each user the ``top`` products by
    ``appeal`` plus ``interest`` that they have not bought; ties go to the smaller id."""
    placed = assign_ids(products.withColumn("_order", -F.col("appeal")), ["_order", "product_id"], 0, "place").select("place", "product_id", "appeal")
    depth = pairs.groupBy("user_id").agg((F.count_if(F.col("listed") & F.col("bought").isNotNull()) + top).alias("depth"))
    popular = depth.select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "depth")).alias("place")).join(placed, "place")
    own = pairs.where("listed").join(placed, "product_id").select("user_id", "product_id", F.col("bought").isNotNull().alias("had"), "appeal", "interest")
    every = own.unionByName(popular.select("user_id", "product_id", F.lit(False).alias("had"), "appeal", F.lit(0.0).alias("interest")))
    scored = every.groupBy("user_id", "product_id").agg(F.max("had").alias("had"), (F.max("appeal") + F.max("interest")).alias("score")).where("not had")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")))
    return ranked.where(F.col("rank") <= top).select("user_id", "rank", "product_id", "score")


def users_reached(recommended: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: how many users bought a product recommended to them."""
    return recommended.join(purchases, ["user_id", "product_id"], "left_semi").agg(F.countDistinct("user_id").alias("n_users"))


def learn_recommendations(activity: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Learn from ``activity`` and recommend.  The model is kept in ``folder``:
    ``pairs``, ``interest`` and ``appeal``, and what it recommends in ``recommended``."""
    spark = activity.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = stored(user_products(activity, catalog), "pairs")
    interest = stored(learn_interest(pairs), "interest").first()
    shown = with_interest(pairs, interest["view"], interest["cart"])
    return stored(best_products(shown, stored(learn_appeal(shown, interest["n_users"]), "appeal")), "recommended")


def compare_with_popular(recommended: DataFrame, pairs: DataFrame, feed: DataFrame, cut: int) -> DataFrame:
    """(method, n_users): users who, after log position ``cut``, bought a product that
    the model recommended to them, and the same for the most purchased products."""
    later = feed.where((F.col("op") == "c") & (F.col("after_event_type") == "purchase") & (F.col("seq") > cut)).select(
        F.col("after_user_id").alias("user_id"), F.col("after_product_id").alias("product_id")).distinct()
    popular = best_products(pairs.withColumn("interest", F.lit(0.0)), pairs.where("listed").groupBy("product_id").agg(F.sum("n_bought").cast("double").alias("appeal")))
    return users_reached(recommended, later).select(F.lit("learned").alias("method"), "n_users").unionByName(
        users_reached(popular, later).select(F.lit("most_purchased").alias("method"), "n_users"))


def _recommend(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    activity, feed = load_export_and_feed(spark, root)
    folder = run_dir(spark, "recommendations")
    recommended = learn_recommendations(activity, read_products(spark, table_path(root, "products")), folder)
    compare_with_popular(recommended, spark.read.parquet(f"{folder}/pairs"), feed, EXPORT_CUT).coalesce(1).write.parquet(f"{folder}/quality")
    return recommended, spark.read.parquet(f"{folder}/quality")


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each user that they have not purchased yet, best first."""
    return _recommend(spark, root)[0]


def recommendation_quality(spark: SparkSession, root: str) -> DataFrame:
    """How many users later bought what was recommended to them, beside the count
    that the most purchased products reach."""
    return _recommend(spark, root)[1]
