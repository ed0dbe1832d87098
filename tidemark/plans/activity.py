"""Analytics over the activity table.

These read the activity table (and the catalog where needed) and answer the
shop's usual questions: traffic per hour and type, sessions, funnels, top
products and users, revenue, automated bursts, catalog drift.  Event types
compare as exact text.  Days and hours are taken from the zone-less wall
clock, so answers never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import from_epoch_ms, md5_number, to_cents, to_epoch_ms, truncate_ntz
from tidemark.operators.sessions import max_in_window, sessionize
from tidemark.sources.tables import read_products, read_snapshot, table_path
from tidemark.spec import ACTIVITY


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY)


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_products(spark, table_path(root, "products"))


def _day(ts: str = "timestamp"):
    return F.col(ts).cast("date")


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def read_source_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the captured source table in full, in parallel, with its declared
    schema."""
    return _activity(spark, root)


def events_by_type_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct users per wall-clock hour and event type."""
    a = _activity(spark, root)
    return a.groupBy(truncate_ntz("timestamp", 3600).alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )


def user_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user: a gap of more than ``gap_minutes`` between
    consecutive rows starts a new one."""
    a = _activity(spark, root).select("user_id", "timestamp", "event_type")
    return sessionize(
        a, "user_id", "timestamp", gap_minutes * 60,
        measures={"n_purchases": F.count_if(_is("purchase"))},
    ).select("user_id", "session_start", "session_end", "n_events", "n_purchases")


def conversion_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per day who viewed, added to cart, purchased, and did
    all three that day."""
    a = _activity(spark, root)
    per_user = a.groupBy(_day().alias("day"), "user_id").agg(
        F.max(_is("view").cast("int")).alias("v"),
        F.max(_is("add_to_cart").cast("int")).alias("c"),
        F.max(_is("purchase").cast("int")).alias("p"),
    )
    return per_user.groupBy("day").agg(
        F.sum("v").cast("bigint").alias("n_view"),
        F.sum("c").cast("bigint").alias("n_cart"),
        F.sum("p").cast("bigint").alias("n_purchase"),
        F.count_if((F.col("v") + F.col("c") + F.col("p")) == 3).alias("n_all"),
    )


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Views, cart additions and purchases per product, and the share of
    views that became purchases."""
    a = _activity(spark, root)
    per = a.groupBy("product_id").agg(
        F.count_if(_is("view")).alias("n_view"),
        F.count_if(_is("add_to_cart")).alias("n_cart"),
        F.count_if(_is("purchase")).alias("n_purchase"),
    )
    rate = F.when(F.col("n_view") > 0, F.col("n_purchase").cast("double") / F.col("n_view").cast("double"))
    return per.select("*", rate.alias("purchase_rate"))


def top_products_by_purchases(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most purchases on each day, ties broken by
    the lower product id."""
    a = _activity(spark, root).where(_is("purchase"))
    counts = a.groupBy(_day().alias("day"), "product_id").agg(F.count(F.lit(1)).alias("n_purchases"))
    w = Window.partitionBy("day").orderBy(F.desc("n_purchases"), F.asc("product_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "product_id", "n_purchases")


def revenue_by_category_daily(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue in cents per day and catalog category, priced
    as recorded on the events.  Sums per product meet the catalog, not rows, so
    a much bought product costs the join no more than another."""
    a = _activity(spark, root).where(_is("purchase"))
    per = a.groupBy(_day().alias("day"), "product_id").agg(F.count(F.lit(1)).alias("n"), F.sum(to_cents("product_price")).alias("cents"))
    j = per.join(_products(spark, root).select("product_id", "category"), "product_id", "left")
    return j.groupBy("day", "category").agg(F.sum("n").alias("n_purchases"), F.sum("cents").alias("revenue_cents"))


def daily_active_users_approx(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Rows and an approximate count of distinct users per day (a sketch of
    2^``lg_k`` slots, exact for small groups)."""
    a = _activity(spark, root)
    return a.groupBy(_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_k))).alias("approx_users"),
    )


def price_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of recorded price per
    event type; rank error at most n / ``accuracy``."""
    a = _activity(spark, root)
    q = F.percentile_approx(F.col("product_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = a.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("event_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def top_users_by_events(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most active users by events, with their purchases."""
    a = _activity(spark, root)
    per = a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(_is("purchase")).alias("n_purchases")
    )
    top = per.orderBy(F.desc("n_events"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("n_events"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_events", "n_purchases")


def burst_users(spark: SparkSession, root: str, threshold: int = 20, width_seconds: int = 59) -> DataFrame:
    """Users with more than ``threshold`` rows in some window
    ``[t, t + width_seconds]`` starting at one of their row times, with the
    largest such count and the earliest window start over the threshold."""
    a = _activity(spark, root).select("user_id", "timestamp")
    windows = max_in_window(a, "user_id", "timestamp", width_seconds)
    per_user = windows.groupBy("user_id").agg(
        F.max("n").alias("max_per_minute"),
        F.min(F.when(F.col("n") > threshold, F.col("start_s"))).alias("_first_s"),
    )
    return per_user.where(F.col("max_per_minute") > threshold).select(
        "user_id", "max_per_minute", from_epoch_ms(F.col("_first_s") * 1000).alias("first_burst_start")
    )


def sliding_activity_counts(spark: SparkSession, root: str, width_minutes: int = 60,
                            slide_minutes: int = 15) -> DataFrame:
    """Rows per event type in windows ``width_minutes`` long starting every
    ``slide_minutes`` of wall clock; each row counts in every window that
    covers it."""
    a = _activity(spark, root).select("event_type", "timestamp")
    slide_ms = slide_minutes * 60_000
    n = width_minutes // slide_minutes
    first = F.floor(to_epoch_ms("timestamp") / F.lit(slide_ms)).cast("bigint") * F.lit(slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: first - k * F.lit(slide_ms))
    spread = a.select("event_type", F.explode(starts).alias("_start_ms"))
    return spread.groupBy("_start_ms", "event_type").agg(F.count(F.lit(1)).alias("n_events")).select(
        from_epoch_ms("_start_ms").alias("window_start"), "event_type", "n_events"
    )


def stale_product_references(spark: SparkSession, root: str) -> DataFrame:
    """Products the activity table refers to that the catalog no longer has."""
    per = _activity(spark, root).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per.join(_products(spark, root).select("product_id"), "product_id", "left_anti")


def price_drift_vs_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog product, how many activity rows carry a price or a name
    that differs from today's catalog."""
    a = _activity(spark, root).groupBy("product_id", "product_name", "product_price").agg(F.count(F.lit(1)).alias("n"))
    cat = _products(spark, root).select(
        "product_id", F.col("product_name").alias("cat_name"),
        F.col("product_price").cast("float").alias("cat_price"))
    j = a.join(cat, "product_id")
    price_diff = (F.col("cat_price").isNull() | F.isnan("cat_price")
                  | (F.col("product_price") != F.col("cat_price")))
    name_diff = F.col("cat_name").isNull() | (F.col("product_name") != F.col("cat_name"))
    per = j.groupBy("product_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(price_diff, F.col("n")).otherwise(0)).alias("n_price_diff"),
        F.sum(F.when(name_diff, F.col("n")).otherwise(0)).alias("n_name_diff"),
    )
    return per.where((F.col("n_price_diff") > 0) | (F.col("n_name_diff") > 0))


def sample_activity(spark: SparkSession, root: str, percent: int = 1) -> DataFrame:
    """A repeatable sample of about ``percent`` per cent of rows, chosen from
    the key alone: the first eight hex digits of MD5 of the id's decimal
    text, modulo 100, below ``percent``."""
    a = _activity(spark, root)
    return a.where((md5_number("id") % 100) < percent)


def heavy_hitter_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all activity rows.

    Counts per product combine map-side, so the shuffle carries one row per
    product and task, and the counts reported are exact.  The row total is a
    single number counted first."""
    a = _activity(spark, root).select("product_id")
    n = a.count()
    per = a.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return per.where(F.col("est_rows") >= F.lit(min_share * n))


def epoch_ms_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Each row's timestamp in its wire form (epoch milliseconds of the wall
    clock read as UTC) and back."""
    a = _activity(spark, root).select("id", "timestamp")
    ms = to_epoch_ms("timestamp")
    return a.select("id", ms.alias("ts_ms"), from_epoch_ms(ms).alias("back"))


def open_cart_items(spark: SparkSession, root: str) -> DataFrame:
    """Per user and product, the cart additions that no equal or later purchase
    of the same product followed, and when the first and last were made."""
    a = _activity(spark, root)
    pair = ["user_id", "product_id"]
    added = a.where(_is("add_to_cart")).groupBy(*pair, "timestamp").agg(F.count(F.lit(1)).alias("n"))
    bought = a.where(_is("purchase")).groupBy(*pair).agg(F.max("timestamp").alias("_bought"))
    still = added.join(bought, pair, "left").where(F.col("_bought").isNull() | (F.col("timestamp") > F.col("_bought")))
    return still.groupBy(*pair).agg(
        F.sum("n").alias("n_added"), F.min("timestamp").alias("first_added"), F.max("timestamp").alias("last_added"))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users by the week (from Monday) of their first activity, and how many of
    them are active in each week since.

    A user's rows shrink to one per week before the shuffle.  Every user is
    active in their own first week, so that week's count is the cohort's size.
    """
    a = _activity(spark, root).dropna(subset=["user_id", "timestamp"])
    weeks = a.groupBy("user_id").agg(F.collect_set(F.trunc(_day(), "week")).alias("_weeks"))
    active = weeks.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("active_week"))
    counts = active.groupBy("cohort_week", "active_week").agg(F.count(F.lit(1)).alias("n_active"))
    cohort = Window.partitionBy("cohort_week").orderBy("active_week")
    return counts.withColumn("n_cohort", F.first("n_active").over(cohort))
