"""The write path: raw requests to validated, enriched, numbered table rows.

Each raw request carries ids as text, a free-form event type and a client
time.  A candidate row trims and casts the ids, truncates the time to the
second, copies name and FLOAT price from the catalog, and is checked against
the table's rules.  Accepted rows are numbered after the table's highest id,
in arrival order, and appended; rejected ones go to a quarantine with each
failing column and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import is_finite_float, seconds_between, strict_bigint, to_second, trim_ascii
from tidemark.operators.tables import assign_ids, attach_product, conform, key_conflicts, split_violations
from tidemark.session import run_dir
from tidemark.sources.tables import read_incoming, read_products, read_snapshot, read_table, table_path
from tidemark.spec import ACTIVITY, TableSpec

CHECKED = ["user_id", "product_id", "product_name", "product_price", "event_type", "timestamp"]
REQUEST_ORDER = ["received_at", "request_id"]


def write_candidates(incoming: DataFrame, products: DataFrame) -> DataFrame:
    """Candidate rows: raw values as ``_raw_<c>`` and typed values as ``<c>``
    for every checked column, with ``request_id`` and ``received_at``."""
    typed = incoming.select(
        "request_id", "received_at",
        F.col("user_id").alias("_raw_user_id"), strict_bigint("user_id").alias("user_id"),
        F.col("product_id").alias("_raw_product_id"), strict_bigint("product_id").alias("product_id"),
        F.col("event_type").alias("_raw_event_type"), F.col("event_type"),
        F.col("event_time").alias("_raw_timestamp"), to_second("event_time").alias("timestamp"),
    )
    enriched = attach_product(typed, products)
    return enriched.select(
        "*", F.col("product_name").alias("_raw_product_name"), F.col("product_price").alias("_raw_product_price")
    )


def validate_requests(incoming: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` candidates: valid ones with the six typed
    columns, rejected ones as one row per failing column and reason."""
    cands = write_candidates(incoming, products)
    return split_violations(cands, ACTIVITY, CHECKED, carry=("request_id", "received_at"))


def number_accepted(valid: DataFrame, max_id) -> DataFrame:
    """Accepted rows as table rows with ids after ``max_id`` in arrival order."""
    numbered = assign_ids(valid, REQUEST_ORDER, max_id)
    return numbered.select(*ACTIVITY.names)


def table_max_id(table: DataFrame, spec: TableSpec = ACTIVITY) -> int:
    """The table's highest generated id (0 for an empty table)."""
    m = table.agg(F.max(spec.generated)).first()[0]
    return int(m or 0)


def accepted_rows(incoming: DataFrame, products: DataFrame, table: DataFrame) -> DataFrame:
    valid, _ = validate_requests(incoming, products)
    return number_accepted(valid, table_max_id(table))


def append_rows(rows: DataFrame, table_dir: str, table: DataFrame, spec: TableSpec = ACTIVITY) -> None:
    """Append rows to the folder ``table_dir`` of a table whose rows so far are
    ``table``; those stay untouched.  Refuses the whole append when a key repeats
    within ``rows`` or already exists."""
    if not key_conflicts(rows.select(*spec.key), spec, table.select(*spec.key)).isEmpty():
        raise ValueError(f"append to {table_dir} refused: keys already present or repeated")
    rows.select(*spec.names).write.mode("append").parquet(table_dir)


def write_requests(incoming: DataFrame, products: DataFrame, table: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """The batch write job.  Validates, enriches and numbers ``incoming`` after the
    highest id of ``table``, writes rejected requests to ``quarantine_dir`` and
    appends the accepted rows to ``table_dir``."""
    valid, rejected = validate_requests(incoming, products)
    accepted = number_accepted(valid, table_max_id(table))
    rejected.write.mode("errorifexists").parquet(quarantine_dir)
    append_rows(accepted, table_dir, table)


def _incoming(spark: SparkSession, root: str) -> DataFrame:
    return read_incoming(spark, table_path(root, "incoming_activity"))


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_products(spark, table_path(root, "products"))


def _write_beside_export(spark: SparkSession, root: str, job: str) -> str:
    """Run the write job on the exported table; the new rows' folder lies apart,
    so the export is neither copied nor changed."""
    work = run_dir(spark, job)
    table = read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY)
    write_requests(_incoming(spark, root), _products(spark, root), table, f"{work}/appended", f"{work}/rejected")
    return f"{work}/appended"


def activity_write_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the write job appends to the activity table."""
    return read_table(spark, _write_beside_export(spark, root, "activity_write_batch"), ACTIVITY.schema)


def append_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    """The activity table after the append: the export's files and the new ones."""
    appended = _write_beside_export(spark, root, "append_activity_rows")
    return spark.read.schema(ACTIVITY.schema).parquet(table_path(root, "activity_log"), appended)


def conform_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw requests conformed to the table's columns and types; values that
    do not cast become null."""
    inc = _incoming(spark, root).withColumnRenamed("event_time", "timestamp")
    return conform(inc, ACTIVITY, ["user_id", "product_id", "event_type", "timestamp"], carry=("request_id",))


def split_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Every rule a raw request breaks, one row per failing column."""
    _, rejected = validate_requests(_incoming(spark, root), _products(spark, root))
    return rejected


def valid_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """The candidates that break no rule."""
    valid, _ = validate_requests(_incoming(spark, root), _products(spark, root))
    return valid


def attach_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog name and FLOAT price attached to each raw request."""
    inc = _incoming(spark, root).select("request_id", "received_at",
                                        strict_bigint("product_id").alias("product_id"))
    return attach_product(inc, _products(spark, root)).select(
        "request_id", "received_at", "product_id", "product_name", "product_price"
    )


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids after the table's maximum for every incoming row, in arrival order."""
    table = read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY)
    inc = _incoming(spark, root).select("request_id", "received_at")
    return assign_ids(inc, REQUEST_ORDER, table_max_id(table)).select(
        "id", "request_id", "received_at"
    )


def activity_write_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests as numbered table rows (without writing them)."""
    table = read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY)
    return accepted_rows(_incoming(spark, root), _products(spark, root), table)


def truncate_to_second(spark: SparkSession, root: str) -> DataFrame:
    """Client event times with the fraction of a second dropped."""
    inc = _incoming(spark, root)
    return inc.select("request_id", "received_at", "event_time", to_second("event_time").alias("event_second"))


def incoming_duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that arrived more than once, and whether the copies agree."""
    inc = _incoming(spark, root)
    content = F.struct("user_id", "product_id", "event_type", "event_time")
    per = inc.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("received_at").alias("n_distinct_received"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return per.where(F.col("n_rows") > 1).select(
        "request_id", "n_rows", "n_distinct_received", "first_received", "last_received",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"),
    )


def late_incoming_events(spark: SparkSession, root: str, late_seconds: int = 3600) -> DataFrame:
    """Per day of receipt: rows, rows received more than ``late_seconds``
    after their event time, rows without an event time, and the largest
    delay in whole seconds."""
    inc = _incoming(spark, root)
    delay = seconds_between("received_at", "event_time")
    per = inc.select(F.col("received_at").cast("date").alias("day"), delay.alias("_d"),
                     F.col("event_time").isNull().alias("_no_time"))
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_d") > late_seconds).alias("n_late"),
        F.count_if("_no_time").alias("n_no_time"),
        F.max("_d").cast("bigint").alias("max_delay_s"),
    )


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog product's problems against what the table can store."""
    p = _products(spark, root)
    name = F.col("product_name")
    price = F.col("product_price")
    as_float = price.cast("float")
    checks = [
        ("name_null", name.isNull()),
        ("name_too_long", F.length(name) > ACTIVITY.column("product_name").max_chars),
        ("name_space", name != trim_ascii(name)),
        ("price_null", price.isNull()),
        ("price_not_finite", price.isNotNull() & ~is_finite_float(as_float)),
        ("price_not_positive", price <= 0),
        ("category_null", F.col("category").isNull()),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(tag)) for tag, cond in checks]))
    return p.select("product_id", F.explode(problems).alias("problem")).distinct()


def key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids inserted by the feed that repeat or already exist in the export."""
    from tidemark.sources.tables import read_change_feed

    feed = read_change_feed(spark, table_path(root, "change_events"), ACTIVITY)
    batch = feed.where(F.col("op") == "c").select(F.col("after_id").alias("id"))
    table = read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY).select("id")
    return key_conflicts(batch, ACTIVITY, table).select("id", "n_batch", "in_table")
