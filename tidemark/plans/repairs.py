"""Putting tables and topics right after the fact: undoing a range of changes,
correcting replicas from a later export, erasing users, and showing how reported
sales moved.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import to_cents
from tidemark.operators.changes import drop_redelivered, image_names
from tidemark.operators.codec import decode_records, encode_records, parse_envelopes
from tidemark.operators.replay import change_order, latest_changes
from tidemark.plans.capture import with_source
from tidemark.plans.replicas import EXPORT_CUT, bootstrap_replica
from tidemark.plans.topics import ROW
from tidemark.session import run_dir
from tidemark.sources.batches import append_batch, read_batches
from tidemark.sources.tables import read_change_feed, read_snapshot, read_table, table_path
from tidemark.sources.topics import read_topics, write_topics
from tidemark.spec import ACTIVITY, FILE_STRIDE, TableSpec, position, table_export_schema

#: The date on which the source wrote its first log file; it starts one a day.
FIRST_LOG_DAY = date(2024, 1, 1)


def reached(start: DataFrame, links: DataFrame) -> DataFrame:
    """The ids in ``start`` and all that ``links`` (a, b) join to them, directly or
    in chains.  Each step follows the links of newly found ids alone."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    found = new = start.select("id").distinct().checkpoint()
    while not both.isEmpty():
        new = both.join(new, both["a"] == new["id"], "left_semi").select(F.col("b").alias("id")).distinct().join(found, "id", "left_anti").checkpoint()
        if new.isEmpty():
            break
        found = found.unionAll(new).checkpoint()
    return found


def roll_back(current: DataFrame, feed: DataFrame, start: int, end: int, spec: TableSpec = ACTIVITY) -> tuple[DataFrame, DataFrame]:
    """Undo the changes with ``start <= seq < end`` in a table with one key column.

    Returns the table, with ``rolled_back`` for each row, and the keys changed in the
    range that keep their current state: those changed again later, and those that
    key changes in the range join to one of them.
    """
    changes, key = drop_redelivered(feed.where(F.col("seq") >= F.lit(start)), spec), spec.key[0]
    inside = changes.where(F.col("seq") < F.lit(end)).withColumnRenamed(f"key_{key}", "id")
    later = changes.where(F.col("seq") >= F.lit(end)).select(F.col(f"key_{key}").alias("id"))
    first = inside.groupBy("id").agg(F.min_by(F.struct("op", *image_names(spec, "before")), change_order()).alias("first")).checkpoint()
    gone, come = (inside.where(F.col("op") == op).select("db", "table", "seq", F.col("id").alias(side)) for op, side in (("d", "a"), ("c", "b")))
    conflicts = reached(first.join(later, "id", "left_semi"), gone.join(come, ["db", "table", "seq"]).select("a", "b"))
    undone = first.join(conflicts, "id", "left_anti")
    kept = current.join(undone, current[key] == undone["id"], "left_anti").select(*spec.names, F.lit(False).alias("rolled_back"))
    back = undone.where("first.op != 'c'").select(*[F.col(f"first.before_{n}").alias(n) for n in spec.names], F.lit(True).alias("rolled_back"))
    return kept.unionByName(back), first.select("id").join(conflicts, "id", "left_semi")


def roll_back_changes_between(spark: SparkSession, root: str, start: int = position(71), end: int = position(78)) -> DataFrame:
    """The activity table without what one week of log files wrote to it; the keys
    that could not be rolled back are written beside it."""
    work, feed = run_dir(spark, "roll_back"), read_change_feed(spark, table_path(root, "change_events"), ACTIVITY)
    current = bootstrap_replica(read_snapshot(spark, table_path(root, "activity_log"), ACTIVITY), feed, EXPORT_CUT)
    table, conflicts = roll_back(current, feed, start, end)
    conflicts.write.parquet(f"{work}/not_rolled_back")
    table.write.parquet(f"{work}/table")
    return spark.read.schema(table.schema).parquet(f"{work}/table")


def restated_sales(feed: DataFrame, first_day: date = FIRST_LOG_DAY) -> DataFrame:
    """Per day of sale and later date: what changes committed on that date put into
    or took out of the day's purchases and revenue."""
    on = F.date_add(F.lit(first_day), (F.floor(F.col("seq") / F.lit(FILE_STRIDE)) - 1).cast("int"))

    def image(side: str, sign: int) -> Column:
        bought = F.col(f"{side}_event_type") == "purchase"
        return F.when(bought, F.struct(F.col(f"{side}_timestamp").cast("date").alias("day"), F.lit(sign).alias("n"), (to_cents(f"{side}_product_price") * sign).alias("cents")))

    images = drop_redelivered(feed, ACTIVITY).select(on.alias("restated_on"), F.explode(F.array_compact(F.array(image("before", -1), image("after", 1)))).alias("i"))
    return images.where("restated_on > i.day").groupBy("i.day", "restated_on").agg(
        F.sum("i.n").alias("purchases_change"), F.sum("i.cents").alias("revenue_cents_change")).where("purchases_change != 0 or revenue_cents_change != 0")


def restated_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """How each day's reported sales moved afterwards, and when."""
    return restated_sales(read_change_feed(spark, table_path(root, "change_events"), ACTIVITY))


def corrections(changes: DataFrame, exports: DataFrame, at_seq: int, spec: TableSpec = ROW) -> DataFrame:
    """The changes that turn the replicas made by ``changes`` into ``exports``, taken
    at ``at_seq``.  Keys with a change from then on need none.  A correction's
    position is the last before the export's, so newer changes win over it."""
    key, names = spec.key[0], spec.names
    newest = latest_changes(changes, spec)
    replica = newest.select(F.col("db").alias("r_db"), F.col("table").alias("r_table"), F.col(f"key_{key}").alias("r_key"), "seq",
                            F.when(F.col("op") != "d", F.struct(*[F.col(f"after_{n}").alias(n) for n in names])).alias("before"))
    there = exports.select("db", "table", key, F.struct(*names).alias("after"))
    both = there.join(replica, (F.col("db") == F.col("r_db")) & (F.col("table") == F.col("r_table")) & (F.col(key) == F.col("r_key")), "full")
    wrong = both.where((F.col("seq").isNull() | (F.col("seq") < F.lit(at_seq))) & ~F.col("before").eqNullSafe(F.col("after")))
    op = F.when(F.col("before").isNull(), "c").when(F.col("after").isNull(), "d").otherwise("u")
    return wrong.select(F.coalesce("db", "r_db").alias("db"), F.coalesce("table", "r_table").alias("table"), op.alias("op"), F.lit(at_seq - 1).cast("bigint").alias("seq"),
                        *[F.col(f"{side}.{n}").alias(f"{side}_{n}") for side in ("before", "after") for n in names])


def repair_replicas(changes: DataFrame, exports: DataFrame, at_seq: int, folder: str, spec: TableSpec = ROW) -> DataFrame:
    """Correct replicas from an export and return their corrections so far.

    Corrections are stored in ``folder`` beside the changes that the replicas are
    read from, and published to their tables' topics; a repair that runs again
    counts those of earlier runs as applied and finds nothing left to correct.
    """
    spark, columns = changes.sparkSession, ["db", "table", "op", "seq", *image_names(spec, "before"), *image_names(spec, "after")]
    changes = changes.select(*columns)
    done = read_batches(spark, f"{folder}/corrections", changes.schema).drop("batch")
    new = corrections(changes.unionByName(done), exports, at_seq, spec).select(*columns).checkpoint()
    if not new.isEmpty():
        topic = F.concat_ws(".", "db", "db", "table")
        write_topics(encode_records(with_source(new).withColumn("topic", topic), spec).select("topic", "seq", "op", "key", "value"), f"{folder}/topics", "append")
        append_batch(new, f"{folder}/corrections", at_seq)
    return read_batches(spark, f"{folder}/corrections", changes.schema).drop("batch")


def repair_replicas_from_export(spark: SparkSession, root: str, at_seq: int = position(85)) -> DataFrame:
    """The corrections that bring the shop replicas back in line with their exports."""
    changes, _ = decode_records(read_topics(spark, table_path(root, "topic_records")), ROW)
    exports = read_table(spark, table_path(root, "shop_exports"), table_export_schema(ROW))
    made = repair_replicas(changes, exports, at_seq, run_dir(spark, "repair_replicas"))
    key = F.coalesce("after_id", "before_id").alias("id")
    return made.select("db", "table", key, "op", *[F.col(f"after_{n}").alias(n) for n in ROW.names if n != "id"])


def erase_users(records: DataFrame, users: list[int], folder: str) -> tuple[DataFrame, DataFrame]:
    """Topic records without the keys that ever held one of ``users``, and the
    records set aside because they cannot be read and may hide one.

    A key goes with all its records: earlier and later ones, copies, tombstones and
    unreadable values.  A record without an id in its key is a key of its own.  The
    keys in question, few among all, are kept in ``folder``; payloads stay in place.
    """
    parsed_key = F.try_parse_json("key")
    text = F.coalesce(F.try_variant_get(parsed_key, "$.payload.id", "string"), F.try_variant_get(parsed_key, "$.id", "string"))
    own = F.concat_ws("/", F.lit("record"), "partition", "offset")
    keyed = records.withColumn("_key", F.coalesce(F.when(text.rlike("^-?[0-9]+$"), text), own))
    held = lambda side: F.coalesce(F.col(f"_env.{side}.user_id").isin(users), F.lit(False))
    read = parse_envelopes(keyed, ROW).select("topic", "_key", (F.col("_status") == "ok").alias("ok"), (held("before") | held("after")).alias("held"))
    keys = read.groupBy("topic", "_key").agg(F.max(F.col("ok") & F.col("held")).alias("erased"), F.max("ok").alias("readable"))
    keys.where("erased or not readable").select("topic", "_key", "erased").write.parquet(f"{folder}/keys")
    flagged = keyed.join(records.sparkSession.read.parquet(f"{folder}/keys"), ["topic", "_key"], "left")
    kept = flagged.where("erased is null or (not erased and value is null)")
    return kept.select(*records.columns), flagged.where("not erased and value is not null").select(*records.columns)


def erase_users_from_topics(spark: SparkSession, root: str, users: tuple[int, ...] = (101, 137)) -> DataFrame:
    """All shops' topics, rewritten without the users who asked to be erased."""
    work, records = run_dir(spark, "erase_users"), read_topics(spark, table_path(root, "topic_records"))
    kept, aside = erase_users(records, list(users), work)
    aside.write.parquet(f"{work}/set_aside")
    write_topics(kept, f"{work}/topics")
    return spark.read.schema(records.schema).parquet(f"{work}/topics").select("topic", "partition", "offset", "timestamp", "key", "value")
