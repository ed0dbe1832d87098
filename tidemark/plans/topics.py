"""Jobs over raw topic records of several shop databases.

Records arrive as JSON text, wrapped or bare, interleaved across topics and
partitions, with redelivered runs under new offsets and a few damaged
values.  The consuming jobs decode each value once, set bad records aside,
and replay per (database, table, key) by log position, so redelivery and
interleaving do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions import from_epoch_ms, log_position, utc_epoch_ms
from tidemark.operators.changes import filter_captured, key_names, op_rank, topic_parts, with_key
from tidemark.operators.codec import decode_records, parse_envelopes, parse_once
from tidemark.operators.ordered import max_before_in_group, next_in_group
from tidemark.operators.replay import apply_changes, latest_changes
from tidemark.operators.versions import schema_as_of
from tidemark.session import run_dir
from tidemark.sources.tables import read_schema_history, read_table, table_path
from tidemark.sources.topics import read_topics
from tidemark.spec import ACTIVITY_WIDE, FILE_STRIDE, position, table_export_schema

ROW = ACTIVITY_WIDE
REPLICA_COLUMNS = ["db", "table", *ROW.names]


def _records(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    return read_topics(spark, table_path(root, "topic_records"), topics)


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    changes, _ = decode_records(_records(spark, root), ROW)
    return changes


def read_topic_records(spark: SparkSession, root: str,
                       topics: tuple[str, ...] = ("shop_kr.shop_kr.user_activity_log",
                                                  "shop_staging.shop_staging.user_activity_log")) -> DataFrame:
    """Stored records of the chosen topics, unchanged."""
    return _records(spark, root, list(topics)).select("topic", "partition", "offset", "key", "value")


def filter_captured_records(spark: SparkSession, root: str, databases: str = "shop_kr,shop_staging",
                            tables: str = r"shop_kr\.user_activity_log,shop_staging\..*") -> DataFrame:
    """Records whose topic's database and table match the include lists."""
    recs = _records(spark, root)
    _, db, table = topic_parts("topic")
    kept = filter_captured(recs, databases, tables, db=db, table=table)
    return kept.select("topic", "partition", "offset")


def decode_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed changes decoded from every record that holds a valid envelope."""
    changes = _decoded(spark, root)
    return changes.select(
        "topic", "partition", "offset", "db", "table", "op", "seq", "ts_ms",
        *[f"before_{n}" for n in ROW.names], *[f"after_{n}" for n in ROW.names],
    )


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition, what a consumer needs to resume and monitor:
    the offset range, records, tombstones, values set aside by decoding and
    the highest log position decoded.  Each value is parsed once and the
    counts combine map-side, so the shuffle carries one row per partition
    and task."""
    parsed = parse_envelopes(_records(spark, root), ROW)
    seq = F.when(F.col("_status") == "ok", log_position(F.col("_env.source.file"), F.col("_env.source.pos"),
                                                         F.col("_env.source.row")))
    return parsed.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("_status") == "tombstone").alias("n_tombstones"),
        F.count_if(~F.col("_status").isin("ok", "tombstone")).alias("n_rejected"),
        F.max(seq).alias("max_seq"),
    )


def rejected_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Records whose value is not a valid envelope, with the reason."""
    _, rejected = decode_records(_records(spark, root), ROW)
    return rejected


def captured_changes(records: DataFrame, databases: str, tables: str) -> tuple[DataFrame, DataFrame]:
    """Decode the records of captured tables only.  The include lists are
    applied to the topic name before any JSON is parsed."""
    _, db, table = topic_parts("topic")
    kept = filter_captured(records, databases, tables, db=db, table=table)
    return decode_records(kept, ROW)


def replicate_topics(records: DataFrame, databases: str, tables: str, out_dir: str | None = None) -> DataFrame:
    """The consuming batch job: current tables from the records of captured
    tables.  With ``out_dir`` it writes one replica folder per db and table
    (``db=<db>/table=<table>``) and the rejected records beside them."""
    changes, rejected = captured_changes(records, databases, tables)
    replica = apply_changes(changes, ROW, keep_scope=True)
    if out_dir is None:
        return replica
    spark = records.sparkSession
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    replica.write.mode("errorifexists").partitionBy("db", "table").parquet(f"{out_dir}/replica")
    back = spark.read.parquet(f"{out_dir}/replica")
    return back.select(*REPLICA_COLUMNS)


def replicate_topics_batch(spark: SparkSession, root: str, databases: str = "shop_.*",
                           tables: str = r".*\.user_activity_log") -> DataFrame:
    """Replicas of every captured shop table, written and read back."""
    return replicate_topics(_records(spark, root), databases, tables, run_dir(spark, "replicate_topics"))


def topics_table_as_of(spark: SparkSession, root: str, up_to_seq: int = position(41)) -> DataFrame:
    """Each table rebuilt from its topic records as of ``up_to_seq``."""
    return apply_changes(_decoded(spark, root), ROW, up_to_seq=up_to_seq, keep_scope=True).select(
        *REPLICA_COLUMNS
    )


def cross_shard_union_replica(spark: SparkSession, root: str, table: str = "user_activity_log") -> DataFrame:
    """The activity replicas of all shop databases in one table; databases
    whose rows lack the session id get nulls."""
    changes = _decoded(spark, root).where(F.col("table") == F.lit(table))
    rep = apply_changes(changes, ROW, keep_scope=True)
    return rep.select("db", *ROW.names)


def live_rows_per_day(spark: SparkSession, root: str, first_file: int = 8, last_file: int = 91) -> DataFrame:
    """Live rows of each table at the end of each binlog file (a day).

    Rather than replaying once per day, each key's changes are collapsed to
    its last change per file; consecutive files give the key's live
    intervals, which become +1 / -1 steps, and a running sum of the steps
    over the files gives the live count of every day in one pass."""
    changes = with_key(_decoded(spark, root), ROW)
    keys = ["db", "table", *key_names(ROW)]
    per_file = changes.withColumn("_f", F.floor(F.col("seq") / F.lit(FILE_STRIDE)).cast("bigint")).groupBy(
        *keys, "_f"
    ).agg(F.max_by(F.col("op"), F.struct("seq", op_rank().alias("r"))).alias("_op"))
    w = Window.partitionBy(*keys).orderBy("_f")
    spans = per_file.withColumn("_next_f", F.lead("_f").over(w)).where(F.col("_op") != "d")
    steps = spans.select("db", "table", F.explode(F.array(
        F.struct(F.col("_f").alias("f"), F.lit(1).alias("d")),
        F.struct(F.col("_next_f").alias("f"), F.lit(-1).alias("d")),
    )).alias("s")).where(F.col("s.f").isNotNull()).select("db", "table", "s.f", "s.d")
    deltas = steps.groupBy("db", "table", "f").agg(F.sum("d").alias("delta"))
    tables = per_file.select("db", "table").distinct()
    grid = tables.select("db", "table", F.explode(F.sequence(F.lit(first_file), F.lit(last_file))).alias("f"))
    early = deltas.where(F.col("f") < first_file).groupBy("db", "table").agg(F.sum("delta").alias("_base"))
    filled = grid.join(deltas, ["db", "table", "f"], "left").join(early, ["db", "table"], "left")
    run = Window.partitionBy("db", "table").orderBy("f").rowsBetween(Window.unboundedPreceding, 0)
    live = F.coalesce(F.col("_base"), F.lit(0)) + F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(run)
    return filled.select("db", "table", F.col("f").cast("int").alias("file_no"), live.cast("bigint").alias("live_rows"))


def with_key_id(records: DataFrame, key: str = "key") -> DataFrame:
    """Add ``key_id``, the id in a wrapped or bare JSON key."""
    parsed = F.from_json(F.col(key), "payload struct<id: bigint>, id bigint")
    k = parse_once(records, parsed, "_k")
    return k.withColumn("key_id", F.coalesce(F.col("_k.payload.id"), F.col("_k.id"))).drop("_k")


def missing_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Deletes that are not followed, within their topic, partition and key,
    by a tombstone as the next record."""
    parsed = with_key_id(parse_envelopes(_records(spark, root), ROW))
    seqd = parsed.where(F.col("_status").isin("ok", "tombstone")).select(
        "topic", "partition", "offset", "key_id",
        (F.col("_status") == "tombstone").alias("_tomb"), F.col("_env.op").alias("op"),
    )
    nxt = next_in_group(seqd, ["topic", "partition", "key_id"], ["offset"],
                        {"next_offset": "offset", "_next_tomb": "_tomb"})
    bad = nxt.where(~F.col("_tomb") & (F.col("op") == "d") & ~F.coalesce(F.col("_next_tomb"), F.lit(False)))
    return bad.select("topic", "partition", "offset", "key_id", "next_offset")


def out_of_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered after an earlier-offset record of the same key with
    a higher log position."""
    changes = with_key(_decoded(spark, root), ROW).select("topic", "partition", "offset", "key_id", "seq")
    prior = max_before_in_group(changes, ["topic", "partition", "key_id"], ["offset"], "seq", "prior_max_seq")
    return prior.where(F.col("prior_max_seq") > F.col("seq")).select(
        "topic", "partition", "offset", "key_id", "seq", "prior_max_seq")


def doubtful_keys(records: DataFrame) -> DataFrame:
    """Keys whose newest records were set aside by decoding, so that a replica
    may hold an older row: per topic, partition and key, how many records were set
    aside after the last decoded one, and their offsets.

    Only offsets and keys of the parsed records are kept for the second look, and
    both looks combine map-side, so a hot key never gathers in one task.
    """
    group = ["topic", "partition", "key_id"]
    parsed = with_key_id(parse_envelopes(records, ROW)).where((F.col("_status") != "tombstone") & F.col("key_id").isNotNull())
    seen = parsed.select(*group, "offset", (F.col("_status") == "ok").alias("_ok")).checkpoint()
    aside = seen.where(~F.col("_ok"))
    decoded = seen.where("_ok").join(aside.select(*group).distinct(), group, "left_semi").groupBy(*group).agg(F.max("offset").alias("_decoded"))
    newer = aside.join(decoded, group, "left").where(F.col("_decoded").isNull() | (F.col("offset") > F.col("_decoded")))
    return newer.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_set_aside"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def doubtful_replica_rows(spark: SparkSession, root: str) -> DataFrame:
    """Replica rows to check because newer records of their keys are unreadable."""
    return doubtful_keys(_records(spark, root))


def export_drift(changes: DataFrame, exports: DataFrame, before_seq: int) -> DataFrame:
    """Per table and day, rows that only the export has, only the replica has, or
    that differ, with the replica as it stood before position ``before_seq``.
    The day is the exported row's, or the replica's where there is no other."""
    live = latest_changes(changes, ROW, up_to_seq=before_seq - 1).where(F.col("op") != "d")
    key, values = ["db", "table", "id"], [n for n in ROW.names if n != "id"]
    ours = live.select("db", "table", F.col("key_id").alias("id"), F.struct(*[F.col(f"after_{n}").alias(n) for n in values]).alias("_ours"))
    theirs = exports.select(*key, F.struct(*values).alias("_theirs"))
    both = ours.join(theirs, key, "full_outer").where(~F.col("_ours").eqNullSafe(F.col("_theirs")))
    day = F.when(F.col("_theirs").isNull(), F.col("_ours.timestamp")).otherwise(F.col("_theirs.timestamp")).cast("date")
    return both.groupBy("db", "table", day.alias("day")).agg(
        F.count_if(F.col("_ours").isNull()).alias("n_missing"), F.count_if(F.col("_theirs").isNull()).alias("n_extra"),
        F.count_if(F.col("_ours").isNotNull() & F.col("_theirs").isNotNull()).alias("n_differing"))


def replica_vs_export_drift(spark: SparkSession, root: str, before_seq: int = position(85)) -> DataFrame:
    """How far the replicas of the shop tables are from their later exports."""
    exports = read_table(spark, table_path(root, "shop_exports"), table_export_schema(ROW))
    return export_drift(_decoded(spark, root), exports, before_seq)


def compact_topics(spark: SparkSession, root: str) -> DataFrame:
    """Log compaction: the last record per topic, partition and exact key
    text, and nothing for keys whose last record is a tombstone."""
    recs = _records(spark, root)
    last = recs.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value"), F.col("offset")).alias("_l")
    )
    return last.where(F.col("_l.value").isNotNull()).select(
        "topic", "partition", F.col("_l.offset").alias("offset"), "key", F.col("_l.value").alias("value")
    )


def approx_distinct_keys_per_topic(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Records and approximately distinct keys per topic and UTC day of
    broker time, by a sketch of 2^``lg_k`` slots that is exact for small groups."""
    recs = _records(spark, root)
    day = F.to_date(from_epoch_ms(utc_epoch_ms("timestamp"))).alias("day")
    return recs.groupBy("topic", day).agg(
        F.count(F.lit(1)).alias("n_records"), F.hll_sketch_estimate(F.hll_sketch_agg("key", F.lit(lg_k))).alias("approx_keys")
    )


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_schema_history(spark, table_path(root, "schema_history"))


def schema_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded change with the schema version in force at its position."""
    changes = _decoded(spark, root).select("topic", "partition", "offset", "db", "table", "seq")
    tagged = schema_as_of(changes, _history(spark, root))
    return tagged.select("topic", "partition", "offset", "db", "table", "seq", "version", "columns")


_IMAGE_KEYS_SCHEMA = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("before", T.MapType(T.StringType(), T.StringType())),
        T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    ])),
    T.StructField("before", T.MapType(T.StringType(), T.StringType())),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
])


def schema_conformance_check(spark: SparkSession, root: str) -> DataFrame:
    """Row images whose field names differ from the columns of the schema
    version in force, or that have no version at all."""
    parsed = parse_envelopes(_records(spark, root), ROW).where(F.col("_status") == "ok")
    parsed = parse_once(parsed, F.from_json(F.col("value"), _IMAGE_KEYS_SCHEMA), "_m")
    src = parsed.select(
        "topic", "partition", "offset", F.col("_env.source.db").alias("db"),
        F.col("_env.source.table").alias("table"),
        (F.substring_index(F.col("_env.source.file"), ".", -1).try_cast("bigint") * F.lit(FILE_STRIDE)
         + F.col("_env.source.pos") * 10 + F.col("_env.source.row")).alias("seq"),
        "_m",
    )
    images = src.select(
        "topic", "partition", "offset", "db", "table", "seq",
        F.explode(F.array(
            F.struct(F.lit("before").alias("image"),
                     F.coalesce(F.col("_m.payload.before"), F.col("_m.before")).alias("fields")),
            F.struct(F.lit("after").alias("image"),
                     F.coalesce(F.col("_m.payload.after"), F.col("_m.after")).alias("fields")),
        )).alias("_i"),
    ).where(F.col("_i.fields").isNotNull()).select(
        "topic", "partition", "offset", "db", "table", "seq", F.col("_i.image").alias("image"),
        F.map_keys("_i.fields").alias("_names"),
    )
    tagged = schema_as_of(images, _history(spark, root))
    extra = F.array_sort(F.array_except(F.col("_names"), F.coalesce(F.col("columns"), F.array().cast("array<string>"))))
    missing = F.array_sort(F.array_except(F.coalesce(F.col("columns"), F.array().cast("array<string>")), F.col("_names")))
    out = tagged.select(
        "topic", "partition", "offset", "image", F.col("version").isNull().alias("no_version"),
        extra.alias("extra_fields"),
        missing.alias("missing_fields"),
    )
    return out.where(F.col("no_version") | (F.size("extra_fields") > 0) | (F.size("missing_fields") > 0))
