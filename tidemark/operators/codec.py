"""JSON record format of the change topics.

Each change is published as a key record ``{"id": k}`` and a value record
holding the envelope ``{before, after, source, op, ts_ms}``.  With the
connector's default converter both are wrapped as
``{"schema": <layout>, "payload": <data>}``; some producers send them bare.
Row timestamps travel as epoch milliseconds of the wall clock read as UTC.

Encoding uses ``to_json`` with explicit nulls; the fixed schema block is
spliced in as text, so it is built once per query, not per row.  Decoding uses
``from_json`` with an explicit schema and a corrupt-record field, so
malformed text is caught instead of silently turning into nulls.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import from_epoch_ms, log_position, to_epoch_ms
from tidemark.spec import TableSpec

OPS = ("r", "c", "u", "d")

_CONNECT_TYPES = {
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.StringType: "string",
    T.FloatType: "float",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
}


def _wire_type(dtype: T.DataType) -> T.DataType:
    """Spark type of a row column on the wire (times become epoch ms)."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return T.LongType()
    return dtype


def wire_image_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c.name, _wire_type(c.dtype), True) for c in spec.columns])


SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
    ]
)


def envelope_schema(spec: TableSpec) -> T.StructType:
    image = wire_image_schema(spec)
    return T.StructType(
        [
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )


def record_schema(spec: TableSpec) -> T.StructType:
    """Reading schema of a record's value: a bare envelope or one wrapped under ``payload``."""
    env = envelope_schema(spec)
    return T.StructType([T.StructField("payload", env), *env.fields])


def _connect_field(name: str, dtype: T.DataType, optional: bool) -> dict:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return {"type": "int64", "optional": optional, "name": "io.debezium.time.Timestamp",
                "version": 1, "field": name}
    return {"type": _CONNECT_TYPES[type(dtype)], "optional": optional, "field": name}


def value_schema_block(spec: TableSpec, topic: str) -> str:
    """The converter's schema block describing an envelope of ``spec``."""
    row = [_connect_field(c.name, c.dtype, c.nullable) for c in spec.columns]
    source = [
        {"type": "string", "optional": False, "field": "db"},
        {"type": "string", "optional": True, "field": "table"},
        {"type": "string", "optional": False, "field": "file"},
        {"type": "int64", "optional": False, "field": "pos"},
        {"type": "int32", "optional": False, "field": "row"},
    ]
    block = {
        "type": "struct",
        "fields": [
            {"type": "struct", "fields": row, "optional": True, "name": f"{topic}.Value", "field": "before"},
            {"type": "struct", "fields": row, "optional": True, "name": f"{topic}.Value", "field": "after"},
            {"type": "struct", "fields": source, "optional": False,
             "name": "io.debezium.connector.mysql.Source", "field": "source"},
            {"type": "string", "optional": False, "field": "op"},
            {"type": "int64", "optional": True, "field": "ts_ms"},
        ],
        "optional": False,
        "name": f"{topic}.Envelope",
        "version": 2,
    }
    return json.dumps(block, separators=(",", ":"))


def key_schema_block(spec: TableSpec, topic: str) -> str:
    fields = [_connect_field(k, spec.column(k).dtype, False) for k in spec.key]
    block = {"type": "struct", "fields": fields, "optional": False, "name": f"{topic}.Key"}
    return json.dumps(block, separators=(",", ":"))


def _wire_image(spec: TableSpec, side: str) -> Column:
    cols = []
    for c in spec.columns:
        v = F.col(f"{side}_{c.name}")
        if isinstance(c.dtype, T.TimestampNTZType):
            v = to_epoch_ms(v)
        cols.append(v.alias(c.name))
    present = F.col(f"{side}_{spec.key[0]}").isNotNull()
    return F.when(present, F.struct(*cols)).alias(side)


def _wrap(schema_text: str, payload_json: Column) -> Column:
    return F.concat(F.lit('{"schema":' + schema_text + ',"payload":'), payload_json, F.lit("}"))


def encode_records(changes: DataFrame, spec: TableSpec, topic: str | None = None,
                   with_schema: bool = True) -> DataFrame:
    """Turn a typed feed into JSON ``key`` and ``value`` text.

    The feed needs ``op``, ``ts_ms``, the images, and source coordinates
    ``db``, ``table``, ``source_file``, ``source_pos``, ``source_row``.
    Absent images are written as explicit nulls.  Other columns are carried.
    """
    topic_name = topic or f"{spec.db}.{spec.db}.{spec.table}"
    opts = {"ignoreNullFields": "false"}
    key_payload = F.to_json(
        F.struct(*[F.when(F.col("op") == "d", F.col(f"before_{k}")).otherwise(F.col(f"after_{k}")).alias(k)
                   for k in spec.key]),
        opts,
    )
    source = F.struct(
        F.col("db").alias("db"),
        F.col("table").alias("table"),
        F.col("source_file").alias("file"),
        F.col("source_pos").alias("pos"),
        F.col("source_row").alias("row"),
    )
    envelope = F.to_json(
        F.struct(_wire_image(spec, "before"), _wire_image(spec, "after"), source.alias("source"),
                 F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms")),
        opts,
    )
    if with_schema:
        key = _wrap(key_schema_block(spec, topic_name), key_payload)
        value = _wrap(value_schema_block(spec, topic_name), envelope)
    else:
        key, value = key_payload, envelope
    return changes.select("*", key.alias("key"), value.alias("value"))


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` (an expensive expression such as ``from_json``) as
    column ``name``, evaluated once per row.

    Projections that read several fields of a parsed struct would otherwise
    be collapsed into one, repeating the parse for every field read.  A
    one-element ``explode`` is a generator, which the optimizer does not
    collapse into later projections."""
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def parse_envelopes(records: DataFrame, spec: TableSpec, value: str = "value") -> DataFrame:
    """Parse each value once into ``_env`` (the envelope, wrapped or bare),
    and classify it in ``_status``: ``tombstone`` (null value), ``ok``, or a
    rejection reason (``malformed``, ``no_op``, ``bad_op``, ``no_source``).

    Values are read as variants, so a field of another type than declared becomes
    null (or is converted, as text that holds a number is) and the rest stays.  The
    parser stops at the end of the first value and would accept any text behind it,
    so each is parsed inside a list, which must hold it alone."""
    held = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    j = parse_once(records, held, "_v")
    j = j.withColumn("_more", F.try_variant_get("_v", "$[1]", "variant").isNotNull())
    j = parse_once(j, F.try_variant_get("_v", "$[0]", record_schema(spec).simpleString()), "_j")
    bare = F.struct(*[F.col(f"_j.{f}").alias(f) for f in ("before", "after", "source", "op", "ts_ms")])
    broken = F.col("_j").isNull() | F.col("_more")
    j = parse_once(j.select(*records.columns, broken.alias("_broken"), "_j"), F.coalesce(F.col("_j.payload"), bare), "_env").drop("_j")
    status = (
        F.when(F.col(value).isNull(), F.lit("tombstone"))
        .when(F.col("_broken"), F.lit("malformed"))
        .when(F.col("_env.op").isNull(), F.lit("no_op"))
        .when(~F.col("_env.op").isin(*OPS), F.lit("bad_op"))
        .when(F.col("_env.source").isNull(), F.lit("no_source"))
        .otherwise(F.lit("ok"))
    )
    return j.select(*records.columns, status.alias("_status"), "_env")


def _typed_image(spec: TableSpec, side: str) -> list[Column]:
    out = []
    for c in spec.columns:
        v = F.col(f"_env.{side}.{c.name}")
        if isinstance(c.dtype, T.TimestampNTZType):
            v = from_epoch_ms(v)
        out.append(v.cast(c.dtype).alias(f"{side}_{c.name}"))
    return out


def envelope_columns(spec: TableSpec) -> list[Column]:
    """Typed feed columns from a parsed envelope ``_env``."""
    src = "_env.source"
    return [
        F.col(f"{src}.db").alias("db"),
        F.col(f"{src}.table").alias("table"),
        F.col("_env.op").alias("op"),
        log_position(F.col(f"{src}.file"), F.col(f"{src}.pos"), F.col(f"{src}.row")).alias("seq"),
        F.col("_env.ts_ms").alias("ts_ms"),
        F.col(f"{src}.file").alias("source_file"),
        F.col(f"{src}.pos").alias("source_pos"),
        F.col(f"{src}.row").alias("source_row"),
        F.col(f"{src}.snapshot").alias("snapshot"),
        *_typed_image(spec, "before"),
        *_typed_image(spec, "after"),
    ]


def decode_records(records: DataFrame, spec: TableSpec, value: str = "value",
                   carry: tuple[str, ...] = ("topic", "partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Turn JSON topic records, wrapped or bare, into a typed feed.

    Returns ``(changes, rejected)``.  Tombstones (null values) produce neither.
    A value is decoded when it is a JSON object whose envelope has an op in
    r, c, u, d and a source; anything else (cut-short text, ``{}``, a missing
    op) is rejected with its raw value and the reason.  Repeats are kept.
    """
    return split_parsed(parse_envelopes(records, spec, value), spec, value, carry)


def split_parsed(parsed: DataFrame, spec: TableSpec, value: str = "value",
                 carry: tuple[str, ...] = ("topic", "partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """``(changes, rejected)`` from the output of ``parse_envelopes``; persist
    ``parsed`` first when both are written, so each value is parsed once."""
    carried = [c for c in carry if c in parsed.columns]
    changes = parsed.where(F.col("_status") == "ok").select(*carried, *envelope_columns(spec))
    rejected = parsed.where(~F.col("_status").isin("ok", "tombstone")).select(
        *carried, F.col(value).alias("value"), F.col("_status").alias("reason")
    )
    return changes, rejected
