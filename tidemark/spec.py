"""Table descriptions and log positions.

A ``TableSpec`` says everything the operators need to know about a captured
table: where it lives (database and table name), its declared columns with
their Spark types, which columns form the primary key, which strings have a
length limit and which columns may be null.  Operators never hard-code the
activity table; they read its layout from a spec, so the same code handles any
keyed table, including composite keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# A log position packs (binlog file number, byte offset, row in event) into one
# BIGINT: file * 10^13 + pos * 10 + row.  Ordering positions orders the log.
FILE_STRIDE = 10**13


def position(file_no: int, pos: int = 0, row: int = 0) -> int:
    """The log position of ``row`` at byte ``pos`` of binlog file ``file_no``."""
    return file_no * FILE_STRIDE + pos * 10 + row


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_chars: int | None = None


@dataclass(frozen=True)
class TableSpec:
    db: str
    table: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ("id",)
    generated: str | None = None  # column the table fills itself (AUTO_INCREMENT)
    extra: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def value_names(self) -> list[str]:
        """Columns that are not part of the key."""
        return [n for n in self.names if n not in self.key]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_columns(self, *extra: ColumnSpec) -> "TableSpec":
        return TableSpec(self.db, self.table, self.columns + tuple(extra), self.key, self.generated)

    def qualified(self) -> str:
        return f"{self.db}.{self.table}"


# The shop's activity table: one row per user action, declared with every
# column NOT NULL, VARCHAR(255) names, VARCHAR(50) event types, a 32-bit FLOAT
# price and a zone-less DATETIME.
ACTIVITY = TableSpec(
    db="shop",
    table="user_activity_log",
    columns=(
        ColumnSpec("id", T.LongType()),
        ColumnSpec("user_id", T.LongType()),
        ColumnSpec("product_id", T.LongType()),
        ColumnSpec("product_name", T.StringType(), max_chars=255),
        ColumnSpec("product_price", T.FloatType()),
        ColumnSpec("event_type", T.StringType(), max_chars=50),
        ColumnSpec("timestamp", T.TimestampNTZType()),
    ),
    key=("id",),
    generated="id",
)

# Row layout of the activity tables carried on topics: shop databases that
# later added a nullable session id share one reading schema.
ACTIVITY_WIDE = ACTIVITY.with_columns(
    ColumnSpec("session_id", T.StringType(), nullable=True, max_chars=64)
)

# The raw catalog the writer copies product name and price from.
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

# Raw write requests before validation: ids arrive as text.
INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]
)

# Raw topic records as stored: one row per Kafka-style record.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMA_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
        T.StructField("ddl", T.StringType()),
    ]
)


def table_export_schema(spec: TableSpec) -> T.StructType:
    """An export of several tables with one layout: database and table name, then the row."""
    return T.StructType([T.StructField("db", T.StringType()), T.StructField("table", T.StringType()), *spec.schema.fields])


# Stored layout of a typed change feed of the activity table, as exported by
# the capture side: images first, then source coordinates.
def stored_feed_schema(spec: TableSpec = ACTIVITY) -> T.StructType:
    fields = []
    for side in ("before", "after"):
        fields += [T.StructField(f"{side}_{c.name}", c.dtype, True) for c in spec.columns]
    fields += [
        T.StructField("source_db", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("source_row", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
    return T.StructType(fields)


def image_names(spec: TableSpec, side: str) -> list[str]:
    return [f"{side}_{n}" for n in spec.names]
