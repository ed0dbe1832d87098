"""Compare a Spark job's rows with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["activity_log", "activity_log_prev", "change_events", "topic_records", "incoming_activity",
          "products", "schema_history", "binlog_events", "shop_exports"]


def data_dir(scale: str) -> str:
    """The folder of the test tables at one scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if abs(v) < 1e15 else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def compare(df, con, sql: str) -> tuple[bool, str]:
    names, expected = rows_of_duck(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark {df.columns} duckdb {names}"
    got = rows_of_spark(df)
    if got == expected:
        return True, f"{sum(got.values())} rows"
    missing = expected - got
    extra = got - expected
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(expected.values())}; "
                   f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
