"""Zone-less wall-clock time.

The activity table stores DATETIME values: a wall clock with no zone.  Spark's
``date_trunc``, ``date_format`` and ``timestampdiff`` pass such a value through
the session zone, which moves or rejects times that fall in a daylight-saving
gap.  Everything here is plain interval and decimal arithmetic on
TIMESTAMP_NTZ, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.values import _col


def ntz_epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_epoch_ms(ts) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to ``ts``, reading the wall clock
    as if it were UTC (the wire form of DATETIME).  Sub-millisecond digits are
    dropped toward zero."""
    interval = _col(ts) - ntz_epoch()
    return F.floor(interval.cast("decimal(24,6)") * F.lit(1000)).cast("bigint")


def from_epoch_ms(ms) -> Column:
    """The zone-less wall clock ``ms`` milliseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MILLISECOND", _col(ms), ntz_epoch())


def utc_epoch_ms(ts) -> Column:
    """Epoch milliseconds of a zoned TIMESTAMP (an instant)."""
    return F.unix_millis(_col(ts))


def to_second(ts) -> Column:
    """Truncate a zone-less time to whole seconds, dropping (never rounding)
    the fraction: 02:30:01.9 gives 02:30:01."""
    c = _col(ts)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("second"), c) % 1)


def truncate_ntz(ts, seconds: int) -> Column:
    """Truncate a zone-less time down to a multiple of ``seconds`` since the
    epoch (3600 for the hour, 900 for a quarter hour, 86400 for the day)."""
    step = seconds * 1000
    ms = to_epoch_ms(ts)
    return from_epoch_ms(F.floor(ms / F.lit(step)).cast("bigint") * F.lit(step))


def seconds_between(later, earlier) -> Column:
    """Exact difference ``later - earlier`` of two zone-less times, in seconds
    as a DECIMAL with microsecond digits (casting it to BIGINT drops the
    fraction toward zero)."""
    return (_col(later) - _col(earlier)).cast("decimal(24,6)")
