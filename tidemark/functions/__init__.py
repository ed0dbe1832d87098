"""Column expressions built only from Spark built-ins, so they stay inside
whole-stage code generation and give the same answer under any session zone."""

from tidemark.functions.time import (
    from_epoch_ms,
    ntz_epoch,
    seconds_between,
    to_epoch_ms,
    to_second,
    truncate_ntz,
    utc_epoch_ms,
)
from tidemark.functions.values import (
    change_key,
    file_number,
    is_finite_float,
    log_position,
    md5_number,
    strict_bigint,
    to_cents,
    trim_ascii,
)

__all__ = [
    "change_key",
    "file_number",
    "from_epoch_ms",
    "is_finite_float",
    "log_position",
    "md5_number",
    "ntz_epoch",
    "seconds_between",
    "strict_bigint",
    "to_cents",
    "to_epoch_ms",
    "to_second",
    "trim_ascii",
    "truncate_ntz",
    "utc_epoch_ms",
]
