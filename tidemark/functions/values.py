"""Value rules shared by the table and feed operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import FILE_STRIDE

# ASCII white space as the writer trims it: space, tab, line feed, vertical
# tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c) -> Column:
    """Strip ASCII white space (only) from both ends."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def strict_bigint(c) -> Column:
    """Text to BIGINT by the table's rule: trim ASCII white space, then an
    optional sign and ASCII digits that fit 64 bits; anything else is null.
    Full-width digits, decimals, exponents and empty strings fail."""
    t = trim_ascii(c)
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint"))


def is_finite_float(c) -> Column:
    """True when a FLOAT or DOUBLE is neither NaN nor infinite; null stays null."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def to_cents(price) -> Column:
    """Price in integer cents: the FLOAT widened exactly to DOUBLE, times 100,
    rounded half away from zero."""
    return F.round(_col(price).cast("double") * F.lit(100.0), 0).cast("bigint")


def change_key(key: str = "id", op: str = "op") -> Column:
    """Primary key of a change: taken from the old image on a delete, from the
    new image otherwise."""
    return F.when(F.col(op) == "d", F.col(f"before_{key}")).otherwise(F.col(f"after_{key}"))


def file_number(source_file) -> Column:
    """Binlog file number: the digits after the last dot of the file name."""
    return F.substring_index(_col(source_file), ".", -1).try_cast("bigint")


def log_position(source_file, pos, row) -> Column:
    """Orderable log position: file number * 10^13 + pos * 10 + row."""
    return (
        file_number(source_file) * F.lit(FILE_STRIDE)
        + _col(pos).cast("bigint") * F.lit(10)
        + _col(row).cast("bigint")
    )


def md5_number(c, hex_digits: int = 8) -> Column:
    """The number given by the first ``hex_digits`` hex digits of the MD5 of the
    value's decimal text; any engine with MD5 reproduces it."""
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, hex_digits), 16, 10).cast("bigint")
