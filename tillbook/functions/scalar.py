"""Scalar helpers: typed literals, SQL-text rendering and money rounding.

These produce JVM-side Column expressions only, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType



def ts_ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from text, a date or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from text or a date."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def money(column: Column | str, precision: int = 18) -> Column:
    """Cast to a two-place decimal, rounding half away from zero."""
    col = F.col(column) if isinstance(column, str) else column
    return F.round(col, 2).cast(DecimalType(precision, 2))


def format_ts(column: str | Column) -> Column:
    """Render a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` text (fraction
    dropped), NULL kept.  Built from the date and time fields, so the
    session time zone and its daylight-saving gaps cannot shift it."""
    col = F.col(column) if isinstance(column, str) else column
    text = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(col), F.month(col),
                           F.dayofmonth(col), F.hour(col), F.minute(col), F.second(col))
    return F.when(col.isNotNull(), text)


def byte_length(column: str | Column) -> Column:
    """Length in UTF-8 bytes (``length`` would count characters)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.octet_length(col)


def sql_string(column: str | Column, quote: str = "'") -> Column:
    """A SQL string literal for a value: backslashes and quotes escaped,
    NULL rendered as the keyword NULL."""
    col = F.col(column) if isinstance(column, str) else column
    text = col.cast("string")
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")),
                        F.lit(quote), F.lit("\\" + quote))
    return F.when(col.isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit(quote), escaped, F.lit(quote)))


def sql_number(column: str | Column) -> Column:
    """A SQL numeric literal: plain digits (decimals keep their scale),
    NULL rendered as the keyword NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("string"), F.lit("NULL"))


def ntz_micros(column: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, computed
    from its date and time-of-day fields so that the session time zone
    (and its daylight-saving gaps) cannot shift it."""
    col = F.col(column) if isinstance(column, str) else column
    return (F.unix_date(F.to_date(col)).cast("bigint") * 86_400_000_000
            + F.hour(col).cast("bigint") * 3_600_000_000
            + F.minute(col).cast("bigint") * 60_000_000
            + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint"))
