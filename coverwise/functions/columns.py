"""Column expressions used across the pipelines.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; none of it is a Python UDF.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta
from typing import Iterable, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = Union[datetime, str]

MONEY = "decimal(18,2)"

# Text of a signed integer: an optional sign followed by decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def as_datetime(value: TimeLike) -> datetime:
    """Accept a ``datetime`` or ISO text (``2025-12-31 12:00:00``)."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ts_lit(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def shift_days(value: TimeLike, days: int) -> datetime:
    """``value`` moved by whole days, keeping the time of day."""
    return as_datetime(value) + timedelta(days=days)


def shift_months(value: TimeLike, months: int) -> datetime:
    """``value`` moved by calendar months, clamping to the month's last day."""
    dt = as_datetime(value)
    index = dt.year * 12 + dt.month - 1 + months
    year, month = divmod(index, 12)
    day = min(dt.day, calendar.monthrange(year, month + 1)[1])
    return dt.replace(year=year, month=month + 1, day=day)


def signed_amount(amount: Column, is_refund: Column) -> Column:
    """Negate refunds; ``is_refund`` is any boolean condition."""
    return F.when(is_refund, -amount).otherwise(amount).cast(MONEY)


def integer_text(text: Column) -> Column:
    """The integer a reference names, or NULL.

    Accepts, after trimming blanks, an optional sign and decimal digits within
    the ``bigint`` range.  ``1e3``, ``12.0``, blank and NULL give NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def composite_key(parts: Iterable[Column], sep: str) -> Column:
    """Join parts with ``sep``; a NULL part is written as empty text, separators kept."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def mask_card(bin_: Column, last4: Column) -> Column:
    """Card number shown as ``<bin>******<last 4>``; NULL if either part is missing."""
    return F.concat(bin_, F.lit("******"), last4)


def row_hash(risk_key: Column, renewal_seq: Column, amendment_seq: Column,
             text: Column, entry_at: Column, paid_amount: Column) -> Column:
    """Lower-case hex SHA-256 of the values joined with no separator.

    Numbers are written in decimal, the time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``
    and money with two decimals.  A NULL part contributes empty text.
    """
    parts = [
        risk_key.cast("string"),
        renewal_seq.cast("string"),
        amendment_seq.cast("string"),
        text,
        F.date_format(entry_at, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
        paid_amount.cast(MONEY).cast("string"),
    ]
    return F.sha2(F.concat_ws("", *parts), 256)


def full_name(title: Column, first_name: Column, surname: Column, title_width: int = 10) -> Column:
    """Title (cut to ``title_width`` characters), first name and surname; NULL if any is NULL."""
    return F.concat(F.substring(title, 1, title_width), F.lit(" "), first_name, F.lit(" "), surname)


def format_cell(date: str, amount: str, reference: str, width: int = 10,
                missing_reference: str | None = None) -> Column:
    """Three-line report cell from the named columns: ``dd/MM/yyyy: ``, the amount, ``( reference )``.

    The reference is cut to ``width`` characters.  The cell is NULL when any
    part is NULL, unless ``missing_reference`` stands in for a NULL
    reference.  Built as one SQL expression, since reports hold dozens.
    """
    ref = f"substring(`{reference}`, 1, {int(width)})"
    if missing_reference is not None:
        ref = f"coalesce({ref}, '{missing_reference}')"
    return F.expr(
        f"concat(date_format(`{date}`, 'dd/MM/yyyy'), ': ', '\\n', "
        f"CAST(CAST(`{amount}` AS {MONEY}) AS STRING), '\\n', '( ', {ref}, ' )')"
    )


def last_filled(columns: list[str]) -> Column:
    """Value of the last non-NULL slot among the named columns (not necessarily the largest)."""
    return F.expr("coalesce(" + ", ".join(f"`{c}`" for c in reversed(columns)) + ")")


def slot_total(columns: list[str]) -> Column:
    """Sum of the named slot columns with NULL counted as zero."""
    zero = f"CAST(0 AS {MONEY})"
    return F.expr(f"CAST(" + " + ".join(f"coalesce(`{c}`, {zero})" for c in columns) + f" AS {MONEY})")
