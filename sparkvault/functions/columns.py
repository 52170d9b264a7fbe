"""Column expressions shared by loads, checks and reports. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkvault.model import SALE_RANGE_BOUNDS


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of the session time zone (a
    datetime literal would be read as local time and shifted by the cast)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def sale_range(sale_date: Column | str, bounds=SALE_RANGE_BOUNDS) -> Column:
    """Stored date range of a sale: 1 before the first bound, one more per bound reached.

    A date on a bound belongs to the later range. NULL dates give NULL."""
    d = F.col(sale_date) if isinstance(sale_date, str) else sale_date
    expr = F.lit(1)
    for b in bounds:
        expr = expr + F.when(d >= ntz(b), 1).otherwise(0)
    return F.when(d.isNotNull(), expr.cast("int"))


def quarter_label(ts: Column | str) -> Column:
    """Calendar quarter of a timestamp written 'YYYY-Qn'."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def text_width(c: Column | str) -> Column:
    """Width as the warehouse counts it: Unicode characters after removing trailing blanks."""
    col = F.col(c) if isinstance(c, str) else c
    return F.char_length(F.rtrim(col))


def too_wide(c: Column | str, width: int) -> Column:
    return F.coalesce(text_width(c) > F.lit(width), F.lit(False))


def decimal_fits(c: Column | str, integer_digits: int = 8, fraction_digits: int = 2) -> Column:
    """True when a decimal value fits the declared precision; NULL passes."""
    col = F.col(c) if isinstance(c, str) else c
    limit = F.lit(10 ** integer_digits).cast(f"decimal({integer_digits + fraction_digits + 1},0)")
    scaled_ok = (col * F.lit(10 ** fraction_digits)) == F.floor(col * F.lit(10 ** fraction_digits))
    return F.coalesce((F.abs(col) < limit) & scaled_ok, F.lit(True))


# Change rules of a satellite. Each compares one tracked column of the current version with the
# staged value and says whether that column changed.

def _exact(old: Column, new: Column) -> Column:
    # Three-valued: NULL on either side is not a change.
    return old != new


def _null_safe(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def _case_blind(old: Column, new: Column) -> Column:
    # Ignores letter case (Unicode lower-casing) and trailing blanks; NULL is not a change.
    return F.lower(F.rtrim(old)) != F.lower(F.rtrim(new))


CHANGE_RULES = {"exact": _exact, "null_safe": _null_safe, "case_blind": _case_blind}


def column_changed(old: Column, new: Column, rule: str = "exact") -> Column:
    return F.coalesce(CHANGE_RULES[rule](old, new), F.lit(False))


def any_changed(pairs, rule: str = "exact") -> Column:
    """True when any (old, new) pair changed under the rule."""
    return reduce(or_, [column_changed(o, n, rule) for o, n in pairs])


def instant_micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def ntz_of_micros(micros: Column | str) -> Column:
    """The TIMESTAMP_NTZ that lies so many microseconds after 1970."""
    c = F.col(micros) if isinstance(micros, str) else micros
    seconds = (c.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
