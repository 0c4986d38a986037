"""Column expressions used across the library.

Everything here is built from ``pyspark.sql.functions`` so that it stays inside
whole-stage code generation; none of it runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order timestamp shapes, after trimming: "yyyy-MM-dd HH:mm:ss",
# "yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd HH:mm" and a bare "yyyy-MM-dd" (midnight).
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?|T\d{2}:\d{2}:\d{2})?$"

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space (U+2000-U+200A), line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MONEY_SUM = "decimal(31,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove surrounding Unicode white space; plain ``trim`` only removes spaces."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def parse_timestamp_text(c: str | Column) -> Column:
    """Parse raw timestamp text into ``timestamp_ntz``, one value at a time.

    The text is trimmed and must have one of the accepted shapes; impossible
    dates or times (2023-02-30, 25:00) and any other text give null.  The
    shape check runs first so that lenient forms ``try_cast`` would accept on
    its own ("2023", "2023-01", fractional seconds) are rejected.
    """
    text = strip_whitespace(c)
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def day_type(ts: str | Column) -> Column:
    """'weekend' on Saturday and Sunday, 'weekday' otherwise (null included)."""
    return F.when(F.weekday(_col(ts)) >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))


def year_month(ts: str | Column) -> Column:
    """Month label yyyy-MM taken from the date fields, not through a time zone."""
    t = _col(ts)
    return F.format_string("%04d-%02d", F.year(t), F.month(t))


def iso_week_year(ts: str | Column) -> Column:
    """ISO-8601 week-numbering year (2023-01-01 belongs to 2022)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def zero_if_null_sum(c: str | Column, dtype: str = MONEY_SUM) -> Column:
    """Sum that ignores nulls and gives 0 (not null) when every value is null, as ``dtype``.

    The type is fixed so that a sum of line totals and a sum of per-order totals
    publish the same column type.
    """
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(dtype)


def round_half_even_ratio(num: str | Column, den: str | Column, scale_factor: int) -> Column:
    """Round ``num / den`` half to even on a grid of ``1 / scale_factor``.

    ``num`` and ``den`` must be exact (integral decimals or longs).  The
    quotient is rounded with integer arithmetic, so no binary floating point
    or truncated decimal division can move a value across a tie.  Returns a
    double; null when ``den`` is 0 or null.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    flip = d < 0
    n = F.when(flip, -n).otherwise(n)
    d = F.when(flip, -d).otherwise(d)
    safe_d = F.when(d == 0, F.lit(1).cast("decimal(38,0)")).otherwise(d)
    q0 = (n.cast("decimal(38,0)") - F.pmod(n, safe_d)) / safe_d
    q = q0.cast("decimal(38,0)")
    r = F.pmod(n, safe_d)
    twice = r * 2
    up = (twice > safe_d) | ((twice == safe_d) & (F.pmod(q, F.lit(2).cast("decimal(38,0)")) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return F.when(d != 0, rounded.cast("double") / F.lit(float(scale_factor)))
