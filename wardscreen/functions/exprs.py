"""Column expressions shared by the jobs. All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, written out so that Java regexes and RE2 (used by DuckDB in the tests)
# read the same class: ASCII space and controls, NEL, NBSP, Ogham space, the U+2000 block,
# line and paragraph separators, narrow NBSP, math space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# First number in a free-text dose: optional sign, optional digits, optional point, digits.
DOSE_PATTERN = r"[+-]?[0-9]*\.?[0-9]+"

MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark ``trim`` removes only spaces)."""
    return F.regexp_replace(col(c), STRIP_PATTERN, "")


def blank_to_null(c: str | Column) -> Column:
    stripped = strip_unicode(c)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def dose_number(c: str | Column) -> Column:
    """First signed decimal number in a dose text; null when there is none.

    ``2-4`` reads 2, ``1,000`` reads 1 and ``1e-05`` reads 1: units and ranges are ignored.
    ``try_cast`` keeps ANSI mode from failing on the empty string of a non-match.
    """
    return F.regexp_extract(col(c), DOSE_PATTERN, 0).try_cast("double")


def is_iv(route: str | Column) -> Column:
    """Intravenous when the upper-cased route contains ``IV``; a null route is not IV."""
    return F.upper(F.coalesce(col(route), F.lit(""))).contains("IV")


def is_icu(careunit: str | Column) -> Column:
    """Intensive care when the upper-cased unit name contains ``ICU`` or ``INTENSIVE``."""
    unit = F.upper(F.coalesce(col(careunit), F.lit("")))
    return unit.contains("ICU") | unit.contains("INTENSIVE")


def stay_hours(intime: str | Column, outtime: str | Column) -> Column:
    """Exact fractional hours of a stay; open, missing or negative stays count as 0."""
    micros = F.timestamp_diff("MICROSECOND", col(intime), col(outtime))
    hours = micros.cast("double") / F.lit(MICROS_PER_HOUR)
    return F.when(hours.isNull() | (hours < 0), F.lit(0.0)).otherwise(hours)


def is_quick(hours: str | Column, limit_hours: float = 6.0) -> Column:
    h = col(hours)
    return (h > 0) & (h < F.lit(limit_hours))


def ratio_half_up_4(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half up to 4 decimals in exact integer arithmetic.

    ``floor((20000 a + b) / (2 b)) / 10000``: binary floating point and ``bround`` disagree on
    ties such as 3/160, integer division does not.
    """
    a = col(num).cast("long")
    b = col(den).cast("long")
    return (F.floor((F.lit(20000) * a + b) / (F.lit(2) * b)) / F.lit(10000.0)).cast("double")


#: Hours that a bucket spans: enough rows of a patient for few to lie at its edges.
BUCKET_HOURS = 24


def time_bucket(ts: str | Column, hours: int = BUCKET_HOURS) -> Column:
    """The number of a timestamp_ntz's stretch of ``hours`` since 1970, without going through a session
    time zone."""
    t = col(ts)
    hour = (F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(t).cast("long"))
    return F.floor(hour / hours).cast("long")


NULL_BUCKET_BASE = 4_000_000_000_000_000_000


def nulls_last_bucket(ts: str | Column, tie: str | Column, tie_width: int = 1 << 16,
                      hours: int = BUCKET_HOURS) -> Column:
    """A bucket that is monotone in ``(ts nulls last, tie)``.

    Rows with a time fall into buckets of ``hours``; rows without one come after every timed row and
    are spread over buckets of ``tie_width`` consecutive tie-breaker values, so that even a
    group holding many untimed rows is split across tasks.
    """
    return F.when(col(ts).isNull(),
                  F.lit(NULL_BUCKET_BASE) + F.coalesce(F.floor(col(tie) / tie_width).cast("long"),
                                                       F.lit(1 << 40))
                  ).otherwise(time_bucket(ts, hours))
