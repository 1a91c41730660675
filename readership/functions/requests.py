"""Column expressions for the rules that classify a request.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and are pushed into the Parquet scan where Spark can.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The path prefix that is cut off before a path is compared with a slug.  Its
# length is what matters, not its text: '/article/x' and '/archive/x' both give
# slug 'x', and '/articles/x' gives '/x'.
ARTICLE_PREFIX = "/articles"
SLUG_START = len(ARTICLE_PREFIX) + 1

HOME_PATH = "/"
NOT_FOUND_STATUS = "404 NOT FOUND"
OK_STATUS = "200 OK"

SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Integral division of longs (SQL ``div``), exact where a double quotient is not."""
    return F.call_function("div", a, b)


def slug_of(path="path") -> Column:
    """The path without its first nine characters; '' for shorter paths, NULL for NULL."""
    return F.substr(_col(path), F.lit(SLUG_START))


def is_view(path="path", status="status") -> Column:
    """A view is a request off the home page that did not end in '404 NOT FOUND'.

    NULL paths and NULL statuses are not views.  The explicit NOT NULL tests
    let Spark push ``IsNotNull`` filters into the Parquet reader.
    """
    p, s = _col(path), _col(status)
    return p.isNotNull() & s.isNotNull() & (p != F.lit(HOME_PATH)) & (s != F.lit(NOT_FOUND_STATUS))


def is_error(status="status") -> Column:
    """True for any non-NULL status other than exactly '200 OK' ('200 ok' and redirects count)."""
    return _col(status) != F.lit(OK_STATUS)


def clock_slot(time, seconds: int) -> Column:
    """The number of whole slots of ``seconds`` between the epoch and an instant, rounded down."""
    since = F.unix_seconds(_col(time))
    return int_div(since - F.pmod(since, F.lit(seconds)), F.lit(seconds))


def local_day(time="time", tz: str = "UTC") -> Column:
    """Calendar date of an instant in time zone ``tz``, independent of the session zone.

    The instant is shifted by the zone's offset at that instant (daylight
    saving included) and the date is taken from whole days since the epoch
    with exact integer arithmetic.
    """
    t = _col(time)
    if tz.upper() not in ("UTC", "Z", "+00:00", "GMT"):
        t = F.from_utc_timestamp(t, tz)
    return F.date_from_unix_date(clock_slot(t, SECONDS_PER_DAY).cast("int"))


def error_bp(errors="errors", total="total") -> Column:
    """Errors per ten thousand requests, rounded half up, in exact integer arithmetic.

    NULL where the total is 0, so a day without counted requests divides by nothing.
    """
    e, t = _col(errors), _col(total)
    return F.when(t > 0, int_div(F.lit(20000) * e + t, F.lit(2) * t))


def above_error_rate(errors="errors", total="total", threshold_pct=1) -> Column:
    """``errors / total > threshold_pct / 100``, strictly and without rounding."""
    e, t = _col(errors), _col(total)
    threshold = F.lit(Decimal(str(threshold_pct))) if not isinstance(threshold_pct, int) else F.lit(threshold_pct)
    return (e * F.lit(100)) > (t * threshold)
