"""Column expressions that render result rows as report text.

Each has a default form and, where the legacy report's texts differ, a
``compat`` form that reproduces its texts, overflow masks included.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readership.functions.requests import _col, int_div

EM_DASH = "—"

# Counts at or above these limits overflow the legacy number masks.
ARTICLE_COUNT_LIMIT = 1_000_000
ARTICLE_COUNT_MASK = "###,###"
AUTHOR_COUNT_LIMIT = 10_000_000
AUTHOR_COUNT_MASK = "#,###,###"
# A rate of 10.00% or more overflowed the two-digit percentage mask.
PERCENT_BP_LIMIT = 1000
PERCENT_MASK = "#.##"

# Day formats: the readable default, and the legacy 'Mon,DD YYYY' label.
DAY_FORMAT = "MMMM d, yyyy"
COMPAT_DAY_FORMAT = "MMM,dd yyyy"

NULL_TEXT = "None"


def format_count(n="views", limit: int | None = None, mask: str | None = None) -> Column:
    """A count with comma thousands separators ('1,201'); ``mask`` from ``limit`` up."""
    c = _col(n)
    text = F.format_number(c, 0)
    if limit is None:
        return text
    return F.when(c >= F.lit(limit), F.lit(mask)).otherwise(text)


def format_percent(bp="error_bp", compat: bool = False) -> Column:
    """Hundredths of a percent as a percentage with exactly two decimals ('1.13')."""
    c = _col(bp)
    text = F.format_string("%d.%02d", int_div(c, F.lit(100)), F.pmod(c, F.lit(100)))
    if compat:
        text = F.when(c >= F.lit(PERCENT_BP_LIMIT), F.lit(PERCENT_MASK)).otherwise(text)
    return F.when(c.isNotNull(), text)


def format_day(day="day") -> Column:
    """'July 5, 2016': English month name, day without a leading zero."""
    return F.date_format(_col(day), DAY_FORMAT)


def compat_day_label(day="day") -> Column:
    """'Jul,05 2016': three-letter month, comma, two-digit day, year."""
    return F.date_format(_col(day), COMPAT_DAY_FORMAT)


def dash_join(left: Column, right: Column) -> Column:
    """``left — right``; NULL if either side is NULL, like SQL's ``||``."""
    return F.concat(left, F.lit(f" {EM_DASH} "), right)


def article_line(title="title", views="views", compat: bool = False) -> Column:
    """'"<title>" — <n> views'; quotes inside the title are left as they are."""
    count = format_count(views, ARTICLE_COUNT_LIMIT, ARTICLE_COUNT_MASK) if compat else format_count(views)
    return dash_join(F.concat(F.lit('"'), _col(title), F.lit('"')), F.concat(count, F.lit(" views")))


def author_line(name="author_name", views="views", compat: bool = False) -> Column:
    """'<name> — <n> views'."""
    count = format_count(views, AUTHOR_COUNT_LIMIT, AUTHOR_COUNT_MASK) if compat else format_count(views)
    return dash_join(_col(name), F.concat(count, F.lit(" views")))


def error_day_line(day="day", bp="error_bp") -> Column:
    """'July 5, 2016 — 1.13% errors'."""
    return dash_join(format_day(day), F.concat(format_percent(bp), F.lit("% errors")))


def compat_error_day_line(label="label", bp="error_bp") -> Column:
    """'Jul,05 2016 —  1.13% errors': the legacy mask keeps a blank for the sign."""
    return dash_join(_col(label), F.concat(F.lit(" "), format_percent(bp, compat=True), F.lit("% errors")))
