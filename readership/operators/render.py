"""Report layout: result rows as titled sections, and sections as numbered lines.

Line numbers follow from the layout by arithmetic: a section starts after
the preamble, the opening rule and the earlier sections (each heading, blank
line, rows and two separators), and a row's line is its section's start
plus its rank.  Only the sizes of the three sections are needed, so they
are counted into a three-row layout table, which is broadcast to the
section rows; nothing is sorted or gathered to number the lines, however
many author rows there are.  Only the writer of the single report file runs
as one task.  An empty section keeps its heading.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readership.functions.text import (
    NULL_TEXT,
    article_line,
    author_line,
    compat_error_day_line,
    error_day_line,
)

# Section titles, in report order.
SECTION_TITLES = ("Popular Articles", "Popular Authors", "High Error Days")
# Rules that open and close the report body.
BEGIN_RULE = "------------------------BEGIN LOG--------------------------"
END_RULE = "------------------------END LOG--------------------------"

# The opening rule and the blank line after it.
_OPENING_LINES = (BEGIN_RULE, "")

SECTION_COLUMNS = ["section_no", "section", "rank", "line"]


def _section(df: DataFrame, number: int, text, compat: bool) -> DataFrame:
    line = F.coalesce(text, F.lit(NULL_TEXT)) if compat else text
    return df.select(
        F.lit(number).cast("int").alias("section_no"),
        F.lit(SECTION_TITLES[number - 1]).alias("section"),
        F.col("rank").cast("long").alias("rank"),
        line.alias("line"),
    )


def section_rows(
    articles_ranked: DataFrame, authors_ranked: DataFrame, days_ranked: DataFrame, compat: bool = False
) -> DataFrame:
    """``section_no, section, rank, line``: the three sections' rows rendered as text.

    Default inputs are ``rank, title, views``, ``rank, author_name, views``
    and ``rank, day, ..., error_bp``; with ``compat`` the day rows carry the
    legacy ``label`` and NULL texts print as 'None'.
    """
    day_text = compat_error_day_line() if compat else error_day_line()
    return (
        _section(articles_ranked, 1, article_line(compat=compat), compat)
        .unionByName(_section(authors_ranked, 2, author_line(compat=compat), compat))
        .unionByName(_section(days_ranked, 3, day_text, compat))
    )


def section_sizes(articles_counted: DataFrame, k: int, authors_ranked: DataFrame, days_kept: DataFrame) -> DataFrame:
    """``section_no, rows`` from the titles with views, the ranked authors and the kept days.

    Counting the titles instead of the ranked articles lets Spark reuse their
    shuffle.  Each count is partial in every task before it moves.
    """
    parts = [
        articles_counted.agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("rows")).select(F.lit(1).alias("section_no"), "rows"),
        authors_ranked.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(2).alias("section_no"), "rows"),
        days_kept.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(3).alias("section_no"), "rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _layout(sections: DataFrame, preamble_lines: int, sizes: DataFrame | None) -> DataFrame:
    """``section_no, rows, start``: one row per section, with the line number of its heading."""
    spark = sections.sparkSession
    titled = spark.createDataFrame(
        [(n, t) for n, t in enumerate(SECTION_TITLES, start=1)], "section_no int, section_title string"
    )
    if sizes is None:
        # Counted with a map-side partial count, so the author section, however
        # large, reaches the final count as one row per task.
        sizes = sections.groupBy("section_no").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select(F.col("section_no").cast("int").alias("section_no"), "rows")
    laid = titled.join(sizes, "section_no", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    # Heading, blank line, the rows, two separator lines: rows + 4 lines per earlier section.
    earlier = F.sum(F.col("rows") + 4).over(Window.orderBy("section_no").rowsBetween(Window.unboundedPreceding, -1))
    first = preamble_lines + len(_OPENING_LINES) + 1
    return laid.withColumn("start", (F.lit(first) + F.coalesce(earlier, F.lit(0))).cast("long"))



def report_lines(
    sections: DataFrame, preamble: tuple[str, ...] | list[str] = (), sizes: DataFrame | None = None
) -> DataFrame:
    """``line_no, line``: the whole report, numbered from 1 without gaps.

    ``sizes`` (``section_no, rows``) may give the section sizes from cheaper
    inputs (see ``section_sizes``); otherwise the section rows are counted.
    """
    spark = sections.sparkSession
    head_rows = [(i + 1, text) for i, text in enumerate(tuple(preamble) + _OPENING_LINES)]
    head = spark.createDataFrame(head_rows, "line_no long, line string")
    layout = F.broadcast(_layout(sections, len(preamble), sizes))
    body = sections.join(layout, "section_no").select(
        (F.col("start") + F.lit(1) + F.col("rank")).alias("line_no"),
        F.concat(F.lit("\t"), F.col("rank").cast("string"), F.lit(". "), F.col("line")).alias("line"),
    )
    last = len(SECTION_TITLES)
    after_rows = F.col("start") + F.lit(2) + F.col("rows")
    frame = layout.select(
        F.explode(
            F.array(
                F.struct(F.col("start").alias("line_no"), F.concat(F.lit("\t\t\t"), "section_title").alias("line")),
                F.struct((F.col("start") + 1).alias("line_no"), F.lit("").alias("line")),
                F.when(F.col("section_no") < last, F.struct(after_rows.alias("line_no"), F.lit("").alias("line"))),
                F.when(F.col("section_no") < last, F.struct((after_rows + 1).alias("line_no"), F.lit("").alias("line"))),
                F.when(F.col("section_no") == last, F.struct(after_rows.alias("line_no"), F.lit(END_RULE).alias("line"))),
            )
        ).alias("l")
    ).where(F.col("l").isNotNull()).select("l.line_no", "l.line")
    return head.unionByName(frame).unionByName(body)
