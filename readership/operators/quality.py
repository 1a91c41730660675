"""The source's declared schema rules, enforced as Spark jobs.

The operational database declared NOT NULL columns, primary keys, a unique
slug and a foreign key from articles to authors, and typed client addresses.
Parquet enforces none of them, and a repeated slug or author id would
silently multiply views, so each rule is a check here, and the landing jobs
use the same tests to accept or quarantine rows.

Every check is a grouping or a join on the rule's key: key counts are
partially aggregated before their shuffle, so a repeated key costs one row
per task, not one per copy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions.ip import is_invalid_ip
from readership.operators.requests import drop_copies

# Columns the source declares NOT NULL, per table.
NOT_NULL_COLUMNS = {
    "access_log": ("id",),
    "articles": ("id", "author", "title", "slug"),
    "authors": ("id", "name"),
}


def null_counts(df: DataFrame, table_name: str, columns) -> DataFrame:
    """``table_name, column_name, nulls``: one row per column, zero counts kept (one scan)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])).alias("c")
    )
    return stacked.select(F.lit(table_name).alias("table_name"), "c.column_name", F.col("c.nulls").cast("long").alias("nulls"))


def not_null_violations(log: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """NULL counts of every declared NOT NULL column of the three tables (stored rows)."""
    tables = {"access_log": log, "articles": articles, "authors": authors}
    parts = [null_counts(tables[name], name, cols) for name, cols in NOT_NULL_COLUMNS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``<key>, n`` for each non-NULL key value stored on two or more rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def orphan_articles(articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``id, author, slug`` of articles whose non-NULL author is no authors.id."""
    known = authors.select(F.col("id").alias("author")).where(F.col("author").isNotNull())
    return articles.where(F.col("author").isNotNull()).join(known, "author", "left_anti").select("id", "author", "slug")


def invalid_ips(log: DataFrame) -> DataFrame:
    """``id, ip`` of each distinct request whose address is not valid network-address text."""
    return drop_copies(log.where(is_invalid_ip()).select("id", "ip"))


def split_invalid_log_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean requests, quarantined rows with ``reason``).

    Rows without an id are quarantined one by one as 'null_id'; other
    requests are taken once each, and those with a non-NULL invalid address
    are quarantined as 'invalid_ip'.  The rules look at single rows, so both
    sides filter before dropping copies: the quarantine side shuffles only
    its own few rows.
    """
    null_ids = log.where(F.col("id").isNull()).withColumn("reason", F.lit("null_id"))
    keyed = log.where(F.col("id").isNotNull())
    bad_ip = drop_copies(keyed.where(is_invalid_ip())).withColumn("reason", F.lit("invalid_ip"))
    clean = drop_copies(keyed.where(~is_invalid_ip()))
    return clean, null_ids.unionByName(bad_ip)


def _first_reason(rules) -> F.Column:
    """The first rule (name, broken) that a row breaks, in the given order, or NULL."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return reason


def checked_articles(articles: DataFrame, authors: DataFrame) -> DataFrame:
    """Every articles row with ``accepted`` and ``reason`` (the first rule it breaks).

    Rules in order: 'null_key' (id, author, title or slug NULL),
    'duplicate_id', 'duplicate_slug' (exact text; every row sharing the
    value is rejected), 'orphan_author'.  Key counts come from aggregations
    joined back on the key, so no window has to gather a key's rows.
    """
    id_counts = articles.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_id_rows"))
    slug_counts = articles.where(F.col("slug").isNotNull()).groupBy("slug").agg(F.count(F.lit(1)).alias("_slug_rows"))
    known = authors.where(F.col("id").isNotNull()).select(F.col("id").alias("author")).distinct()
    known = known.withColumn("_known", F.lit(True))
    tagged = articles.join(id_counts, "id", "left").join(slug_counts, "slug", "left").join(known, "author", "left")
    reason = _first_reason(
        [
            ("null_key", F.col("id").isNull() | F.col("author").isNull() | F.col("title").isNull() | F.col("slug").isNull()),
            ("duplicate_id", F.col("_id_rows") > 1),
            ("duplicate_slug", F.col("_slug_rows") > 1),
            ("orphan_author", F.col("_known").isNull()),
        ]
    )
    out = tagged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return out.select("id", "author", "title", "slug", "lead", "body", "time", "accepted", "reason")


def checked_authors(authors: DataFrame) -> DataFrame:
    """Every authors row with ``accepted`` and ``reason``: 'null_key', then 'duplicate_id'."""
    id_counts = authors.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_id_rows"))
    tagged = authors.join(id_counts, "id", "left")
    reason = _first_reason(
        [
            ("null_key", F.col("id").isNull() | F.col("name").isNull()),
            ("duplicate_id", F.col("_id_rows") > 1),
        ]
    )
    out = tagged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return out.select("id", "name", "bio", "accepted", "reason")


def input_validation_summary(log: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """``rule, violations`` for every declared rule, zero counts kept.

    Each table is scanned once.  The log's three rules come from one
    grouping by id: the NULL-id group counts stored NULL ids, groups of two
    or more rows are repeated ids, and a group whose address is invalid is
    one request with an invalid ip.
    """
    per_id = log.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(is_invalid_ip().cast("int")).alias("bad_ip"),
    )
    keyed = F.col("id").isNotNull()
    log_rules = per_id.agg(
        F.coalesce(F.sum(F.when(~keyed, F.col("rows"))), F.lit(0)).alias("log_id_null"),
        F.count_if(keyed & (F.col("rows") > 1)).alias("log_id_duplicate"),
        F.count_if(keyed & (F.col("bad_ip") == 1)).alias("log_ip_invalid"),
    )
    article_nulls = articles.agg(
        F.count_if(F.col("id").isNull()).alias("article_id_null"),
        F.count_if(F.col("author").isNull()).alias("article_author_null"),
        F.count_if(F.col("title").isNull()).alias("article_title_null"),
        F.count_if(F.col("slug").isNull()).alias("article_slug_null"),
    )
    article_dups = duplicate_keys(articles, "id").agg(F.count(F.lit(1)).alias("article_id_duplicate"))
    slug_dups = duplicate_keys(articles, "slug").agg(F.count(F.lit(1)).alias("article_slug_duplicate"))
    orphans = orphan_articles(articles, authors).agg(F.count(F.lit(1)).alias("article_author_orphan"))
    author_nulls = authors.agg(
        F.count_if(F.col("id").isNull()).alias("author_id_null"),
        F.count_if(F.col("name").isNull()).alias("author_name_null"),
    )
    author_dups = duplicate_keys(authors, "id").agg(F.count(F.lit(1)).alias("author_id_duplicate"))
    parts = [log_rules, article_nulls, article_dups, slug_dups, orphans, author_nulls, author_dups]
    rows = [_as_rule_rows(p) for p in parts]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _as_rule_rows(one_row: DataFrame) -> DataFrame:
    """A one-row table of named counts as ``rule, violations`` rows."""
    pairs = [F.struct(F.lit(c).alias("rule"), F.col(c).cast("long").alias("violations")) for c in one_row.columns]
    return one_row.select(F.explode(F.array(*pairs)).alias("r")).select("r.rule", "r.violations")


def fill_time(df: DataFrame, load_time) -> DataFrame:
    """``time`` replaced by ``load_time`` where it is NULL; every other value unchanged."""
    return df.withColumn("time", F.coalesce(F.col("time"), F.lit(load_time)))


__all__ = [
    "NOT_NULL_COLUMNS",
    "checked_articles",
    "checked_authors",
    "duplicate_keys",
    "fill_time",
    "input_validation_summary",
    "invalid_ips",
    "not_null_violations",
    "null_counts",
    "orphan_articles",
    "split_invalid_log_rows",
]
