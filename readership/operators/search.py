"""Full-text search over the articles, ranked by BM25.

Only words that somebody searched for are kept of each article, so the
word lists that are joined and counted stay small beside the texts.  Searches
with the same set of words are answered once.

Frequent words stand in most articles, so nearly every search fits nearly every
article.  Those scores never become rows: a block of searches meets a block of
articles in one task, which returns only the best articles of each search.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.sources.workspace import cut_lineage

SEARCH_PATH = "/search?q="
#: BM25's limits for repeated words and for the weight of an article's length.
REPEATS = 1.2
LENGTH_WEIGHT = 0.75
#: Articles and searches that meet in one task, about.
ARTICLES_AT_ONCE = 20_000
SEARCHES_AT_ONCE = 50_000
DECIMALS = 9


def search_text(path: Column | str) -> Column:
    """What a reader typed into the site's search, in lower case; null for other paths."""
    path = F.col(path) if isinstance(path, str) else path
    typed = F.substring_index(F.substr(path, F.lit(len(SEARCH_PATH) + 1)), "&", 1)
    return F.when(F.startswith(path, F.lit(SEARCH_PATH)), F.translate(F.lower(typed), "+", " "))


def words(text: Column) -> Column:
    """Runs of letters and decimal digits of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _weights_by_word(found: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]]:
    """The article ids in order, and each word's weights: for all articles, or the places and weights of a rarer word."""
    ids, place = np.unique(found["article_id"].to_numpy(), return_inverse=True)
    coded = found["word"].combine_chunks().dictionary_encode()
    code, weight = coded.indices.to_numpy(), found["weight"].to_numpy()
    order = np.argsort(code, kind="stable")
    ends = np.cumsum(np.bincount(code, minlength=len(coded.dictionary)))
    weights = {}
    for word, rows in zip(coded.dictionary.to_pylist(), np.split(order, ends[:-1]), strict=True):
        row = np.bincount(place[rows], weight[rows], minlength=len(ids))
        at = np.flatnonzero(row)
        weights[word] = row if 4 * len(at) > len(ids) else (at, row[at])
    return ids, weights


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest rounded scores above 0, equal ones in order of place."""
    # The k-th highest of the maxima of some groups is reached by k scores at least.
    groups = 8 * k
    floor = 0.0
    if len(scores) >= 4 * groups:
        whole = len(scores) // groups * groups
        floor = np.sort(scores[:whole].reshape(-1, groups).max(axis=0))[-k] - 2 * 10.0**-DECIMALS
    near = np.flatnonzero((scores >= floor) & (scores > 0))
    return near[np.argsort(-np.round(scores[near], DECIMALS), kind="stable")[:k]]


def _answer(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def answer(searches: pa.Table, found: pa.Table) -> pa.Table:
        """The ``k`` best of these articles for each of these searches."""
        if not (len(searches) and len(found)):
            return pa.table({"words": pa.array([], pa.list_(pa.string())), "article_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, weights = _weights_by_word(found)
        search, article, score = [], [], []
        for i, words in enumerate(searches["words"].to_pylist()):
            scores = np.zeros(len(ids))
            for weight in (weights[word] for word in words if word in weights):
                if isinstance(weight, tuple):
                    scores[weight[0]] += weight[1]
                else:
                    scores += weight
            best = _first(scores, k)
            search.append(np.full(len(best), i))
            article.append(ids[best])
            score.append(np.round(scores[best], DECIMALS))
        words = searches["words"].take(pa.array(np.concatenate(search)))
        return pa.table({"words": words, "article_id": np.concatenate(article), "score": np.concatenate(score)})

    return answer


def _best_in_blocks(asked: DataFrame, weights: DataFrame, articles: int, k: int) -> DataFrame:
    """``words, article_id, score``: the ``k`` best articles of every block of articles for each set of words."""
    article_blocks = articles // ARTICLES_AT_ONCE + 1
    search_blocks = asked.count() // SEARCHES_AT_ONCE + 1
    searches = asked.select(
        F.pmod(F.hash("words"), F.lit(search_blocks)).alias("searches"),
        F.explode(F.sequence(F.lit(0), F.lit(article_blocks - 1))).alias("articles"),
        "words",
    )
    found = weights.select(
        F.explode(F.sequence(F.lit(0), F.lit(search_blocks - 1))).alias("searches"),
        F.pmod(F.hash("article_id"), F.lit(article_blocks)).alias("articles"),
        "word",
        "article_id",
        "weight",
    )
    blocks = ("searches", "articles")
    return searches.groupBy(*blocks).cogroup(found.groupBy(*blocks)).applyInArrow(
        _answer(k), "words array<string>, article_id long, score double"
    )


def article_search(log: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """``search, rank, article_id, title, score``: the ``k`` best articles for every search in the log.

    Ties go to the smaller article id.  A search none of whose words stands in
    an article has no rows.
    """
    searches = log.select(search_text("path").alias("search")).where("search IS NOT NULL").distinct()
    searches = searches.withColumn("words", F.array_sort(F.array_distinct(words(F.col("search"))))).where("size(words) > 0")
    searches = cut_lineage(searches)
    asked = searches.select("words").distinct()

    text = F.concat_ws(" ", *(F.coalesce(column, F.lit("")) for column in ("title", "lead", "body")))
    texts = articles.select(F.col("id").alias("article_id"), words(text).alias("words"))
    total = texts.agg(F.count(F.lit(1)).alias("articles"), F.avg(F.size("words")).alias("mean")).first()
    found = texts.select("article_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counts = found.groupBy("article_id", "length", "word").agg(F.count(F.lit(1)).alias("f"))
    counts = cut_lineage(counts.join(asked.select(F.explode("words").alias("word")).distinct(), "word", "left_semi"))
    n = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    relative_length = F.col("length") / total["mean"]
    rarity = F.log(1 + (total["articles"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = F.col("f") * (REPEATS + 1) / (F.col("f") + REPEATS * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length))
    weights = counts.join(n, "word").select("word", "article_id", (rarity * weight).alias("weight"))

    best = Window.partitionBy("words").orderBy(F.desc("score"), "article_id")
    top = _best_in_blocks(asked, weights, total["articles"], k)
    top = top.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    titles = articles.select(F.col("id").alias("article_id"), "title")
    answered = searches.join(top, "words").join(titles, "article_id")
    return answered.select("search", "rank", "article_id", "title", "score")
