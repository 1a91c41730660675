"""Exact top-k search by inner product, over vectors grouped by length.

Candidates are dealt evenly into cells.  Within a cell they are sorted by
length and cut into buckets, longest first.  A query's k-th best score so far,
divided by its own length and the bucket's greatest length, is the smallest
cosine that could still help: the bucket's local threshold.  Above 1 the
bucket and all that follow are done.  A high threshold prunes by coordinates:
the product over the query set's strongest coordinates plus the greatest
product that the remaining lengths allow.  A low one prunes by length alone.
Candidates that survive are verified by their full products.

The queries are a stated set.  They meet the candidates block by block, so a
task holds one block of queries and one cell at a time.  Within a block similar
queries search together, since a candidate is left out only where none of a
group can use it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.llm.shared import shuffle_partitions

CELL = 8_192
QUERY_BLOCK = 4_096
BUCKET = 512
#: Similar queries that search together.
GROUP = 256
#: Local cosine thresholds from here on prune by coordinates.
COORDINATES_FROM = 0.5
#: Coordinates in the partial products, as a share of all.
COORDINATE_SHARE = 0.5

RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null if the vector or any component is null or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(numbers, lambda x: F.floor(x * scale).cast("double")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list, cut or filled up with zeros to ``width``."""
    rows = np.zeros((len(column), width))
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    rows[row[place < width], place[place < width]] = values[place < width]
    return rows


def _best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the k first of their query: highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]


def _one_of_each(vec_ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id once, with the greatest of its vectors, compared from the first component on."""
    if len(np.unique(vec_ids)) == len(vec_ids):
        return vec_ids, vectors
    order = np.lexsort((*vectors.T[::-1], vec_ids))
    order = order[np.append(np.diff(vec_ids[order]) != 0, True)]
    return vec_ids[order], vectors[order]


def _alike(queries: np.ndarray) -> list[np.ndarray]:
    """The rows of the queries in groups of at most GROUP, each around one of the queries."""
    directions = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
    centres = directions[:: min(GROUP, max(1, len(queries) // 8))]
    nearest = (directions @ centres.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)
    return [rows[at : at + GROUP] for rows in groups for at in range(0, len(rows), GROUP)]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return queries @ vectors.T


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int) -> tuple:
    """(query index, id, score) of each query's k best candidates other than itself."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    candidates = vectors[order], vec_ids[order], lengths[order]
    found = []
    for rows in _alike(queries):
        row, vec_id, score = _search_together(queries[rows], query_ids[rows], *candidates, k)
        found.append((rows[row], vec_id, score))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _search_together(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, lengths: np.ndarray, k: int
) -> tuple:
    """The search for one group of queries, over candidates sorted by length, longest first."""
    own_lengths = np.linalg.norm(queries, axis=1)
    n_coordinates = int(COORDINATE_SHARE * queries.shape[1])
    strongest = np.argsort(-np.abs(queries).sum(axis=0))
    head, tail = strongest[:n_coordinates], strongest[n_coordinates:]
    query_tails = np.linalg.norm(queries[:, tail], axis=1)

    threshold = np.full(len(queries), -np.inf)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for start in range(0, len(vectors), BUCKET):
        bucket, ids, sizes = (x[start : start + BUCKET] for x in (vectors, vec_ids, lengths))
        reach = own_lengths * sizes[0]
        open_queries = np.flatnonzero(reach * (1 + 1e-9) >= threshold)
        if not len(open_queries):
            break
        cosine = threshold[open_queries] / np.maximum(reach[open_queries], 1e-300)
        by_coordinates = open_queries[cosine >= COORDINATES_FROM]
        by_length = open_queries[cosine < COORDINATES_FROM]
        for rows, coordinates in ((by_coordinates, True), (by_length, False)):
            if not len(rows):
                continue
            if coordinates:
                tails = np.linalg.norm(bucket[:, tail], axis=1)
                bound = queries[np.ix_(rows, head)] @ bucket[:, head].T + np.outer(query_tails[rows], tails)
            else:
                bound = np.outer(own_lengths[rows], sizes)
            possible = (bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 >= threshold[rows, None]).any(axis=0)
            if not possible.any():
                continue
            scores = _products(queries[rows], bucket[possible])
            scores[query_ids[rows, None] == ids[None, possible]] = -np.inf
            if scores.shape[1] >= k:
                kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
                threshold[rows] = np.maximum(threshold[rows], kth)
            row, column = np.nonzero((scores >= threshold[rows, None]) & (scores > -np.inf))
            more = (rows[row], ids[possible][column], scores[row, column])
            found = tuple(map(np.concatenate, zip(found, more, strict=True)))
        kept = _best(found[0], found[2], found[1], k)
        found = tuple(x[kept] for x in found)
        full, count = np.unique(found[0], return_counts=True)
        worst = np.full(len(queries), np.inf)
        np.minimum.at(worst, found[0], found[2])
        full = full[count == k]
        threshold[full] = np.maximum(threshold[full], worst[full])
    return found


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` candidates with the greatest inner product: query_id, rank, vec_id, score.

    ``queries`` and ``candidates`` hold ``vec_id`` and ``vector``, an array of
    whole numbers as doubles.  A candidate with the query's own id doesn't
    count, and ties go to the smaller id.  Null vectors take no part; missing
    components at a shorter vector's end count as zero.  Of rows that share a
    vec_id only the one with the greatest vector counts, as query and as
    candidate.  A query with fewer than k candidates gets all of them, one
    without any gets no row.  Scores are exact up to 2**53.
    """
    queries = queries.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
    candidates = candidates.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
    cells = max(shuffle_partitions(candidates), -(-candidates.count() // CELL))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    number = F.xxhash64("vec_id")
    each_cell = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), F.pmod(number, F.lit(blocks)).alias("block"), "*"
    )
    each_block = candidates.select(
        F.pmod(number, F.lit(cells)).cast("int").alias("cell"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        "*",
    )

    def in_cell(asked: pa.Table, held: pa.Table) -> pa.Table:
        result = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ids = np.empty(0, np.int64)
        if len(asked) and len(held):
            sides = asked["vector"], held["vector"]
            width = max(side.combine_chunks().value_lengths().to_numpy().max() for side in sides)
            ids, own = _one_of_each(asked["vec_id"].to_numpy(), _matrix(sides[0], width))
            vec_ids, vectors = _one_of_each(held["vec_id"].to_numpy(), _matrix(sides[1], width))
            result = search(own, ids, vectors, vec_ids, k)
        row, vec_id, score = result
        limit = 2.0**63 - 1024
        return pa.table({"query_id": ids[row], "vec_id": vec_id, "score": np.clip(score, -limit, limit).astype(np.int64)})

    best = each_cell.groupBy("cell", "block").cogroup(each_block.groupBy("cell", "block")).applyInArrow(in_cell, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
