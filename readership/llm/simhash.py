"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance from a
chosen fingerprint: those within a radius go inside, the others outside.  By
the triangle inequality two fingerprints at most r bits apart can only be
separated if the inner one lies within r bits of the border, so exactly those
are copied to the outside as well, and every close pair meets in some leaf.

Over all 64 bits nearly every fingerprint lies near every border.  Of two that
differ in 3 bits, though, one half differs in at most 1.  So there is a tree
for each half, with r = 1, where few lie on the border, and the full distance
is checked in the leaves.

The upper part of each tree is grown on a sample and deals all fingerprints into
shards; the task that holds a shard grows the tree on.  The sample is a small,
fixed share of the fingerprints, so that more of them make more shards and not
larger ones.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.llm.components import components
from readership.llm.shared import free_name
from readership.sources.workspace import cut_lineage

SHINGLE = 3
MAX_BITS = 3
HASH_SEED = 42

#: Fingerprints that the upper part of the trees is grown on: about so many, and one of every so many where that is more.
SAMPLE, SAMPLE_STEP = 8_192, 16_384
#: Sampled fingerprints in a shard; fingerprints in a leaf.
SHARD, LEAF = 32, 256
#: Entries of a table of distances at once.
DISTANCES = 1 << 22

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_LANES = 256 * np.arange(8)


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64 bits that are set in over half the text's shingle hashes, as a signed number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _LANES
    ones = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """A text's SimHash over shingles of lower-cased words; 0 for a text without words."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(text, shingle) for text in texts], dtype="int64")

    return of(text)


def grow(points: np.ndarray, reach: int, leaf: int, numbers: Iterator[int]) -> tuple | int:
    """A tree over ``points``: (vantage point, radius, inside, outside), or a leaf's number."""
    if len(points) > leaf:
        vantage = points[len(points) // 2]
        distance = np.bitwise_count(points ^ vantage).astype(int)
        radius = int(np.median(distance))
        inside, outside = points[distance <= radius], points[distance > radius - reach]
        if max(len(inside), len(outside)) < len(points):
            return (
                vantage, radius, grow(inside, reach, leaf, numbers), grow(outside, reach, leaf, numbers)
            )
    return next(numbers)


def leaves(tree: tuple | int, points: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf's number with the rows of the points that belong there."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    vantage, radius, inside, outside = tree
    distance = np.bitwise_count(points[rows] ^ vantage).astype(int)
    yield from leaves(inside, points, rows[distance <= radius], reach)
    yield from leaves(outside, points, rows[distance > radius - reach], reach)


def _joined(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``group`` (each row's smallest fellow) after the groups of each pair of rows have become one."""
    while (differ := group[one] != group[other]).any():
        one, other = one[differ], other[differ]
        onto = np.arange(len(group))
        np.minimum.at(onto, np.maximum(group[one], group[other]), np.minimum(group[one], group[other]))
        group = onto[group]
        while (group != onto[group]).any():
            group = onto[group]
    return group


def close_groups(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the row of the first one that a chain of close pairs leads to."""
    group = np.arange(len(fingerprints))
    step = max(1, DISTANCES // len(fingerprints))
    for start in range(0, len(fingerprints), step):
        distance = np.bitwise_count(fingerprints[start : start + step, None] ^ fingerprints[None, :])
        row, other = np.nonzero(distance <= max_bits)
        group = _joined(group, row + start, other)
    return group


def _halves(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (fingerprints >> np.uint64(32)).astype(np.uint32), fingerprints.astype(np.uint32)


def shard_trees(fingerprints: DataFrame, max_bits: int) -> list[tuple | int]:
    """The upper parts of both halves' trees; their leaves are the shards."""
    step = max(1, min(SAMPLE_STEP, fingerprints.count() // SAMPLE))
    sample = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(step)) == 0)
    sample = sample.orderBy(F.xxhash64("fingerprint")).toPandas()["fingerprint"]
    numbers = iter(range(1 << 40))
    return [grow(half, max_bits // 2, SHARD, numbers) for half in _halves(sample.to_numpy(np.int64).view(np.uint64))]


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(high, low): links that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` holds distinct values in the column ``fingerprint``.  A
    shard returns a tree of links for each group it finds, not all its pairs.
    """
    reach = max_bits // 2
    trees = shard_trees(fingerprints, max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            everyone = np.arange(len(points))
            for tree, half in zip(trees, _halves(points.view(np.uint64)), strict=True):
                for number, rows in leaves(tree, half, everyone, reach):
                    yield pa.RecordBatch.from_pydict({"shard": np.full(len(rows), number), "fingerprint": points[rows]})

    first_of_second = _smallest_leaf(trees[1])

    def connect(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        bits = points.view(np.uint64)
        half = _halves(bits)[int(shard["shard"][0].as_py() >= first_of_second)]
        high, low = [points[:0]], [points[:0]]
        tree = grow(half, reach, LEAF, iter(range(1 << 40)))
        for _, rows in leaves(tree, half, np.arange(len(points)), reach):
            group = close_groups(bits[rows], max_bits)
            linked = group != np.arange(len(rows))
            high.append(points[rows[linked]])
            low.append(points[rows[group[linked]]])
        return pa.table({"high": np.concatenate(high), "low": np.concatenate(low)})

    dealt = fingerprints.mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(connect, "high long, low long")


def _smallest_leaf(tree: tuple | int) -> int:
    while not isinstance(tree, int):
        tree = tree[2]
    return tree


def _with_root(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (fingerprint, first) with ``root``, the same for all fingerprints that links connect."""
    roots = components(close_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest doc_id that links lead to.
    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other.  Rows that share a doc_id are linked only by their texts; a
    null doc_id never becomes a component's id unless there is no other.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = _with_root(distinct, max_bits)
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    member = cut_lineage(linked.join(smallest, "root").select("fingerprint", "component_id"))
    return marked.join(member, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest doc_id.

    Rows are told apart by all their columns, so doc_id may repeat or be null.
    Of rows that share the smallest one any may stay, but always the same; a
    row without a doc_id stays only if its whole group has none.
    """
    row = free_name(docs, "row")
    # A hash passes over nulls, so where they stand is hashed as well; two hashes keep different rows apart.
    content = [*(F.col(name) for name in docs.columns), *(F.col(name).isNull() for name in docs.columns)]
    rows = docs.withColumn(row, F.array(F.xxhash64(F.lit(0), *content), F.xxhash64(F.lit(1), *content)))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")))
    marked = rows.select("doc_id", row, fingerprint(F.col("text"), shingle).alias("fingerprint"))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(best.alias("first")))
    chosen = _with_root(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return rows.dropDuplicates([row]).join(chosen.select(F.col("first.row").alias(row)), row, "left_semi").drop(row)
