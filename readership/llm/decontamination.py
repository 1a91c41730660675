"""Benchmark decontamination: test items that stand inside documents.

A short item inside a long document barely changes the document's own MinHash
signature, so the search is by containment and starts from the items.  They
are partitioned by size, and every size class has a sieve of its own, a bit
table of fixed size with all shingle hashes of its items.  A document that
holds the wanted share of an item must have at least that share of the class's
smallest item in the sieve, so nearly all documents leave no hash behind.

The hashes that stay are joined with the items' signatures: the item's first
few shingle hashes, as many as can't all be missing from a document that holds
the wanted share.  Each pair found is verified by the exact share of the
item's shingles that the document holds.  Only the sieves travel to the
executors whole; items and documents meet in joins, whatever their number.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.llm.shared import WordNumbers, is_in_sieve, runs_of, sieves_of
from readership.sources.workspace import cut_lineage

SHINGLE = 5
CONTAINMENT = 0.8

_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_TO_WORDS).split()


def text_key(text: Column) -> Column:
    """What stands for a text in the results: equal texts hold the same items."""
    return F.md5(text.cast("binary"))


def _size_class(n_words: int, n_shingles: int) -> int:
    """1 to 4 for items of so many words, each a single shingle; from 5 on by the power of two of the shingles."""
    return n_words if n_words < SHINGLE else SHINGLE + n_shingles.bit_length() - 1


def _shingles_of_items(text: Column) -> Column:
    """An item's size class, number of words and distinct shingle hashes."""

    @F.pandas_udf("size_class int, n_words int, hashes array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = WordNumbers()
        for texts in batches:
            rows = []
            for words in map(words_of, texts):
                hashes = np.unique(runs_of(numbers.of(words), max(1, min(SHINGLE, len(words)))))
                rows.append((_size_class(len(words), len(hashes)), len(words), hashes.view(np.int64)))
            yield pd.DataFrame(rows, columns=["size_class", "n_words", "hashes"])

    return shingles(text)


def _sieved_hashes(text: Column, sieves: dict[int, np.ndarray], containment: float) -> Column:
    """A text's shingle hashes in each size class of which it may hold an item."""
    shared = SparkSession.active().sparkContext.broadcast(sieves)

    @F.pandas_udf("array<struct<size_class: int, hash: long>>")
    def sieved(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = WordNumbers()

        def hashes_of(text: str | None) -> list[tuple[int, int]]:
            words = numbers.of(words_of(text))
            runs = {length: np.unique(runs_of(words, length)) for length in {min(c, SHINGLE) for c in shared.value}}
            found = []
            for size_class, sieve in shared.value.items():
                smallest = 1 << max(0, size_class - SHINGLE)
                hashes = runs[min(size_class, SHINGLE)]
                hashes = hashes[is_in_sieve(sieve, hashes)]
                if len(hashes) >= containment * smallest:
                    found += [(size_class, number) for number in hashes.view(np.int64).tolist()]
            return found

        for texts in batches:
            yield pd.Series([hashes_of(text) for text in texts], dtype=object)

    return sieved(text)


def items_in_texts(
    docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, min_words: int = 1
) -> DataFrame:
    """(text_key, item_id, share of the item's shingles found) for each text of ``docs`` and benchmark item inside it.

    ``benchmark`` has item_id and text.  A shingle is five words; an item of
    fewer words is a single shingle, its whole word sequence.  Such items can
    be ordinary phrases that stand in many documents: ``min_words`` leaves out
    items with fewer words than that.  Null items and items without a word are
    never found, and a null text holds nothing.

    An item may have several rows, such as a question and its answer: each is
    searched for by itself, and the highest share counts.  Rows without an id
    are found as well, as one item whose item_id is null.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    items = items.select("item_id", text_key(F.col("text")).alias("item"), _shingles_of_items(F.col("text")).alias("found"))
    items = cut_lineage(items.select("item_id", "item", "found.*").where(F.col("n_words") >= max(1, min_words)))
    shingles = items.dropDuplicates(["item"]).select(
        "item", "size_class", F.size("hashes").alias("n"), F.explode("hashes").alias("hash")
    )
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text")
    hashes = texts.select("text_key", F.inline(_sieved_hashes(F.col("text"), sieves_of(shingles, "size_class"), containment)))
    hashes = cut_lineage(hashes.distinct())

    # Hashes that many items share come last, so that they make a pair only where nothing else can.
    holders = shingles.groupBy("hash").agg(F.count(F.lit(1)).alias("holders"))
    place = F.row_number().over(Window.partitionBy("item").orderBy("holders", "hash"))
    enough = F.floor((1 - containment) * F.col("n") + F.lit(1e-9)) + 1
    signatures = shingles.join(holders, "hash").withColumn("place", place).where(F.col("place") <= enough)
    pairs = hashes.join(signatures, ["size_class", "hash"]).select("text_key", "item").distinct()
    held = pairs.join(shingles, "item").join(hashes, ["text_key", "size_class", "hash"], "left_semi")
    shares = held.groupBy("text_key", "item").agg((F.count(F.lit(1)) / F.first("n")).alias("share"))
    found = shares.where(F.col("share") >= containment).join(items.select("item_id", "item"), "item")
    return found.groupBy("text_key", "item_id").agg(F.max("share").alias("share"))
