"""Phrases whose words stand together far more often than their parts suggest.

Only phrases that occur often enough are of interest, and nearly all different
phrases of a corpus are rare.  Two passes over the corpus find the frequent ones
without passing the rare ones on as text (the way of Park, Chen and Yu).  The
first pass deals all phrases into buckets by their hash and counts only the
buckets.  A phrase in a bucket with too few occurrences cannot be frequent.  The
second pass counts the phrases of the other buckets, as text and exactly.

The full buckets reach the executors as a sieve.  What slips through it is
counted needlessly, never wrongly.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.llm.shared import SIEVE_SIZE, SPREAD, is_in_sieve, mixed, sieves_of
from readership.sources.workspace import cut_lineage

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it makes up this share of its occurrences, in percent.
COVERED = 80
SCALE = 2_000_000
PER_LANGUAGE = 2_000

#: The share of all documents whose size tells how many buckets are needed.
SAMPLE = 0.2
#: Words that a task counts at once before it passes their sums on.
WORDS_AT_ONCE = 750_000
#: Bytes of text that are cut into words at once; small enough for a processor's cache.
BYTES_AT_ONCE = 1 << 20

#: Buckets that are summed up together, as a power of two; the steps between them fit three bytes.
PART_BITS = 21
#: Bits in the sieve for each full bucket, at least.
SIEVE_BITS = 8

#: Lower-cases A-Z and leaves one kind of space between words and one between pieces.
_TO_WORDS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_SPACE, _END = b" \n"
#: What is left of eight bytes when a word has only so many.
_FIRST_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
#: Longer words are hashed one by one.
_LONG_WORD = 64

_BUCKETS = pa.schema({"part": pa.int64(), "buckets": pa.binary()})
_COUNTS = pa.schema({"lang": pa.string(), "length": pa.int32(), "phrase": pa.string(), "count": pa.int64()})


class _Words:
    """The words of texts in one language: where they lie, whether another follows in the same piece, and their hashes."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        self.text = b"\n".join([b"", *texts, b""]).translate(_TO_WORDS)
        letters = np.frombuffer(self.text, np.uint8)
        inside = (letters != _SPACE) & (letters != _END)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.followed = np.ones(len(self.starts) + 1, bool)
        self.followed[np.searchsorted(self.ends, np.flatnonzero(letters == _END), "right") - 1] = False
        self.hashes = self._hashed(xxhash.xxh64_intdigest(lang))

    def __len__(self) -> int:
        return len(self.starts)

    def _hashed(self, seed: int) -> np.ndarray:
        sizes = self.ends - self.starts
        eights = np.ndarray(len(self.text), "<u8", self.text + bytes(8), strides=(1,))
        first = eights[self.starts] & _FIRST_BYTES[np.minimum(sizes, 8)]
        hashes = mixed(first + sizes.astype(np.uint64) * np.uint64(SPREAD) + np.uint64(seed))
        for done in range(8, _LONG_WORD, 8):
            longer = np.flatnonzero(sizes > done)
            more = eights[self.starts[longer] + done] & _FIRST_BYTES[np.minimum(sizes[longer] - done, 8)]
            hashes[longer] = mixed(hashes[longer] + more)
        for i in np.flatnonzero(sizes > _LONG_WORD).tolist():
            hashes[i] = xxhash.xxh64_intdigest(self.text[self.starts[i] : self.ends[i]], seed)
        return hashes

    def phrases(self, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the hashes of phrases and the numbers of their first words.

        ``wanted`` tells by their hashes which phrases to give; those with an unwanted part are left out too.
        """
        at, hashes = np.arange(len(self)), self.hashes
        for length in range(1, LONGEST + 1):
            if length > 1:
                both = np.flatnonzero((np.diff(at) == 1) & self.followed[at[:-1]])
                at = at[both]
                hashes = mixed(hashes[both] * np.uint64(SPREAD) + self.hashes[at + length - 1])
            if wanted is not None:
                chosen = np.flatnonzero(wanted(hashes))
                at, hashes = at[chosen], hashes[chosen]
            yield hashes, at


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Words]]:
    """The words of all texts, ``WORDS_AT_ONCE`` or little more at a time."""
    texts: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    held: list[_Words] = []
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            texts[lang].append(text.as_py())
            sizes[lang] += len(texts[lang][-1]) + 1
            if sizes[lang] >= min(BYTES_AT_ONCE, WORDS_AT_ONCE):
                held.append(_Words(lang, texts.pop(lang)))
                del sizes[lang]
                if sum(map(len, held)) >= WORDS_AT_ONCE:
                    yield held
                    held = []
    held += [_Words(lang, rest) for lang, rest in texts.items()]
    if held:
        yield held


def _packed(buckets: np.ndarray, most: int) -> pa.RecordBatch:
    """The numbers of buckets, each up to ``most`` times, in a row for each part.

    They are written in order, as steps from one to the next: the steps' first
    bytes together, then their second and third ones, which are mostly zeros and
    compress well.
    """
    buckets.sort()
    again = buckets[most:] == buckets[:-most]
    buckets = np.concatenate([buckets[:most], buckets[most:][~again]])
    part = buckets >> np.uint64(PART_BITS)
    starts = np.flatnonzero(np.diff(part, prepend=~part[:1]))
    steps = np.diff(buckets, prepend=np.uint64(0))
    steps[starts] = buckets[starts] & np.uint64((1 << PART_BITS) - 1)
    steps = steps.astype("<u4").view(np.uint8).reshape(-1, 4)
    rows = [steps[start:end, :3].T.tobytes() for start, end in zip(starts, [*starts[1:], len(steps)], strict=True)]
    return pa.record_batch([pa.array(part[starts].astype(np.int64)), pa.array(rows, pa.binary())], schema=_BUCKETS)


def _unpacked(row: bytes) -> np.ndarray:
    """The places in their part of the buckets in a row."""
    steps = np.zeros((len(row) // 3, 4), np.uint8)
    steps[:, :3] = np.frombuffer(row, np.uint8).reshape(3, -1).T
    return np.cumsum(steps.view("<u4").ravel(), dtype=np.int64)


def _bucket_bits(texts: DataFrame, share: float, min_count: int) -> int:
    """How many bits of a hash tell its bucket, so that rare phrases alone seldom fill one.

    There are about half as many phrases as bytes; they fill a bucket to an eighth of ``min_count`` on average, or less.
    """
    size = texts.sample(share, seed=1).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(PART_BITS, int(4 * size / share / min_count).bit_length())


def _full_buckets(texts: DataFrame, min_count: int, unused: int) -> DataFrame:
    """(hash) of each bucket with ``min_count`` phrases; a phrase's hash without its last ``unused`` bits is its bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _words_of(batches):
            buckets = [hashes >> np.uint64(unused) for words in held for hashes, _ in words.phrases()]
            yield _packed(np.concatenate(buckets), min_count)

    def add(rows: pa.Table) -> pa.Table:
        counts = np.bincount(np.concatenate([_unpacked(row.as_py()) for row in rows["buckets"]]))
        full = np.flatnonzero(counts >= min_count) + (rows["part"][0].as_py() << PART_BITS)
        return pa.table({"hash": mixed(full.astype(np.uint64)).view(np.int64)})

    return texts.mapInArrow(count, "part long, buckets binary").groupBy("part").applyInArrow(add, "hash long")


def _different(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different hash, and how many places it has.

    Places are sorted by the first bits of their hashes.  A hash whose first bits are
    another's too may be given more than once, with a part of its places each time.
    """
    bits = np.uint64(len(hashes).bit_length())
    order = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = hashes[order]
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    return order[first], np.diff(first, append=len(hashes))


def _counted(texts: DataFrame, full: DataFrame, unused: int) -> DataFrame:
    """(lang, length, phrase, count) of all phrases in full buckets, and of each language's words as length 0."""
    size = max(SIEVE_SIZE, 1 << (SIEVE_BITS * full.count()).bit_length())
    sieve = sieves_of(full.withColumn("all", F.lit(0)), "all", size).get(0, np.zeros(size // 8, np.uint8))
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def in_full_bucket(hashes: np.ndarray) -> np.ndarray:
            return is_in_sieve(shared.value, mixed(hashes >> np.uint64(unused)))

        for held in _words_of(batches):
            text = b"".join(words.text for words in held)
            found = defaultdict(list)
            offset = 0
            for words in held:
                yield _counts(words.lang, 0, [""], [len(words)])
                for length, (hashes, at) in enumerate(words.phrases(in_full_bucket), 1):
                    places = hashes, words.starts[at] + offset, words.ends[at + length - 1] + offset
                    found[words.lang, length].append(places)
                offset += len(words.text)
            for (lang, length), places in found.items():
                hashes, starts, ends = map(np.concatenate, zip(*places, strict=True))
                first, counts = _different(hashes)
                spans = zip(starts[first].tolist(), ends[first].tolist(), strict=True)
                yield _counts(lang, length, [b" ".join(text[start:end].split()) for start, end in spans], counts)

    counts = texts.mapInArrow(count, "lang string, length int, phrase string, count long")
    return counts.groupBy("lang", "length", "phrase").agg(F.sum("count").alias("count"))


def _counts(lang: str, length: int, phrases: list, counts: list[int] | np.ndarray) -> pa.RecordBatch:
    columns = [lang] * len(phrases), [length] * len(phrases), phrases, counts
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, _COUNTS, strict=True)], schema=_COUNTS)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """(lang, length, phrase, count) of every phrase of up to ``LONGEST`` words with ``min_count`` occurrences.

    ``docs`` has text and lang.  Occurrences in one language count together;
    a null language is ``und``, and a null text has no words.  A row of length
    0 gives each language's number of words.  ``sample`` only decides how many
    rare phrases the first pass can tell apart from frequent ones, not what is
    found in the end.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    unused = 64 - _bucket_bits(texts, sample, min_count)
    full = cut_lineage(_full_buckets(texts, min_count, unused))
    return cut_lineage(_counted(texts, full, unused).where((F.col("count") >= min_count) | (F.col("length") == 0)))


def _exact(column: Column | str) -> Column:
    """A count as a decimal, so that products with it don't overflow."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def _words(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE, sample: float = SAMPLE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases with the closest tie between their words.

    A phrase of ``a`` occurrences is cut into two parts with ``l`` and ``r``
    occurrences, and scores ``SCALE * a / (l + r)``, rounded down; the cut that
    scores lowest counts, the first of equals.  ``n`` is the number of the
    language's words.  A phrase is left out if a longer frequent one around it
    has ``COVERED`` percent of its occurrences.  Equal scores are ranked by
    ``a``, then by the phrase.
    """
    counts = frequent_phrases(docs, min_count, sample)
    frequent = counts.where("length > 0").select("lang", "phrase", "length", F.col("count").alias("a"))
    phrases = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))

    cuts = phrases.select(
        "lang", "phrase", "length", "a", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")
    ).select("lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("left"), _words(F.col("cut") + 1, F.col("length")).alias("right"))
    part = frequent.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    cuts = cuts.join(part, ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.call_function("div", _exact("a") * F.lit(SCALE).cast("decimal(10,0)"), _exact("l") + _exact("r"))
    scored = cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a")
    scored = scored.agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    # Every shorter phrase inside each phrase, with the occurrences that the longer one makes up.
    starts = F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)
    inside = phrases.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inside = inside.withColumn("start", F.explode(starts)).select("lang", _words(F.col("start"), F.col("size")).alias("phrase"), "a")
    around = inside.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    covered = _exact("around") * 100 >= _exact("a") * COVERED
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= per_language)
    n = counts.where("length = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(n, "lang").select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
