"""Small helpers that several operators use."""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 0x9E3779B97F4A7C15

#: Bits in a sieve, which tells in fixed memory whether a hash may be among many given ones.
SIEVE_SIZE = 1 << 24
#: Every hash sets two bits, told by its digits from these places on.
_BITS_OF_HASH = (32, 0)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class WordNumbers(dict):
    """A 64-bit number for each word, remembered for up to ``room`` words at a time."""

    room = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled one-to-one, so that its order tells nothing of its parts."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def runs_of(numbers: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for every ``length`` consecutive entries; none when there are fewer."""
    count = len(numbers) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = 1
    for offset in range(length):
        factor = factor * SPREAD % 2**64
        total += numbers[offset : offset + count] * np.uint64(factor)
    return mixed(total)


def sieves_of(hashes: DataFrame, group: str, size: int = SIEVE_SIZE) -> dict[int, np.ndarray]:
    """A sieve of ``size`` bits, packed into bytes, for the column ``hash`` of each ``group`` of rows.

    The size is a power of two, 32,768 at least.
    """
    bits = F.array(*(F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(size - 1)) + 1 for shift in _BITS_OF_HASH))
    parts = (
        hashes.select(group, F.explode(bits).alias("bit"))
        .groupBy(group, F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    sieves: dict[int, np.ndarray] = {}
    for number, part, bits in parts.collect():
        sieve = sieves.setdefault(number, np.zeros(size // 8, np.uint8))
        sieve[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return sieves


def is_in_sieve(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether all its bits are set: always so for a given one, rarely for another."""
    inside = np.ones(len(hashes), bool)
    for shift in _BITS_OF_HASH:
        bit = (hashes >> np.uint64(shift)) & np.uint64(8 * len(sieve) - 1)
        inside &= sieve[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
    return inside
