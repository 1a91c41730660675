"""Substring dedup: passages that already stand in an earlier document are cut out.

Seed: every window of ``length`` words holds a winnowed anchor, the smallest
hash of the seven-word runs inside it.  Equal windows have equal anchors, so
only anchors that several documents share can lead to a repeat.  Extend: around
each shared anchor the windows to both sides are compared, by a hash of their
own beside the anchor's.  A repeat reaches as far as they stay equal, and
overlapping windows join into maximal repeats.

Documents are dealt into blocks.  A block sends each anchor or window once,
however many of its documents hold it, and is told which of them also stand
elsewhere.  So a passage that a third of all documents share costs one entry a
block, and no pair of documents is ever written out.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readership.llm.shared import WordNumbers, free_name, runs_of, shuffle_partitions

LENGTH = 13
SEED = 7
#: Documents in a block, and bytes of their texts, on average; blocks whose hashes one part compares.  They bound a
#: task's memory.
BLOCK, BLOCK_BYTES, BLOCKS_PER_PART = 1_000, 4 << 20, 4

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LAST = np.iinfo(np.int64).max


class Windows:
    """The windows of a block's documents: their hashes, anchors and documents."""

    def __init__(self, texts: list[str | None], doc_ids: np.ndarray, length: int):
        numbers = WordNumbers()
        per_text = [numbers.of((text or "").encode().split()) for text in texts]
        self.sizes = np.array([len(x) for x in per_text], np.int64)
        words = np.concatenate([*per_text, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(texts)), self.sizes)
        whole = owner[: max(0, len(words) - length + 1)] == owner[length - 1 :]
        self.start = np.flatnonzero(whole)
        self.hash = runs_of(words, length)[self.start]
        seeds = runs_of(words, SEED)
        anchor = seeds[: len(whole)].copy()
        for offset in range(1, length - SEED + 1):
            np.minimum(anchor, seeds[offset : offset + len(whole)], out=anchor)
        self.anchor = anchor[self.start]
        self.doc_id = doc_ids[owner[self.start]]

    def keep(self, which: np.ndarray) -> None:
        self.start, self.hash, self.anchor, self.doc_id = (
            x[which] for x in (self.start, self.hash, self.anchor, self.doc_id)
        )


class Firsts:
    """Each distinct pair of a hash and its check, sorted, with its smallest and greatest doc_id."""

    def __init__(self, hashes: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray):
        order = np.lexsort((doc_ids, checks, hashes))
        hashes, checks, doc_ids = hashes[order], checks[order], doc_ids[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
        self.hash, self.check, self.first = hashes[new], checks[new], doc_ids[new]
        self.last = doc_ids[np.append(new[1:], True)] if len(order) else doc_ids
        #: For each pair given, the place of its distinct one.
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1


def _numbers(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _isin(hashes: np.ndarray, checks: np.ndarray, wanted: Firsts) -> np.ndarray:
    """For each pair, whether it is among the wanted ones; different checks may share a hash."""
    found = np.zeros(len(hashes), bool)
    place = np.searchsorted(wanted.hash, hashes)
    rows = np.arange(len(hashes))
    while len(rows := rows[place[rows] < len(wanted.hash)]):
        rows = rows[wanted.hash[place[rows]] == hashes[rows]]
        found[rows] |= wanted.check[place[rows]] == checks[rows]
        place[rows] += 1
    return found


def blocks_for(docs: DataFrame) -> int:
    """How many blocks keep both the number of documents and the length of their texts in bounds."""
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(1, -(-rows // BLOCK), -(-(size or 0) // BLOCK_BYTES))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text, any more columns) without passages that an earlier document holds.

    A word goes if a window of ``length`` words covers it whose word sequence
    also starts in a document with a smaller doc_id.  Words are split at ASCII
    white space.  Windows are judged on the texts as given, not on what is
    left of them.  Kept words keep the white space after them, and a text
    without repeats stays as it is.  Adds ``n_words``, the words before, and
    ``n_removed``, replacing columns of these names.

    A null text has no words and stays null.  Rows that share a doc_id don't
    repeat each other; rows without one come after all others.
    """
    docs = docs.drop("n_words", "n_removed")
    block, part = free_name(docs, "block"), "part"
    blocks = blocks_for(docs)
    parts = max(shuffle_partitions(docs), blocks // BLOCKS_PER_PART)
    dealt = docs.withColumn(block, F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def windows_in(table: pa.Table) -> Windows:
        doc_ids = table["doc_id"].combine_chunks().cast(pa.int64()).fill_null(_LAST).to_numpy()
        return Windows(table["text"].to_pylist(), doc_ids, length)

    def sent(table: pa.Table, hashes: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
        """The distinct hashes, a row for each part they belong to."""
        found = Firsts(hashes, checks, doc_ids)
        to = (found.hash % np.uint64(parts)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        reached, starts = np.unique(to[order], return_index=True)
        rows = np.split(order, starts[1:]) if len(order) else []
        return pa.table(
            {
                part: pa.array(reached, pa.int64()),
                "block": pa.array([table[block][0].as_py()] * len(rows), pa.int64()),
                "hashes": pa.array([found.hash[x].tobytes() for x in rows], pa.binary()),
                "checks": pa.array([found.check[x].tobytes() if checks.any() else b"" for x in rows], pa.binary()),
                "first": pa.array([found.first[x].tobytes() for x in rows], pa.binary()),
                "several": pa.array([(found.first[x] < found.last[x]).tobytes() for x in rows], pa.binary()),
            }
        )

    def received(table: pa.Table, chosen: np.ndarray) -> pa.Table:
        """The chosen ones of a part's hashes, sent back to the blocks they came from."""
        ends = np.cumsum([len(x) // 8 for x in table["hashes"].to_pylist()])
        borders = list(zip([0, *ends[:-1]], ends, strict=True))

        def kept(name: str) -> pa.Array:
            numbers = _numbers(table[name])
            return pa.array([numbers[a:b][chosen[a:b]].tobytes() if len(numbers) else b"" for a, b in borders], pa.binary())

        return pa.table({"block": table["block"], "hashes": kept("hashes"), "checks": kept("checks")})

    def returned(back: pa.Table) -> Firsts:
        hashes, checks = _numbers(back["hashes"]), _numbers(back["checks"])
        return Firsts(hashes, checks if len(checks) else np.zeros_like(hashes), np.zeros(len(hashes), np.int64))

    def anchors(table: pa.Table) -> pa.Table:
        windows = windows_in(table)
        return sent(table, windows.anchor, np.zeros_like(windows.anchor), windows.doc_id)

    def shared(table: pa.Table) -> pa.Table:
        hashes, several = _numbers(table["hashes"]), _numbers(table["several"], bool)
        distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        in_several = count > 1
        in_several[place[several]] = True
        return received(table, in_several[place])

    def extended(back: pa.Table, table: pa.Table) -> pa.Table:
        windows = windows_in(table)
        windows.keep(_isin(windows.anchor, np.zeros_like(windows.anchor), returned(back)))
        return sent(table, windows.hash, windows.anchor, windows.doc_id) if len(table) else empty

    def repeated(table: pa.Table) -> pa.Table:
        first = _numbers(table["first"], np.int64)
        found = Firsts(_numbers(table["hashes"]), _numbers(table["checks"]), first)
        return received(table, found.first[found.place] < first)

    def cut(back: pa.Table, table: pa.Table) -> pa.Table:
        windows = windows_in(table)
        found = Firsts(windows.hash, windows.anchor, windows.doc_id)
        repeat = _isin(windows.hash, windows.anchor, returned(back))
        repeat |= found.first[found.place] < windows.doc_id
        starts = windows.start[repeat]
        edge = np.zeros(windows.sizes.sum() + 1, np.int64)
        edge[starts] += 1
        edge[starts + length] -= 1
        removed = np.split(np.cumsum(edge)[:-1] > 0, np.cumsum(windows.sizes)[:-1])
        texts = [_without(text, gone) for text, gone in zip(table["text"].to_pylist(), removed, strict=True)]
        table = table.set_column(table.column_names.index("text"), "text", pa.array(texts, pa.string()))
        table = table.append_column("n_words", pa.array(windows.sizes))
        table = table.append_column("n_removed", pa.array([int(gone.sum()) for gone in removed], pa.int64()))
        return table.drop_columns([block])

    sending = f"{part} long, block long, hashes binary, checks binary, first binary, several binary"
    empty = pa.table({name: [] for name in (part, "block", "hashes", "checks", "first", "several")})
    returning = "block long, hashes binary, checks binary"

    def with_texts(back: DataFrame, then: Callable, schema: str | T.StructType) -> DataFrame:
        return back.groupBy("block").cogroup(texts.groupBy(block)).applyInArrow(then, schema)

    texts = dealt
    seeds = texts.groupBy(block).applyInArrow(anchors, sending)
    around = with_texts(seeds.groupBy(part).applyInArrow(shared, returning), extended, sending)
    result = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return with_texts(around.groupBy(part).applyInArrow(repeated, returning), cut, result)


def _without(text: str | None, gone: np.ndarray) -> str | None:
    """The text without the words marked as gone and the white space after them."""
    if not gone.any():
        return text
    raw = text.encode()
    starts = [found.start() for found in _WORD.finditer(raw)]
    pieces: Iterator[bytes] = (raw[a:b] for a, b, out in zip(starts, [*starts[1:], len(raw)], gone, strict=True) if not out)
    return b"".join(pieces).decode()
