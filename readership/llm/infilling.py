"""Fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, and the middle is
moved to the end, so that a model learns to write what belongs between two
given parts.  Cuts lie between units: a run of ASCII letters, or any other
single character.  Where a text is cut and how its parts are ordered depends
only on its key and the seed.

The work runs in Arrow's compute functions, a slice of texts at a time: all
texts are split into lists of units, the lists are flattened beside the number
of their text, each unit's ordinal tells its part, and the units of each part
are joined again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares of all texts, in percent: those that are rearranged, and of them those with the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20

#: Text that is split into units at once, in bytes, give or take a text; a unit takes some 50 bytes of memory.
BYTES_AT_ONCE = 2_000_000

#: A unit in UTF-8: a run of letters, or one character with the bytes that continue it.
_UNIT = rb"[A-Za-z]+|[\x00-\xBF]|[\xC0-\xFF][\x80-\xBF]*"
#: A byte that no UTF-8 text holds.
_CUT = b"\xff"
_NOTHING = pa.scalar(b"", pa.binary())


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]


def _slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple[pa.Array, ...]]:
    """The same rows in slices of about ``BYTES_AT_ONCE`` of text; an empty batch stays as it is."""
    for columns in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(columns[0]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends) or start == 0:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            yield tuple(column.slice(start, end - start) for column in columns)
            start = end


def _parts(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Each text's number of units, and all prefixes, middles and suffixes."""
    marked = pc.replace_substring_regex(texts, pattern=_UNIT, replacement=rb"\0" + _CUT)
    lists = pc.split_pattern(marked, pattern=_CUT)
    # The mark behind the last unit leaves an empty one, which belongs to the suffix and adds nothing.
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    count = sizes - 1
    first, last = np.sort([one % (count + 1), other % (count + 1)], axis=0)
    units, parent = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(parent)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    part = (ordinal >= first[parent]).astype(np.int8) + (ordinal >= last[parent])
    joined = []
    for number in range(3):
        ends = np.cumsum(np.bincount(parent[part == number], minlength=len(texts)))
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        joined.append(pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(pa.array(part == number))), _NOTHING))
    return count, joined


def _rearranged(texts: pa.Array, one: pa.Array, other: pa.Array, suffix_first: pa.Array, plain: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    count, (prefix, middle, suffix) = _parts(texts, one.to_numpy(), other.to_numpy())
    marks = [pa.scalar(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE)]
    psm = pc.binary_join_element_wise(marks[0], prefix, marks[1], suffix, marks[2], middle, _NOTHING)
    spm = pc.binary_join_element_wise(marks[1], suffix, marks[0], prefix, marks[2], middle, _NOTHING)
    output = pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm))
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    return pa.StructArray.from_arrays([pa.array(count), form, output.cast(pa.string())], ["n", "form", "output"])


def fill_in_middle(text: Column, key: Column, seed: int = 1) -> Column:
    """A struct of ``n`` (the text's units), ``form`` and ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text itself.  Plain are the texts that the draw
    leaves whole, empty and null ones, and those that hold one of the three
    marks, which could not be told apart from the parts' own.
    """

    @F.arrow_udf("n long, form string, output string")
    def rearrange(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in _slices(batches):
            yield _rearranged(*columns)

    one, other, whole, order = _draws(key, seed)
    text = F.coalesce(text, F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (whole % 100 >= REARRANGED)
    return rearrange(text, one, other, order % 100 < SUFFIX_FIRST, plain)


def parts_of(output: Column, form: Column) -> Column:
    """A struct of ``prefix``, ``middle`` and ``suffix``, read from a rearranged text; null for a plain one."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    psm = form == "psm"
    parts = F.struct(
        F.when(psm, between(PREFIX, SUFFIX)).otherwise(between(PREFIX, MIDDLE)).alias("prefix"),
        F.substring_index(output, MIDDLE, -1).alias("middle"),
        F.when(psm, between(SUFFIX, MIDDLE)).otherwise(between(SUFFIX, PREFIX)).alias("suffix"),
    )
    return F.when(form != "plain", parts)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, exactly."""
    parts = parts_of(output, form)
    return F.coalesce(F.concat(parts["prefix"], parts["middle"], parts["suffix"]), output)
