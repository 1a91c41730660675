"""Fill-in-the-middle texts equal a plain rearrangement, text by text, and restore exactly."""

import hashlib
import re

import pytest

from readership.llm import infilling

# Made-up texts that probe where units and marks begin and end.
TEXTS = [
    None, "", "a", "one two", "é😀\x00\n\r x", "<P", "a <P> b", "<S><M>", "P><S", "S> < <P<S<M >", "<M" * 30, "ab1cd" * 5,
    "word, " * 40_000, "x" * 200_000, "ÿĀ\U0010ffff",
]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(infilling.fill_in_middle(docs.text, docs.doc_id)).count() == 0
