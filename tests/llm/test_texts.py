import os
import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from readership.llm import decontamination, quality


def test_quality_is_learnt_and_holds_for_unseen_texts(spark):
    rng = random.Random(10)

    def text(good):
        words = [f"{rng.choice('bcdf')}{rng.choice('aeiou')}{rng.choice('lmnrt')}" for _ in range(rng.randint(5, 60))]
        return " ".join(words) if good else rng.choice([" | ".join(words), " ".join(w for w in words for _ in range(4))])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(None, "x"), (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 600] + [(5000, None), (None, 1)], "doc_id long, label int")
    model = quality.fit(docs, labels)
    assert (model == quality.fit(docs.repartition(5), labels)).all()
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score(F.col("text"), model)).collect()}
    right = [(scores[i] >= 0.5) == label for i, _, label in rows[600:]]
    assert sum(right) >= 0.95 * len(right)
    assert scores[5000] == scores[5001] and 0 <= scores[5000] <= 1
    untrained = quality.fit(docs, labels.limit(0))
    assert {row[0] for row in docs.select(quality.score(F.col("text"), untrained)).collect()} == {0.5}


@pytest.mark.parametrize("min_words", [1, 3])
def test_items_inside_documents_match_a_full_comparison(spark, min_words):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 5, 8, 14, 40, 90])))) for i in range(60)]
    long = [text for _, text in items if len(text.split()) == 40]
    items += [(None, long[0]), (100, None), (101, ""), (102, long[1].upper()), (102, "a"), (102, long[2]), (103, "Name the capital city"), (104, "?")]
    docs = []
    for doc_id in range(200):
        parts = [rng.choices(words, k=rng.randint(0, 300))]
        for _, text in rng.sample(items[:60], 2):
            item = text.split()
            if rng.random() < 0.7:
                item[rng.randrange(len(item))] = "changed"
            parts.append(item)
        docs.append((doc_id, ", ".join(" ".join(part).title() for part in parts)))
    docs += [(900, None), (901, ""), (902, "w1 " * 50_000), (903, "Please name the capital city."), (904, docs[0][1])]

    def shingles(text, length):
        found = (text or "").lower().replace(",", " ").replace(".", " ").replace("?", " ").split()
        return {tuple(found[i : i + length]) for i in range(len(found) - length + 1)}

    expected = {}
    for item, text in items:
        size = len((text or "").replace("?", "").split())
        wanted = shingles(text, min(5, size)) if size >= min_words else set()
        for doc_id, doc in docs:
            if wanted and (share := len(wanted & shingles(doc, min(5, size))) / len(wanted)) >= 0.8:
                expected[doc_id, item] = max(share, expected.get((doc_id, item), 0))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame([(*doc, "x", 1) for doc in docs], "doc_id long, text string, item string, hash int")
    key = decontamination.text_key(F.col("text")).alias("text_key")
    found = decontamination.items_in_texts(df, benchmark, min_words=min_words)
    rows = df.select("doc_id", key).join(found, "text_key").select("doc_id", "item_id", "share").collect()
    assert {(row[0], row[1]): row[2] for row in rows} == expected
    assert len(rows) == len(expected) > 50
    assert {None, 102} <= {item for _, item in expected} and (903, 103) in expected
    assert decontamination.items_in_texts(df, benchmark.limit(0)).count() == 0
    assert decontamination.items_in_texts(df.limit(0), benchmark).count() == 0
