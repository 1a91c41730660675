"""Collocations equal those of a count of all phrases, whatever the sample proposes."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from readership.llm import phrases
from readership.sources.workspace import cut_lineage


def expected(docs, min_count, per_language):
    counts, words = Counter(), Counter()
    for _, lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + n])) for n in range(1, 5) for i in range(len(found) - n + 1))
    rows = {}
    candidates = {(lang, p): a for (lang, p), a in counts.items() if len(p) > 1 and a >= min_count}
    for (lang, p), a in candidates.items():
        longer = [
            f for (other, q), f in candidates.items()
            if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        ]
        if not any(100 * f >= 80 * a for f in longer):
            parts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(parts))
            rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), *parts[k]))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, found in rows.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:per_language], 1)
    )


@pytest.mark.parametrize("sample,at_once", [(0.5, 1_000_000), (0.02, 1_000_000), (0.5, 50)])
def test_collocations_match_a_full_count(spark, monkeypatch, sample, at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    rng = random.Random(5)
    # Made-up texts: a few set phrases among random words, odd characters and ends of pieces.
    sets = ["new york", "in spite of", "as far as possible", "É té", "a\x1cb \x00 c"]
    docs = []
    for doc_id in range(150):
        parts = [rng.choice(sets) if rng.random() < 0.3 else rng.choice("ABCdefg") for _ in range(rng.randint(0, 60))]
        text = "".join(part + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for part in parts)
        docs.append((doc_id, rng.choice(["en", "de", None, "und"]), text))
    docs += [(200, "en", None), (201, "fr", ""), (202, "fr", "x"), (203, "en", "so so " * 20_000), docs[0], docs[0]]
    df = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, lang string, text string, count int, phrase string")
    found = phrases.collocations(df, min_count=8, per_language=40, sample=sample)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(docs, 8, 40)


def test_words_are_told_apart_by_all_their_bytes_and_their_language():
    # Made-up words: equal beginnings, ends, letters in another order, and lengths around eight and 64 bytes.
    texts = ["ab", "ba", "ab\0", "abcdefgh", "abcdefgh\0", "abcdefghi", "abcdefghj", "x" * 64, "x" * 65, "x" * 64 + "y", "é"]
    text = " ".join(texts).encode()
    en, de = phrases._Words("en", [text]), phrases._Words("de", [text])
    assert [en.text[a:b].decode() for a, b in zip(en.starts, en.ends, strict=True)] == texts
    assert len({*en.hashes.tolist(), *de.hashes.tolist()}) == 2 * len(texts)


def test_packed_buckets_come_back_in_their_parts():
    rng = np.random.default_rng(1)
    buckets = np.concatenate([rng.integers(0, 5 << phrases.PART_BITS, 1_000), [7] * 9, [(3 << phrases.PART_BITS) - 1] * 2])
    rows = phrases._packed(buckets.astype(np.uint64), 4).to_pylist()
    found = [place + (row["part"] << phrases.PART_BITS) for row in rows for place in phrases._unpacked(row["buckets"]).tolist()]
    assert found == sorted(bucket for bucket, n in Counter(buckets.tolist()).items() for _ in range(min(n, 4)))


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def _shuffled_bytes(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [files.apply(i) for i in range(files.size())]
    return sum(file.length() for file in files if file.getName().startswith("shuffle_"))


def test_rare_phrases_are_not_shuffled_as_text(spark):
    # Made-up texts of 2,000 words in random order: nearly every word is frequent, and hardly any longer phrase.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2_000)]
    texts = [" ".join(rng.choices(words, k=1_000)) for _ in range(600)]
    docs = cut_lineage(spark.createDataFrame([("en", text) for text in texts], "lang string, text string"))
    before = _shuffled_bytes(spark)
    found = phrases.frequent_phrases(docs)
    assert found.where("length = 1").count() == len(set(words))
    assert _shuffled_bytes(spark) - before < sum(map(len, texts))
