import random

import numpy as np

from readership.llm import repeats


def _by_hand(texts, length=13):
    """(words, words that stay) by comparing every window with all earlier documents."""
    seen, result = {}, {}
    words = {doc_id: (text or "").encode().split() for doc_id, text in texts}
    for doc_id, found in sorted(words.items()):
        for start in range(len(found) - length + 1):
            seen.setdefault(tuple(found[start : start + length]), doc_id)
    for doc_id, found in words.items():
        gone = set()
        for start in range(len(found) - length + 1):
            if seen[tuple(found[start : start + length])] < doc_id:
                gone |= set(range(start, start + length))
        result[doc_id] = (len(found), [w.decode() for i, w in enumerate(found) if i not in gone])
    return result


def test_kept_words_match_a_comparison_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 12)
    rng = random.Random(7)
    letters = [f"w{i}" for i in range(5)] + ["É", " x"]
    passages = [rng.choices(letters, k=n) for n in (12, 13, 14, 60)]
    texts = []
    for doc_id in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice([rng.choice(passages), rng.choices(letters, k=rng.randint(1, 30))])
        texts.append((doc_id * 3 - 50, rng.choice([" ", "\n", " \t "]).join(words)))
    texts += [(900, None), (901, ""), (902, "same " * 500), (903, "same " * 12), (904, "same " * 13), (905, texts[5][1])]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' block", "0 n_words", "1 part")
    result = repeats.without_repeats(df)
    assert result.columns == ["doc_id", "text", "block", "part", "n_words", "n_removed"]
    found = {r["doc_id"]: (r["n_words"], (r["text"] or "").encode().split(), r["n_removed"]) for r in result.collect()}
    expected = _by_hand(texts)
    assert {i: (n, [w.decode() for w in kept]) for i, (n, kept, _) in found.items()} == expected
    assert all(n - len(kept) == removed for n, kept, removed in found.values())


def test_texts_without_repeats_stay_as_they_are(spark):
    text = " a\n\nb\tc  " + " ".join(map(str, range(40)))
    df = spark.createDataFrame([(2, text), (3, "new start " + text + "\nend"), (None, text)], "doc_id long, text string")
    found = {row["doc_id"]: row["text"] for row in repeats.without_repeats(df).collect()}
    assert found == {2: text, 3: "new start  end", None: ""}
    assert repeats.without_repeats(df.limit(0)).count() == 0
    assert repeats.without_repeats(df.where("text IS NULL OR length(text) < 9")).count() == 0


def test_blocks_follow_the_length_of_texts_and_rows_without_id_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 100_000)
    rng = random.Random(12)
    shared = " ".join(f"s{n}" for n in range(20))
    long = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(40_000)) + " " + shared) for i in range(6)]
    unnamed = [(None, f"n{i} " * 20 + shared) for i in range(3000)]
    df = spark.createDataFrame(long + unnamed, "doc_id long, text string")
    assert repeats.blocks_for(df) > 15 and repeats.blocks_for(df.limit(0)) == 1
    found = repeats.without_repeats(df).groupBy("doc_id", "n_removed").count().collect()
    # "n7 n7 ..." repeats within its own text only, which removes nothing.
    assert {tuple(row) for row in found} == {(0, 0, 1), *((i, 20, 1) for i in range(1, 6)), (None, 20, 3000)}


def test_windows_with_the_same_hash_are_told_apart_by_their_anchors(spark, monkeypatch):
    runs_of = repeats.runs_of
    # Hashes of one bit make nearly all windows look alike.
    monkeypatch.setattr(repeats, "runs_of", lambda words, n: runs_of(words, n) % np.uint64(2) if n == 13 else runs_of(words, n))
    pairs = repeats.Firsts(*(np.array(x, np.uint64) for x in ([5, 5, 7], [1, 2, 1])), np.array([3, 4, 5]))
    asked = [np.array(x, np.uint64) for x in ([5, 5, 5, 7, 7, 9], [1, 2, 3, 1, 2, 1])]
    assert repeats._isin(*asked, pairs).tolist() == [True, True, False, True, False, False]
    windows = repeats.Windows([" ".join(map(str, range(40))), " ".join(map(str, range(100, 140)))], np.array([1, 2]), 13)
    found = repeats.Firsts(windows.hash, windows.anchor, windows.doc_id)
    assert len(np.unique(windows.hash)) == 2 and (found.first == found.last).all()
