import random

import numpy as np
import xxhash

import corpus_pipeline
from readership.llm import simhash
from readership.llm.components import components


def _fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(fingerprints, bits):
    """The smallest id that links lead to, by repeated comparison of all pairs."""
    root = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints.items():
            for j, b in fingerprints.items():
                if (a ^ b).bit_count() <= bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"W{i}é" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 200]))) for _ in range(120)]
    for text in texts[:40]:
        words = text.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\t".join(words) + "\n")
    texts += [None, "", " \x0b\f", "one", "One", "a b", "A  B", "x " * 30_000, " ", texts[0], texts[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 root", "2 shard")
    found = {row[0]: (row[1] % 2**64, row[2]) for row in simhash.near_duplicates(df).collect()}
    fingerprints = {i: _fingerprint(text) for i, text in enumerate(texts)}
    groups = _groups(fingerprints, 3)
    assert found == {i: (fingerprints[i], groups[i]) for i in fingerprints}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [
        (1, "one two three", "a"), (1, "one two three", "a"), (2, "One two  three", None), (None, "one two three", "a"),
        (1, "quite another text", "a"), (3, "quite another text", "a"),
        (None, "no id here", None), (None, "no id here", None), (None, "none here either", "b"),
        (4, "alone", None), (5, None, "c"), (6, "", None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = [tuple(row) for row in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()]
    assert sorted(found, key=str) == sorted([rows[0], rows[4], rows[6], rows[8], rows[9], rows[10]], key=str)


def test_no_close_pair_is_lost_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 4)
    monkeypatch.setattr(simhash, "LEAF", 4)
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    values = set(seeds)
    for value in seeds:
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    signed = {v - 2**64 if v >= 2**63 else v: v for v in values}
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = components(simhash.close_links(df, 3)).collect()
    groups = _groups(signed, 3)
    assert {row[0]: row[1] for row in links} == {i: g for i, g in groups.items() if list(groups.values()).count(g) > 1}


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(6)
    chain = [(i + 1, i) for i in range(200)]
    star = [(i, 1000) for i in range(1001, 1300)]
    links = chain + star + [(5001, 5000)] * 3
    rng.shuffle(links)
    found = components(spark.createDataFrame(links, "high long, low long")).collect()
    assert len(found) == 201 + 300 + 2
    assert all(row["root"] == (0 if row["node"] <= 200 else 1000 if row["node"] < 5000 else 5000) for row in found)


def test_close_groups_join_across_steps(monkeypatch):
    monkeypatch.setattr(simhash, "DISTANCES", 1)
    values = np.array([0b0000, 0b1111 << 8, 0b0001, 0b0111, 0b0111 << 8], np.uint64)
    assert simhash.close_groups(values, 1).tolist() == [0, 1, 0, 3, 1]


def _largest_shard(spark, values):
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    trees = simhash.shard_trees(df, 3)
    halves = zip(trees, simhash._halves(values), strict=True)
    return max(len(rows) for tree, half in halves for _, rows in simhash.leaves(tree, half, np.arange(len(values)), 1))


def test_shards_become_more_and_not_larger(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SAMPLE", 64)
    monkeypatch.setattr(simhash, "SAMPLE_STEP", 8)
    rng = np.random.default_rng(13)
    values = np.unique(rng.integers(0, 2**64, 32_000, np.uint64))
    small, large = _largest_shard(spark, values[::16]), _largest_shard(spark, values)
    assert large < 4 * small < 2_000
