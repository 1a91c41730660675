"""Searches are answered block by block, with the same articles as one ranking of all scores."""

import math
import re
from collections import Counter

from readership import schemas
from readership.operators import search


def _plain(searches: list[str], articles: list[tuple], k: int) -> list[tuple]:
    """Every article scored for every search."""
    texts = {a[0]: re.findall(r"\w+", f"{a[2]} {a[4]} {a[5]}") for a in articles}
    n = Counter(word for words in texts.values() for word in set(words))
    mean = sum(map(len, texts.values())) / len(texts)
    rows = []
    for asked in searches:
        scores = []
        for article, words in texts.items():
            f = Counter(words)
            shared = [w for w in sorted(set(asked.split())) if f[w]]
            rarity = {w: math.log(1 + (len(texts) - n[w] + 0.5) / (n[w] + 0.5)) for w in shared}
            score = sum(rarity[w] * f[w] * 2.2 / (f[w] + 1.2 * (0.25 + 0.75 * len(words) / mean)) for w in shared)
            scores += [(-round(score, 9), article)] * bool(shared)
        rows += [(asked, rank, article, -score) for rank, (score, article) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_blocks_of_articles_and_searches_answer_like_one(spark, monkeypatch):
    # Small blocks, so that the best articles of a search come from several.
    monkeypatch.setattr(search, "ARTICLES_AT_ONCE", 100, raising=False)
    monkeypatch.setattr(search, "SEARCHES_AT_ONCE", 2, raising=False)
    # The texts repeat, so many scores are equal and the smaller id decides.
    articles = [(i, 1, f"tide w{i % 7}", f"s{i}", "bay " * (i % 3), "the ferry" if i % 50 else "the quay", None) for i in range(1, 401)]
    searches = ["the tide", "quay", "w3 bay the", "ferry w5", "nowhere"]
    log = [(i, f"/search?q={text.replace(' ', '+')}", None, "GET", "200 OK", None) for i, text in enumerate(searches)]
    found = search.article_search(spark.createDataFrame(log, schemas.ACCESS_LOG), spark.createDataFrame(articles, schemas.ARTICLES), 3)
    got = sorted((r.search, r.rank, r.article_id, r.score) for r in found.collect())
    expected = _plain(searches, articles, 3)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 2e-9 for a, b in zip(got, expected, strict=True))
    # No row for each search and article that share a word.
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
