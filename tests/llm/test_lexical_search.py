"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import lexical_search
from orderlake.llm.lexical_search import Shard, search
from tests.llm.helpers import folder, odd_documents

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_search(docs, items, top=10):
    def read(text):
        return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    terms = [(i, Counter(read(text))) for i, text in docs]
    terms = [(i, counts, sum(counts.values())) for i, counts in terms if counts]
    total, holding = sum(n for *_, n in terms), Counter(t for _, counts, _ in terms for t in counts)
    out = []
    for item, text in set(items):
        wanted = Counter(read(text))
        weight = {t: math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[t] + 1))) for t in wanted}
        scores = []
        for i, counts, n in terms:
            m = 100 - 75 + (75 * n * len(terms)) // total
            score = sum(r * weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, r in wanted.items() if t in counts)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda s: s[:3])[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells, chars", [(1 << 24, 1 << 20), (1 << 17, 9000)])
def test_search_equals_scoring_everything(spark, monkeypatch, cells, chars):
    monkeypatch.setattr(lexical_search, "_SHARD_CELLS", cells)
    monkeypatch.setattr(lexical_search, "_ITEM_CHARS", chars)
    docs = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet")
    items = spark.read.parquet(f"{folder('sf0.001')}/benchmark.parquet")
    found = [tuple(r) for r in search(docs, items).collect()]
    plain = plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(found, key=str) == plain


def test_search_takes_odd_rows(spark):
    # Items made up for the test: null, empty, repeated, without any match, and of a repeated word.
    rows = [(1, None), (2, ""), (3, "fox dog"), (3, "fox dog"), (4, "qqq"), (5, "WORD word 漢字"), (None, "text without")]
    items = spark.createDataFrame(rows, "item_id int, text string")
    docs = odd_documents(spark)
    found = sorted((tuple(r) for r in search(docs, items).collect()), key=str)
    assert found == plain_search([(r.doc_id, r.text) for r in docs.collect()], rows)
    assert found
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_blocks_below_the_last_place_are_left_out():
    rng = np.random.default_rng(1)
    rows, terms = np.nonzero(rng.random((600, 40)) < 0.3)
    shard = Shard(rows, terms, rng.integers(1, 900_000, len(rows)), 600, 40)
    wanted, weight = np.arange(5), np.array([5.0, 4, 3, 2, 1])
    every = shard.weights[:, :5].astype(float) @ weight
    least = np.sort(every)[-10]
    found, scores = shard.search(wanted, weight, least)
    assert set(np.flatnonzero(every >= least)) <= set(found) and len(found) < 500
    assert (scores == every[found]).all()
