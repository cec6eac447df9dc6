"""Divergence of sources against a plain count of every term."""

import re
from collections import Counter, defaultdict

from orderlake.llm.source_divergence import audit_sources
from tests.llm.helpers import PROSE, folder, odd_documents


def plain_audit(rows, top=200):
    times, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        times[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = [s for at, s in groups if at == lang]
        whole = Counter()
        for s in sources:
            whole.update(times[lang, s])

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = {s: shares(times[lang, s]) for s in sources}
        q = shares(whole)

        def ranked(part, source, values, limit=None):
            order = sorted(values, key=lambda item: (-values[item], item.encode()))[:limit]
            out.update((lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1))

        for s in sources:
            ranked("pair", s, {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != s})
            more = [t for t in kept if times[lang, s][t] and p[s][t] > q[t]]
            ranked("term", s, {t: (p[s][t] - q[t]) ** 2 // q[t] for t in more}, top)
    return out


def test_audit_equals_a_plain_count_in_any_number_of_chunks(spark):
    docs = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet")
    expected = plain_audit([(r.lang, r.source, r.text) for r in docs.collect()])
    for chunk_terms in (64, 1 << 15):
        found = audit_sources(docs, chunk_terms=chunk_terms).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_audit_takes_odd_rows(spark):
    # Documents made up for the test: a language without kept terms, sources without terms.
    more = [(None, PROSE.upper(), "en", s, 1, "x", "y") for s in "abc"] + [(9, "Ünï 12", "xx", s, 1, "", "") for s in "ab"]
    docs = odd_documents(spark).union(spark.createDataFrame(more, odd_documents(spark).schema))
    found = audit_sources(docs).collect()
    assert {tuple(r) for r in found} == plain_audit([(r.lang, r.source, r.text) for r in docs.collect()])
    assert audit_sources(docs.limit(0)).count() == 0
