"""Held-out accuracy of the models, licenses, page articles and nearest vectors."""

import re
import time

import numpy as np

from orderlake.llm import language_mixture, license_scan, page_wrappers, permutation_index, queries, toxicity
from orderlake.llm.license_rules import any_needed, rules
from orderlake.llm.training_rows import hash_cut, sample_by_class
from tests.llm.helpers import folder, odd_documents


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{folder('sf0.1')}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder("sf0.1")).join(docs, "doc_id").filter("held_out").collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert right / len(rows) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_a_text_in_two_languages_is_a_mixture(spark):
    english, german = "the cat and the dog with thing", "der hund und die katze sind nicht hier"
    model = language_mixture.train([english * 20, german * 20], ["en", "de"])
    rows = [(1, f"{english} {german} " * 12), (2, english), (3, "123 !"), (4, None)]
    found = {r.doc_id: r for r in language_mixture.detect_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert set(found[1].languages) == {"en", "de"} and abs(found[1].score - 0.55) < 0.1
    assert found[2].languages == {"en": 1.0} and found[3].lang_pred == found[4].lang_pred == "und"
    assert language_mixture.detect_languages(odd_documents(spark), model).count() == 9
    assert language_mixture.detect_languages(odd_documents(spark).limit(0), model).count() == 0


def test_unseen_misspellings_score_like_their_word(spark):
    # Made up for the test: harmless sentences, some with a mild insult.
    clean = [f"we walked along river number {i} and had bread" for i in range(200)]
    model = toxicity.train([*clean, *(f"{text} you blockhead" for text in clean)], np.repeat([0, 1], 200))
    texts = ["bread and blockheadd", "bread and river"]
    rows = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    scores = {r.doc_id: r.score for r in rows.collect()}
    assert scores[0] > 0.5 > scores[1]
    odd = toxicity.score_toxicity(odd_documents(spark), model)
    assert odd.count() == 9 and odd.filter("score is null or score < 0 or score > 1").count() == 0
    assert toxicity.score_toxicity(odd_documents(spark).limit(0), model).count() == 0


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [
        (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_license_phrases_over_the_corpus(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder()}/documents.parquet").collect()}
    rows = queries.license_mentions(spark, folder()).collect()
    assert any(r.n_base for r in rows) and len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(docs[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_the_most_specific_license_wins(spark):
    texts = {
        1: "under the Apache License, Version 2.0 or the BSD-3-Clause; see GPL v3 or later",
        2: "GNU General Public License version 2 only",
        3: "mit dem Hund ohne Lizenz, licensed",
        4: "CC-BY-SA 4.0 and Mozilla Public License",
    }
    rows = license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {r.doc_id: r for r in rows.collect()}
    assert found[1].labels == "apache,apache-2.0,bsd-3-clause,gpl-3-or-later"
    assert found[2].labels == "gpl,gpl-2-only" and found[2].n_base == 1 and found[2].first_word == 1
    assert found[3].labels == "" and found[3].score == 0
    assert found[4].labels == "cc-by-sa-4.0,mpl"
    assert len(rules()) > 300
    assert license_scan.scan_licenses(odd_documents(spark)).count() == 9
    assert license_scan.scan_licenses(odd_documents(spark).limit(0)).count() == 0


def test_licenses_named_in_notices_and_by_their_text(spark):
    texts = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit",
        "This tool is licensed under MIT.": "mit",
        "License: ISC": "isc",
        "GPLv3": "gpl-3",
        "GPL as published by the Free Software Foundation; either version 3": "gpl-3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either"
        " version 2.1 of the License, or (at your option) any later version.": "gpl,lgpl-2.1-or-later",
        "version 2 of the GNU General Public License": "gpl,gpl-2",
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistributions of source code must retain the above copyright notice": "bsd",
        "He read the license. Boost the engine, mit Hund, released under pressure.": "",
    }
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.labels for r in rows.collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def shortest(pattern):
    """A text that the pattern matches, without its optional parts."""
    pattern = re.sub(r"\(\?<!.*?\) \)|\(\?! \\d\)|\^|\$|\\b", "", pattern.replace("[^ ]+", "x").replace("[cs]", "s"))
    while "(" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\?|\{1,\d+\})?", lambda m: "" if m[2] == "?" else m[1].split("|")[0], pattern)
    return re.sub(r".\?", "", pattern)


def test_every_rule_finds_a_text_of_nothing_but_its_mention(spark):
    texts = [f"{shortest(rule.before)} {shortest(rule.pattern)}".strip() for rule in rules()]
    for rule, text in zip(rules(), texts, strict=True):
        assert re.search(any_needed(), text), (rule, text)
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [texts[r.doc_id] for r in rows.collect() if not r.detections] == []


def test_a_version_behind_a_name_is_enough(spark):
    found = license_scan.scan_licenses(spark.createDataFrame([(1, "Apache-2.0"), (2, "WTFPL 2")], "doc_id long, text string"))
    assert {r.labels for r in found.collect()} == {"apache-2.0", "wtfpl-2"}


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_articles_of_the_corpus_pages(spark):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder()}/pages.parquet").collect()}
    for r in queries.page_articles(spark, folder()).collect():
        inside = pages[r.page_id].partition("<article>")[2].partition("</article>")[0]
        blocks = [" ".join(re.sub("<[^>]*>", " ", x).split()) for x in re.split(r"</?(?:p|h1)>", inside)]
        text = "\n".join(filter(None, blocks)).replace("&quot;", '"').replace("&amp;", "&")
        assert r.text == text and r.n_chars == len(text)


def test_articles_without_an_article_element(spark):
    rows = [
        (i, "http://a.example/x", page(
            "<header>Site</header><div class='menu'>Home</div><div class='body'>"
            + f"<h2>Title {i}</h2><p>Some text&nbsp;of page {i} <i>here</i>, long enough<br>to count.<p>More &amp; more text {i}."
            + "<form>Search</form></div><div class='comments'><p>First!</p></div><footer>Foot</footer>"))
        for i in range(5)
    ] + [(5, None, None), (6, "", "plain words"), (7, "http://b.example", ""), (8, "x", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    assert found[2] == "Title 2\nSome text of page 2 here, long enough to count.\nMore & more text 2."
    assert found[5] == found[7] == "" and found[6] == "plain words" and found[8] == "deep"
    assert page_wrappers.extract_articles(pages.limit(0)).count() == 0


def test_pages_of_two_templates_on_one_host_keep_their_text(spark):
    def story(i):
        return f"<div class='intro'>Story {i}</div><section><p>{'long text ' * 9}{i}</p><p>More.</p></section>"

    templates = [
        lambda i: f"<article><p>Article {i}</p></article><div>Next</div>",
        lambda i: f"<main><p>Main {i}</p></main><div>Next</div>",
        story,
        lambda i: f"<div class='body'><p>{'other words ' * 400}{i}</p></div>",
    ]
    wanted = ["Article {}", "Main {}", "long text " * 9 + "{}\nMore.", "other words " * 400 + "{}"]
    rows = [(i, url, page(templates[kind](i)), wanted[kind].format(i)) for url in ("http://a.example/", None)
            for kind, number in enumerate([9, 2, 3, 12]) for i in range(number)]
    pages = spark.createDataFrame([(n, *row[1:3]) for n, row in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    assert all(rows[n][3] in text and "Next" not in text for n, text in found.items())


def test_texts_that_all_pages_of_a_host_repeat_are_left_out(spark):
    rows = [
        (i, f"http://{'many' if i < 30 else 'few' if i < 33 else 'copies'}.example/{i}", page(
            f"<article><p>Text {min(i, 33)}</p>{'<h2>Part</h2><p>more</p>' * (i % 3 == 1)}<p>Buy our book!</p><div>Read on.</div></article>"))
        for i in range(60)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    assert found[3] == "Text 3" and found[4].split("\n")[:1] == ["Text 4"] and "Buy" not in found[4]
    assert found[30] == "Text 30\nBuy our book!\nRead on." and found[36].startswith("Text 33\n")


def test_pages_keep_their_article_whatever_frames_it(spark):
    # Pages made up for the test; each must give its article alone.
    text = "<h1>Title</h1><p>" + "a long article text " * 9 + "</p>"
    side = '<nav>menu</nav><div class="comments"><article class="comment">a reader</article></div>'
    frames = [
        f'<body class="single has-sidebar">{side}<article>{text}</article></body>',
        f'<body class="page no-sidebar">{side}<div>{text}</div></body>',
        f'<body><article class="post tag-social">{text}</article>{side}</body>',
        f'<body><form action="/">{side}<div>{text}</div></form></body>',
        f'<body><div class="promo-page">{side}<div>{text}</div></div></body>',
        f"<body><div>{text}</div><article>a teaser</article></body>",
    ]
    rows = [(i, f"http://h{i}/", page) for i, page in enumerate(frames)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    article = "Title\n" + ("a long article text " * 9).strip()
    assert [found[i].removesuffix("\na teaser") for i in range(len(frames))] == [article] * len(frames)


def test_headings_that_many_pages_share_stay_over_their_text(spark):
    page = "<article><h2>Abstract</h2><p>text {}</p><h2>Share</h2><p>Send to a friend</p></article>"
    pages = spark.createDataFrame([(i, "http://a/", page.format(i)) for i in range(12)], "page_id int, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    assert found == {i: f"Abstract\ntext {i}" for i in range(12)}


def test_long_definition_lists_align_quickly():
    pages = ["<dl>" + "".join(f"<dt>{i}</dt><dd>{i * n}</dd>" for i in range(40_000)) + "</dl>" for n in (1, 2)]
    start = time.monotonic()
    wrapper = page_wrappers.align(*(page_wrappers.read_page(page)[0] for page in pages))
    assert time.monotonic() - start < 20
    assert page_wrappers.expression(wrapper) == "<dl> (<dt> # </dt>)+ (<dd> # </dd>)+ </dl>"


def test_training_rows_of_huge_classes_are_bounded_and_never_none(spark):
    for rows in (10, 1_000, 3_000_000_000, 50_000_000_000_000):
        share = (hash_cut(rows, 1_000) + 2**63 + 1) / 2**64
        assert abs(share * rows - min(rows, 1_000)) < 1
    docs = spark.range(20_000).selectExpr("id", "if(id < 300, 'rare', 'common') AS kind")
    sizes = {r.kind: r["count"] for r in sample_by_class(docs, "kind", "id", 500).groupBy("kind").count().collect()}
    assert sizes["rare"] == 300 and 400 < sizes["common"] < 600


def test_text_behind_a_deep_nest_stays_in_its_article():
    nest = "<div>" * 150 + "deep" + "</div>" * 150
    blocks = page_wrappers.read_page(f"<div><article>{nest}<p>behind</p></article><article><p>end</p></article></div>")[1]
    assert [around for around, text in blocks if text != "deep"] == [("div", "article", "p")] * 2


def test_wrappers_hold_optional_and_repeated_groups():
    first = page_wrappers.read_page("<ul><li>a<li>b</ul><p>x</p>")[0]
    second = page_wrappers.read_page("<ul><li>a</ul><h2>t</h2><p>y</p>")[0]
    wrapper = page_wrappers.align(first, second)
    assert page_wrappers.expression(wrapper) == "<ul> (<li> # </li>)+ </ul> (<h2> # </h2>)? <p> # </p>"


def brute(ids, vectors, top):
    for q in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:top]
        yield int(ids[q]), [int(ids[i]) for i in order]


def test_recall_of_the_nearest_vectors(spark):
    rows = spark.read.parquet(f"{folder('sf0.1')}/embeddings.parquet").toPandas()
    vectors = np.stack(rows["embedding"]).astype(float)
    found = queries.nearest_embeddings(spark, folder("sf0.1")).toPandas().sort_values(["query_id", "rank"])
    own = found.groupby("query_id")["vec_id"].apply(set)
    recall = [len(own[q] & set(best)) / 20 for q, best in brute(rows["vec_id"].to_numpy(), vectors, 20)]
    assert np.mean(recall) >= 0.9 and found.groupby("query_id").size().eq(20).all()


def test_vectors_that_cannot_be_compared_and_ties(spark):
    good = [(i, [1.0, 0.0]) for i in range(40, 100)] + [(20, [1.0, 0.1]), (1, [0.5, 0.5])]
    odd = [(0, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (1, [0.5, 0.5])]
    vectors = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>")
    found = permutation_index.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    assert {r.query_id for r in found} == {20, 40, 60, 80}
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 40), key=lambda r: r.rank)] == [20, *range(41, 60)]
    assert permutation_index.nearest_neighbours(vectors.limit(0), vectors).count() == 0
