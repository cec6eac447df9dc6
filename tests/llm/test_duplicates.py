"""Near duplicates, repeated passages and benchmark copies against brute force."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import chunk_dedup, decontamination, queries, simhash
from orderlake.llm.components import connected_components
from tests.llm.helpers import PROSE, folder, odd_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(numbers, distance):
    least = {n: n for n in numbers}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n

    for a in numbers:
        for b in numbers:
            if a < b and (a ^ b).bit_count() <= distance:
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return {n: root(n) for n in numbers}


def test_fingerprints_and_groups_over_the_corpus(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder()}/documents.parquet").collect()}
    marks = {i: plain_fingerprint(text) for i, text in docs.items()}
    group = components(set(marks.values()), 2)
    least = {}
    for i, mark in sorted(marks.items()):
        least.setdefault(group[mark], i)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder()).collect()}
    assert found == {i: (f"{mark:016x}", least[group[mark]]) for i, mark in marks.items()}


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_keys_with_few_and_many_members_lose_no_link(spark, distance):
    pick = random.Random(distance)
    near = {(0xABCD << 40) ^ sum({1 << pick.randrange(12) for _ in range(3)}) for _ in range(150)}
    far = {pick.getrandbits(63) for _ in range(100)}
    numbers = near | far
    rows = spark.createDataFrame([(n,) for n in numbers], "fingerprint long")
    edges = simhash.close_fingerprints(rows, distance)
    assert all(0 < (r.a ^ r.b).bit_count() <= distance for r in edges.collect())
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {n: found.get(n, n) for n in numbers} == components(numbers, distance)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (None, 3)], "x long, y long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # Null, empty and blank texts are one group.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 7]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_unrelated_texts_with_equal_or_no_id_all_stay(spark):
    texts = [" ".join(made_up_words(random.Random(i), 40)) for i in range(5)]
    rows = list(zip([None, None, None, 7, 7], texts, strict=True))
    kept = simhash.keep_one_of_each(spark.createDataFrame([*rows, *rows, (8, texts[0])], "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    assert {r.doc_id for r in kept.filter(kept.text == texts[0]).collect()} == {8}


def made_up_words(pick, number):
    return ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(number)]


def test_passages_of_over_fifty_words_are_cut_from_later_documents(spark):
    pick = random.Random(11)
    passage = made_up_words(pick, 55)
    rows = []
    for i in range(60):
        words = made_up_words(pick, 200)
        at = pick.randrange(200)
        rows.append((i, " ".join(words[:at] + passage * (i % 3 == 0) + words[at:])))
    found = {r.doc_id: r for r in chunk_dedup.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        if i % 3 or not i:
            assert found[i].text == text and found[i].words_cut == 0
        else:
            assert " ".join(passage) not in found[i].text and found[i].kept_in == [0]
            assert 200 <= len(found[i].text.split()) <= 255 - found[i].words_cut


def test_every_cut_word_stands_in_a_passage_of_another_document(spark):
    docs = spark.read.parquet(f"{folder()}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"])
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    holders = {}
    for i, words in texts.items():
        for at in range(len(words) - 14):
            holders.setdefault(tuple(words[at : at + 15]), set()).add((i, at))
    cut = 0
    for row in chunk_dedup.find_repeats(docs).filter("words_cut > 0").collect():
        words, kept = texts[row.doc_id], row.text.split()
        cut += 1
        # Words in passages of 15 that also stand elsewhere; all others must still be there, in order.
        copied = set()
        for at in range(len(words) - 14):
            if len(holders[tuple(words[at : at + 15])]) > 1:
                copied.update(range(at, at + 15))
        left = iter(kept)
        assert all(word in left for n, word in enumerate(words) if n not in copied)
        assert len(words) - len(kept) == row.words_cut <= len(copied)
    assert cut > 10


@pytest.mark.parametrize("period", [1, 3, 8])
def test_passages_whose_words_recur_are_cut_from_later_documents(spark, period):
    pick = random.Random(period)
    passage = (made_up_words(pick, period) * 60)[:60]
    rows = [(i, " ".join(made_up_words(pick, 70) + passage + made_up_words(pick, 70))) for i in range(4)]
    found = chunk_dedup.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(25 <= r.words_cut <= 60 and 0 in r.kept_in for r in found if r.doc_id)


def test_texts_without_an_id_are_told_apart_if_short_hashes_collide(spark):
    passage = " ".join(made_up_words(random.Random(3), 60))
    rows = spark.createDataFrame([(None, f"{i} {passage}") for i in (39838, 113078)], "doc_id long, text string")
    assert rows.selectExpr("hash(text)").distinct().count() == 1
    assert sorted(r.words_cut > 0 for r in chunk_dedup.find_repeats(rows).collect()) == [False, True]


def test_repeats_in_odd_rows(spark):
    docs = odd_documents(spark)
    longer = docs.selectExpr("doc_id + 100 as doc_id", "text", "lang", "source", "n_chars", "cut", "id").filter("text is not null")
    cut = chunk_dedup.cut_repeats(docs.unionByName(longer))
    assert cut.columns == docs.columns and cut.count() == 17
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] == PROSE and texts[101] == "" and texts[2] is None and texts[3] == ""
    assert chunk_dedup.cut_repeats(docs.limit(0)).count() == 0


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[-1] + 1))
    return min(row)


def test_bit_parallel_distance_equals_the_plain_one():
    pick = random.Random(5)
    for _ in range(300):
        item = "".join(pick.choice("abc") for _ in range(pick.randrange(1, 80)))
        text = "".join(pick.choice("abc") for _ in range(pick.randrange(0, 120)))
        assert decontamination.edit_distance_within(item, text)[0] == plain_distance(item, text)


def test_copies_within_the_error_budget_are_found(spark):
    pick = random.Random(6)
    items = [(i, " ".join(made_up_words(pick, 30))) for i in range(12)] + [(12, None), (13, ""), (0, "tiny")]
    docs = [(100, " ".join(made_up_words(pick, 90))), (101, None), (102, "")]
    for i, text in items[:12]:
        letters = list(text)
        for at in pick.sample(range(len(letters)), i):
            letters[at] = pick.choice(["", "z", letters[at] + "z"])
        docs.append((i, " ".join(made_up_words(pick, 40)) + "\n" + "".join(letters).upper() + " end"))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(12)}
    assert all(r.distance <= r.item_id for r in found)
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {100, 101, 102}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(odd_documents(spark), items).count() == 0


def test_all_verbatim_benchmark_copies_of_the_corpus_are_found(spark):
    docs = spark.read.parquet(f"{folder()}/documents.parquet").collect()
    items = spark.read.parquet(f"{folder()}/benchmark.parquet").collect()
    copies = {
        (d.doc_id, i.item_id) for d in docs for i in items
        if decontamination.plain(i.text or "") in decontamination.plain(d.text or "") and i.text
    }
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder()).collect() if r.distance == 0}
    assert copies and found == copies
