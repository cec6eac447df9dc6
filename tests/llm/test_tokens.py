"""Encoding and counting against the tokenizer libraries."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from orderlake.llm import queries, token_counts, tree_encoding
from orderlake.llm.byte_pair import SPLIT_PATTERN, merge_bytes, read_ranks
from tests.llm.helpers import folder, odd_documents

PARTS = ["a", "ab", "the", " ", "  ", "\n", "'s", "'", "!", "é", "漢字", "1", "23", "\x1c", "\x85", "　", "😀",
         "\t", "ing", "==", "<|endoftext|>", "​", "़"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ranks():
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        return read_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(number):
    pick = random.Random(3)
    for i in range(number):
        yield "".join(pick.choice(PARTS) for _ in range(pick.choice([1, 8, 60])))
        yield "".join(pick.choice("ab" if i % 2 else "aeinrst") for _ in range(pick.choice([30, 400])))
    yield "a" * 700 + " " * 300 + "=" * 900


def test_encoding_equals_the_library(ranks, library):
    encoder = tree_encoding.TreeEncoder(ranks)
    texts = ["", *random_texts(800), ""]
    flat, many = encoder.encode(texts)
    for text, ids in zip(texts, np.split(flat, np.cumsum(many)[:-1]), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_texts_joined_up_the_tree_split_like_whole_ones(ranks, monkeypatch):
    whole = tree_encoding.TreeEncoder(ranks)._pieces
    for size in (1, 2, 7):
        monkeypatch.setattr(tree_encoding, "_LEAF_CHARS", size)
        encoder = tree_encoding.TreeEncoder(ranks)
        for text in [*random_texts(300), "we're they'll 'r e  \n  x", "   'vex   ' s", "a \n"]:
            assert encoder._split(text) == whole(text)


def test_every_token_is_its_own_encoding(ranks):
    assert all(merge_bytes(token, ranks) == [token] for token in ranks)


def test_counts_equal_the_library():
    with open(path("byte_bpe_50k.json"), "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    texts = list(random_texts(800))
    expected = [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.counts(texts).tolist() == expected


@pytest.mark.parametrize("size", [1, 3, 8, 50])
def test_counts_do_not_depend_on_where_a_piece_is_cut(ranks, size):
    transducer = token_counts.CountingTransducer(ranks)
    pick = random.Random(size)
    pieces = ["".join(pick.choice(letters) for _ in range(700)).encode() for letters in ("ab", "aeinrst", "é漢a")]
    for piece in [*pieces, b"a" * 3000, b"internationalization"]:
        assert transducer.count(piece, size) == len(merge_bytes(piece, ranks))
        cut = len(piece) // 3 + size
        state, before = transducer.state_map(piece[:cut])(0)
        assert before + transducer.state_map(piece[cut:])(state)[1] == len(merge_bytes(piece, ranks))


def test_odd_rows_and_empty_tables(spark, library):
    docs = odd_documents(spark)
    ranks_file, json_file = path("byte_bpe_50k.tiktoken"), path("byte_bpe_50k.json")
    rows = tree_encoding.decode_tokens(tree_encoding.encode_texts(docs, ranks_file), ranks_file).collect()
    texts = sorted(((r.doc_id or 0), (r.text or "")) for r in docs.collect())
    assert sorted(((r.doc_id or 0), bytes(r.decoded).decode()) for r in rows) == texts
    counted = token_counts.count_tokens(docs, json_file).collect()
    sizes = {r.doc_id: len(r.token_ids) for r in rows}
    assert len(counted) == 9 and all(sizes[r.doc_id] == r.n_tokens for r in counted)
    assert tree_encoding.encode_texts(docs.limit(0), ranks_file).count() == 0
    assert token_counts.count_tokens(docs.limit(0), json_file).count() == 0


def test_queries_over_the_corpus(spark, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder()}/documents.parquet").collect()}
    rows = queries.encoded_documents(spark, folder()).collect()
    counts = {r.doc_id: r.n_tokens for r in queries.document_token_counts(spark, folder()).collect()}
    assert len(rows) == len(docs)
    for row in rows:
        ids = library.encode_ordinary(docs[row.doc_id])
        assert row.n_tokens == len(ids) == counts[row.doc_id]
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()
