"""Ranked search against scoring every document by the formula; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from paylake.llm import lexical_search

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdeñ中", k=DRAW.randint(1, 4))) for _ in range(400)]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def prose(words):
    return " ".join(DRAW.choices(WORDS, weights=range(len(WORDS), 0, -1), k=words))


def expected(documents, query, count):
    texts = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    texts = [(doc_id, tfs) for doc_id, tfs in texts if tfs]
    total, length = len(texts), sum(sum(tfs.values()) for _, tfs in texts)
    scores = []
    for doc_id, tfs in texts:
        m, score = 50 + 50 * sum(tfs.values()) * total // length, 0
        for term in set(terms_of(query)) & set(tfs):
            df = sum(term in other for _, other in texts)
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * tfs[term] // (1000 * tfs[term] + 20 * m))
        if score > 0:
            scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
    return [(rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:count], 1)]


@pytest.mark.parametrize(("segment", "pairs"), [(lexical_search.SEGMENT_TERMS, lexical_search._PAIRS), (50, 8)])
def test_search_matches_brute_force(spark, monkeypatch, segment, pairs):
    monkeypatch.setattr(lexical_search, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(lexical_search, "_PAIRS", pairs)
    texts = [prose(DRAW.choice([1, 3, 20, 20, 60])) for _ in range(150)] + [None, "", " .,;\n", prose(3000), "Ab-aB_ab\x7fab"]
    documents = list(enumerate(texts)) + [(3, texts[3]), (3, texts[3]), (None, texts[4]), (-7, texts[4])]
    queries = [(i, prose(12)) for i in range(8)] + [(1, "ab " * 9), (20, None), (21, "?"), (None, texts[4]), (22, "zzzz")]
    frame = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, terms string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for count in (5, 50):
        index = lexical_search.build_index(frame)
        found = Counter(tuple(r) for r in lexical_search.search(index, asked, count).collect())
        assert found == Counter((i, *row) for i, text in queries for row in expected(documents, text, count))


def test_queries_in_several_blocks(spark, monkeypatch):
    documents = spark.createDataFrame([(i, prose(30)) for i in range(40)], "doc_id long, text string")
    asked = spark.createDataFrame([(i, prose(6)) for i in range(9)], "item_id long, text string")
    index = lexical_search.build_index(documents)
    whole = sorted(tuple(r) for r in lexical_search.search(index, asked).collect())
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 10)
    assert whole and sorted(tuple(r) for r in lexical_search.search(index, asked).collect()) == whole


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(documents), queries.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.build_index(documents.limit(0)), queries).count() == 0
