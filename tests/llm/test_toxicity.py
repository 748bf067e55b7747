"""Toxicity learned from document labels; texts and insults are made up for the test."""

from __future__ import annotations

import random

from paylake.llm import toxicity

DRAW = random.Random(12)
WORDS = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 6))) for _ in range(500)]
INSULTS = ["zorkhead", "Quibblé", "muxxer"]
SCHEMA = "doc_id long, text string, offending string"


def sentence(insult=None):
    words = DRAW.choices(WORDS, k=9)
    if insult:
        words[4] = insult
    return " ".join(words)


def corpus(first, size):
    """Documents of 1 to 12 sentences, every fourth with one or two insulting ones."""
    rows, toxic = [], {}
    for i in range(first, first + size):
        sentences = [sentence() for _ in range(DRAW.randint(1, 12))]
        if i % 4 == 0:
            toxic[i] = set(DRAW.sample(range(len(sentences)), min(len(sentences), DRAW.randint(1, 2))))
            for place in toxic[i]:
                sentences[place] = sentence(DRAW.choice(INSULTS))
        rows.append((i, DRAW.choice([". ", "!\n"]).join(sentences), "x"))
    return rows, toxic


def test_finds_toxic_documents_and_their_sentences(spark):
    learned, toxic = corpus(0, 400)
    labels = [(i, int(i in toxic), "x") for i, _, _ in learned] + [(None, 1, "x"), (3, None, "x"), (999, 1, "x")]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    model = toxicity.learn(spark.createDataFrame(learned, SCHEMA), labels)
    fresh, toxic = corpus(1000, 300)
    fresh += [(1, None, None), (2, "", None), (3, "?!. \n", None), (None, "Zorkhead", None)]
    fresh += [(4, " ".join(sentence() + "." for _ in range(4000)), None)]
    rows = toxicity.judge(spark.createDataFrame(fresh, SCHEMA), model).collect()
    assert len(rows) == len(fresh)
    found = {r.doc_id: r for r in rows}
    for i, text, _ in fresh:
        assert (found[i].score >= toxicity.TOXIC) == (i in toxic or i is None), text
        places = {s.sentence for s in found[i].offending}
        assert places == (toxic.get(i, set()) if i is not None else {0})
    assert found[None].offending[0].text == "Zorkhead"


def test_sample_of_labels_keeps_the_balance(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 60)
    learned, toxic = corpus(0, 600)
    labels = spark.createDataFrame([(i, int(i in toxic)) for i, _, _ in learned], "doc_id long, toxic int")
    model = toxicity.learn(spark.createDataFrame(learned, SCHEMA), labels)
    fresh, toxic = corpus(1000, 200)
    rows = toxicity.judge(spark.createDataFrame(fresh, SCHEMA), model).collect()
    assert sum((r.score >= toxicity.TOXIC) == (r.doc_id in toxic) for r in rows) >= 195


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b. c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.learn(documents, known)
        assert [r.score for r in toxicity.judge(documents, model).collect()] == [0, 0]
    assert toxicity.judge(documents.limit(0), model).count() == 0
