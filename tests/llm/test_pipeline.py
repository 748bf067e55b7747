"""The corpus pipeline, stage by stage and as a whole; all texts are made up."""

from __future__ import annotations

import random
import string

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DRAW = random.Random(21)
WORDS = ["".join(DRAW.choices(string.ascii_lowercase, k=DRAW.randint(2, 8))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the stages' own helper columns might have.
EXTRA = "_removed_lines long, _hash string, _host string, _doc long, _boilerplate string, _text_hash long, _runs long, row long"


def prose(lines):
    return "\n".join(" ".join(DRAW.choices(WORDS, k=12)) for _ in range(lines))


@pytest.fixture(scope="module")
def documents(spark):
    clean = [prose(DRAW.randint(4, 30)) for _ in range(60)]
    clean[0] = " ".join(DRAW.choices(WORDS, k=200))  # one line, so only near dedup sees its copy
    passage = prose(4)
    texts = [*clean, clean[3], clean[0] + " tail", f"{passage}\n{prose(9)}", f"{prose(9)}\n{passage}", "too short", "", None]
    rows = [(i, t, "xx", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], (None, clean[7], None, None, None)]
    extra = (1, "x", "x", 1, "x", 1, 1, 1)
    return spark.createDataFrame([(*r, *extra) for r in rows], f"{SCHEMA}, {EXTRA}")


def test_every_stage_keeps_columns_and_clean_documents(spark, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test-stage")
        assert docs.columns == documents.columns, name
    kept = {r.doc_id: r.text for r in docs.where("doc_id IS NOT NULL").collect()}
    originals = {r.doc_id: r.text for r in documents.collect()}
    assert set(range(60)) <= set(kept) and all(kept[i] == originals[i] for i in range(60))
    assert not {60, 61, 64, 65, 66} & set(kept)
    assert originals[62] == kept[62] and kept[63] == "\n".join(originals[63].split("\n")[:9])


def test_all_stages_on_an_empty_table(spark, documents):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), "").count() == 0, name


def test_run_packs_what_is_left(spark, documents, scratch_dir):
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert pieces and max(ends.values()) <= 1024
