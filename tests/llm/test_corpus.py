"""Corpus operators against brute force on small rows; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from paylake.llm import (
    embedding_duplicates,
    language,
    line_duplicates,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_strings,
    suffix_tree,
    token_counts,
)
from paylake.llm.storage import SMALL_BATCH, stored
from paylake.llm.tokens import encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string"
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 6))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=words))


BASE = prose(120)
PASSAGE = "\n".join(prose(12) for _ in range(4))
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    BASE,
    BASE,
    BASE.upper(),
    BASE + " tail",
    BASE.replace(" ", "  ", 5),
    prose(60) + "\n" + PASSAGE + "\n" + prose(60),
    PASSAGE + "\n" + prose(40),
    "a" * 700,
    "la la la " * 40,
    prose(4000),
    "ñandú 中文 \U0001f600 " * 9,
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls in every column, repeated rows and ids, names that operators use too."""
    rows = [(i, t, "xx", f"s{i % 3}", len(t or ""), 1, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[4], (4, "another text under the same id", None, None, None, None, None), (None, BASE, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return (text or "").encode().lower().split()


def all_texts(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


def test_near_duplicates_match_brute_force(documents):
    rows = [(d, t) for d, t in all_texts(documents) if d is not None and t != "another text under the same id"]
    sets = {d: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for d, t in rows}
    part = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    found = near_duplicates.near_duplicates(documents).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is not None and row.doc_id != 4:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), part[row.doc_id])
            assert row.kept == (row.component_id == row.doc_id)


def test_near_duplicates_take_long_texts_a_few_at_a_time(spark, monkeypatch, scratch_dir):
    sketch, sizes = near_duplicates._sketch, os.path.join(scratch_dir, "sizes")

    def watched(batches):
        def noted():
            for batch in batches:
                with open(sizes, "a") as file:
                    file.write(f"{batch.nbytes}\n")
                yield batch

        return sketch(noted())

    monkeypatch.setattr(near_duplicates, "_sketch", watched)
    length = 1 << 20
    texts = spark.range(12, numPartitions=1).selectExpr("id AS doc_id", f"repeat(concat('word', id, ' '), {length // 6}) AS text")
    assert near_duplicates.near_duplicates(texts).where("kept").count() == 12
    with open(sizes) as file:
        found = [int(size) for size in file]
    assert sum(found) > 10 * length and max(found) < SMALL_BATCH + 2 * length


def test_keys_of_many_sets_come_in_small_batches():
    shared = [[{"n": 2, "shingle": 100 * i + k} for k in range(40)] for i in range(1000)]
    columns = {"row": range(1000), "n_shingles": [40] * 1000, "shared": shared}
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    found = [keys.column(1).to_pylist() for keys in near_duplicates._rare_keys(75)([batch])]
    assert {row for rows in found for row in rows} == set(range(1000))
    assert all(len(set(rows)) <= 256 for rows in found)


@pytest.mark.parametrize("crowd", [repeated_strings.CROWD, 3, 1])
def test_repeated_strings_match_brute_force(documents, crowd):
    texts = [(t or "").encode() for _, t in all_texts(documents)]
    counts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for text in texts:
        gone = set()
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        want[hashlib.sha256(bytes(b for i, b in enumerate(text) if i not in gone)).hexdigest(), len(gone)] += 1
    found = repeated_strings.remove_repeats(documents, crowd).collect()
    assert Counter((hashlib.sha256(r.kept).hexdigest(), r.n_removed) for r in found) == want


def test_suffix_tree_counts_and_base_score(documents):
    counts = Counter(w for _, t in all_texts(documents) for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    model = suffix_tree.train(documents)
    for row, (_, text) in zip(suffix_tree.score(documents, model).orderBy("n_tokens", "base_score").collect(), sorted(
        all_texts(documents), key=lambda x: (len(words_of(x[1])), sum(math.log(counts[w] + 1) for w in words_of(x[1])))
    )):
        tokens = [*words_of(text), None]
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), len(tokens), total)
        assert math.isclose(row.base_score, want, rel_tol=1e-9) and row.score <= 0


def tree_by_brute_force(texts):
    """Log-probability of a word after those before it, by plain counting."""
    sequences = [["<", *words_of(t), None] for t in texts]
    counts = Counter(w for s in sequences for w in s[1:])
    total, once, twice = sum(counts.values()), *(sum(n == i for n in counts.values()) for i in (1, 2))
    discount = min(once / (once + 2 * twice), 0.9)
    after = [{}, {}, {}]
    for s in sequences:
        for i in range(1, len(s)):
            for depth in range(1, min(i, 2) + 1):
                after[depth].setdefault(tuple(s[i - depth : i]), Counter())[s[i]] += 1

    def probability(word, context):
        if not context:
            return (counts[word] - discount if word in counts else discount * len(counts) + 1) / (total + 1)
        parent = context[1:]
        seen = after[len(context)].get(context, Counter())
        n, listed = sum(seen.values()), {w: c for w, c in seen.items() if c > 1}
        if not listed:
            return probability(word, parent)
        expected = {w: probability(w, parent) for w in listed}
        rest = max(1 - sum(listed.values()) / n, 1e-12)
        gain = sum(c * math.log(c / n / expected[w]) for w, c in listed.items())
        gain += n * rest * math.log(rest / max(1 - sum(expected.values()), 1e-9))
        if 2 * gain <= len(listed) * math.log(n + 1):
            return probability(word, parent)
        left = 1 - sum(c - 0.75 for c in listed.values()) / n
        return max(listed.get(word, 0.75) - 0.75, 0) / n + left * probability(word, parent)

    return probability, counts


@pytest.mark.parametrize("share", [suffix_tree.HELD_SHARE, 0.01, 1])
def test_suffix_tree_matches_brute_force(spark, monkeypatch, share):
    """All contexts count, however rare, and wherever their entries are held."""
    monkeypatch.setattr(suffix_tree, "HELD_SHARE", share)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS[:40], k=30)) + " so it goes " + draw.choice(WORDS) for _ in range(30)]
    texts += ["", "a rare pair", "a rare pair", "never seen a rare pair"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    probability, counts = tree_by_brute_force(texts[:-1])
    for context in [(), ("<",), (b"so", b"it"), (b"rare",), (b"a", b"rare")]:
        assert math.isclose(sum(probability(w, context) for w in [*counts, "unseen"]), 1)
    scores = suffix_tree.score(rows, suffix_tree.train(rows.where(F.col("doc_id") < len(texts) - 1))).collect()
    for row in scores:
        s = ["<", *words_of(texts[row.doc_id]), None]
        want = sum(math.log10(probability(s[i], tuple(s[max(0, i - 2) : i]))) for i in range(1, len(s)))
        assert math.isclose(row.score, want, rel_tol=1e-9)


def test_suffix_tree_of_one_text_without_repeats(spark):
    texts = spark.createDataFrame([(1, "one two three"), (2, "two four")], "doc_id long, text string")
    scores = suffix_tree.score(texts, suffix_tree.train(texts.where("doc_id = 1"))).collect()
    assert all(math.isfinite(r.score) and r.score < 0 for r in scores)


def test_token_ids_equal_those_of_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    odd = [end, f"a {end} b", f"x \n{end}{end}  y", f"word{end}word", " \n ", "it's  1234 \u00a0 \u3000 x", *map(str, TEXTS[1:])]
    for text in odd:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder().packed_ids(text) == np.array(ids, "<u4").tobytes(), text[:80]


def test_texts_are_encoded_in_one_call(monkeypatch):
    """Encoding new words one by one takes several times as long."""
    calls = []
    for name in ("encode", "encode_to_numpy"):
        real = getattr(tiktoken.Encoding, name)
        monkeypatch.setattr(tiktoken.Encoding, name, lambda *a, real=real, **k: calls.append(a) or real(*a, **k))
    encoder().packed_ids(" ".join(f"new{i}word" for i in range(100)))
    assert len(calls) == 1


def test_packing_round_trip(documents):
    pieces = packing.pack_documents(documents).collect()
    lengths = sorted(len(encoder().packed_ids(t or "")) // 4 + 1 for _, t in all_texts(documents))
    assert sum(p.length for p in pieces) == sum(lengths)
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 1024
    capacity = packing.Capacity(tokens=10, documents=2, attention=60)
    sequence, _ = packing.best_fit(packing.np.array([5, 5, 3, 3, 1, 1, 1]), capacity)
    assert max(Counter(sequence.tolist()).values()) <= 2


def test_token_histogram(documents):
    lengths = [len(encoder().packed_ids(t or "")) // 4 for _, t in all_texts(documents)]
    histogram = token_counts.length_histogram(documents)
    for row in histogram.collect():
        assert row.documents_from == sum(x >= row.length for x in lengths)
        assert row.truncated_tokens == sum(min(x, row.length) for x in lengths)
    assert token_counts.truncated_total(histogram, 50) == sum(min(x, 50) for x in lengths)
    assert token_counts.length_quantile(histogram, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_lines_keep_first_occurrence(documents):
    found = {r.doc_id: r for r in line_duplicates.remove_repeated_lines(documents).collect()}
    assert found[9].n_removed_lines == 0 and PASSAGE in found[9].text
    assert found[10].n_removed_lines == 4 and PASSAGE.split("\n")[0] not in found[10].text
    assert found[0].text is None


def test_quality_measures_and_boilerplate(spark, documents):
    rows = {r.doc_id: r for r in quality.judge(documents).collect()}
    assert (rows[0].n_words, rows[0].kept) == (0, False)
    assert rows[12].n_repeat_words == 120 and rows[12].base_failed
    assert rows[13].kept and rows[13].n_words == 4000
    footer = " ".join(["all rights reserved"] * 12)
    texts = [(i, f"{prose(40)}\n{footer}") for i in range(40)] + [(99, f"{prose(15)}\n{footer}")]
    shared = spark.createDataFrame([(i, t, "h") for i, t in texts], "doc_id long, text string, source string")
    limits = quality.Limits(most_repeated_percent=100)
    kept = {r.doc_id: r.text for r in quality.apply_rules(shared, limits).collect()}
    assert set(kept) == set(range(40)) and not any(footer in t for t in kept.values())


def test_boilerplate_longer_than_the_text_and_among_copies(spark):
    notices = [" ".join(["we use cookies"] * 12), " ".join(["all rights reserved"] * 14)]
    texts = ["\n".join([*(prose(9) for _ in range(12)), *notices]) for _ in range(30)]
    copied = prose(40) + "\n" + prose(30)
    rows = [(i, t, "h") for i, t in enumerate(texts + [copied] * 4000)]
    shared = spark.createDataFrame(rows, "doc_id long, text string, source string")
    limits = quality.Limits(most_repeated_percent=100)
    kept = {r.doc_id: r.text for r in quality.apply_rules(shared, limits).collect()}
    assert len(kept) == len(rows) and kept[30] == copied
    assert all(kept[i] == "\n".join(texts[i].split("\n")[:-2]) for i in range(30))


def test_mix_meets_targets(documents):
    rows = mixing.plan_mix(documents).collect()
    assert len(rows) == documents.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        sizes = {r.source_size for r in rows if r.target == target}
        assert len(sizes) > 1 or abs(sum(r.taken for r in rows if r.target == target) - target) < 1
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_mix_is_the_same_however_the_table_is_split(spark):
    texts = [(i, prose(DRAW.randint(0, 700)), f"s{i % 3}") for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    one, many = (sorted(tuple(r) for r in mixing.plan_mix(documents.repartition(n)).collect()) for n in (1, 7))
    assert one == many
    one, many = (sorted(tuple(r) for r in mixing.mixed_documents(documents.repartition(n)).collect()) for n in (1, 7))
    assert one == many


def test_mixed_texts_span_no_gap(spark):
    texts = [(i, " ".join(f"{i}:{k}" for k in range(5000)), "s") for i in range(2)]
    mixed = mixing.mixed_documents(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    assert sum(len(r.text.split()) for r in mixed) == 15000
    assert all(r.text.strip() in texts[r.doc_id][1] for r in mixed)


def test_embeddings_match_brute_force(spark):
    base = [[DRAW.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    near = [[x + DRAW.gauss(0, 0.05) for x in v] for v in base[:10]]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] * 16, [1.0, 2.0]]
    vectors = list(enumerate(base + near + base[:2] + odd))
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))

    found = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(frame).collect()}
    for i, v in vectors:
        linked = [j for j, w in vectors[:42] if j != i and i < 42 and cosine(v, w) >= 0.95]
        assert found[i].n_links == len(linked) and found[i].component_id == min([i, *linked])


def test_only_linked_vectors_of_a_window_are_looked_at_further(monkeypatch):
    units = np.eye(20)
    units[7] = units[3]
    rows = {"node": range(20), "unit": [u.tobytes() for u in units], "copies": [1] * 19 + [5], "blocks": [np.array([0, 4])] * 20}
    rows = pd.DataFrame(rows).assign(**{"pass": 0, "group": 0})
    sizes, spanning = [], embedding_duplicates._spanning
    monkeypatch.setattr(embedding_duplicates, "_spanning", lambda links, nodes: sizes.append(len(nodes)) or spanning(links, nodes))
    compare = embedding_duplicates._compare_windows(0.95)
    assert compare(rows).values.tolist() == [[3, 3, 1], [7, 7, 1], [3, 7, 0]] and sizes == [2]
    # A later pass whose window holds them again joins them but doesn't count the link twice.
    assert compare(rows.assign(**{"pass": 1, "group": 4})).values.tolist() == [[3, 7, 0]]
    assert compare(rows.drop(index=7)).empty


def test_links_inside_a_dense_cluster_are_all_found(spark):
    """Half the vectors lie around one centre, most of them just too far apart to link."""
    draw = np.random.default_rng(3)
    centre = draw.standard_normal(32)
    vectors = np.concatenate([centre + 0.42 * draw.standard_normal((4000, 32)), draw.standard_normal((4000, 32))])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    assert 500 < linked.sum() < 100_000
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(frame).collect()}
    assert [found[i].n_links for i in range(8000)] == linked.sum(1).tolist()
    least = np.arange(8000)
    while (lower := np.minimum(least, np.where(linked, least, 8000).min(1))).tolist() != least.tolist():
        least = lower
    assert [found[i].component_id for i in range(8000)] == least.tolist()


def test_language_on_held_out_texts(spark, documents):
    letters = {"aa": "abcdefg", "bb": "defghij"}
    texts = [
        (i, " ".join("".join(DRAW.choices(letters[k], k=4)) for _ in range(60)), k) for i, k in enumerate(["aa", "bb"] * 60)
    ]
    learned = language.learn(spark.createDataFrame(texts[:90], "doc_id long, text string, lang string"))
    rows = language.identify(spark.createDataFrame(texts[90:], "doc_id long, text string, lang string"), learned).collect()
    assert all(r.lang_pred == texts[r.doc_id][2] and 0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r.lang_pred for r in language.identify(documents, learned).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" != odd[3]


def test_more_languages_than_bits_in_a_word(spark):
    schema = "doc_id long, text string, lang string"
    words = ["".join(DRAW.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(1300)]
    texts = [(i, " ".join(DRAW.choices(words[i % 130 :: 130], k=60)), f"l{i % 130}") for i in range(520)]
    learned = language.learn(spark.createDataFrame(texts[:390], schema))
    rows = language.identify(spark.createDataFrame(texts[390:], schema), learned).collect()
    assert len(rows) == 130 and all(r.lang_pred == texts[r.doc_id][2] for r in rows)


@pytest.mark.parametrize(
    "job",
    [
        near_duplicates.near_duplicates,
        repeated_strings.remove_repeats,
        line_duplicates.remove_repeated_lines,
        quality.judge,
        mixing.plan_mix,
        packing.pack_documents,
        token_counts.length_histogram,
        lambda d: suffix_tree.score(d, suffix_tree.train(d)),
        lambda d: language.identify(d, language.learn(d)),
    ],
)
def test_empty_table(documents, job):
    assert job(documents.limit(0)).count() == 0


def test_cutting_repeats_broadcasts_no_table(spark):
    texts = spark.createDataFrame([(i, f"{i} " + "one long passage " * 20) for i in range(3)], "doc_id long, text string")
    found = repeated_strings.remove_repeats(texts)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert all(row.n_removed > 200 for row in found.collect())


def test_storing_a_table_frees_what_it_shuffled(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 100


def test_repeats_beyond_a_crowd_match_shared_sides_once(spark, monkeypatch):
    made = []
    monkeypatch.setattr(repeated_strings, "stored", lambda df, name: made.append(name) or stored(df, name))
    texts = spark.createDataFrame([(i, f"{i} " + PASSAGE[:230] + f" {i}") for i in range(6)], "doc_id long, text string")
    found = repeated_strings.remove_repeats(texts, crowd=3).collect()
    assert all(row.n_removed >= 230 for row in found)
    assert made.count("matched-sides") == 1 and "crowded-surroundings" in made
