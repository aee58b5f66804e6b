"""Classifiers by their accuracy on held-out labels, segments and likelihoods by brute force, and the whole pipeline."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sellerscope.llm import compression_quality, labelled, queries, toxic_passages, word_prediction
from tests.llm.test_tokens import assert_gapless


@pytest.fixture(scope="module")
def data_dir(root) -> str:
    return os.path.join(root, "sf0.1")


@pytest.mark.parametrize("query,label", [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")])
def test_scores_agree_with_held_out_labels(spark, data_dir, query, label):
    scores = query(spark, data_dir)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert scores.count() == documents.count()
    assert scores.filter("score is null or score < 0 or score > 1 or predicted != int(score >= 0.5)").isEmpty()
    marks = spark.read.parquet(f"{data_dir}/labels.parquet").filter(F.col(label).isNotNull())
    rows = scores.filter("held_out").join(marks, "doc_id").select("predicted", label).toPandas()
    right = rows["predicted"] == rows[label]
    assert len(rows) > 50 and min(right[rows[label] == v].mean() for v in (0, 1)) >= 0.85


@pytest.mark.parametrize("module,fit,score,label", [
    (compression_quality, "fit_quality", "quality_scores", "quality"),
    (toxic_passages, "fit_toxicity", "toxicity_scores", "toxic"),
])
def test_scores_without_labels_or_with_one_kind_only(spark, odd_documents, no_documents, module, fit, score, label):
    fit, score = getattr(module, fit), getattr(module, score)
    for rows in ([], [(20, 1), (21, 1), (None, 1), (22, None)]):
        scorer = fit(odd_documents, spark.createDataFrame(rows, f"doc_id long, {label} int"))
        found = score(odd_documents, scorer).collect()
        assert len(found) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in found)
        assert score(no_documents, scorer).count() == 0


def test_a_few_wrong_labels_do_not_move_the_boundary():
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(0, 1, 900), rng.normal(12, 1, 100)])
    y = np.repeat([0.0, 1.0], [900, 100])
    y[:8] = 1  # wrong labels, made up for the test
    weights = labelled.robust_fit(x[:, None], y, ridge=0.01)
    assert 4 < -weights[1] / weights[0] < 9


def segments_by_definition(values: list[float], start: int = 0) -> set[tuple[int, int]]:
    """The run with the highest sum, then the same for what lies left and right of it."""
    best = max(((sum(values[i : j + 1]), -(j - i), i, j) for i in range(len(values)) for j in range(i, len(values))), default=(0,))
    if best[0] <= 0:
        return set()
    _, _, i, j = best
    return {(start + i, start + j)} | segments_by_definition(values[:i], start) | segments_by_definition(values[j + 1 :], start + j + 1)


@pytest.mark.parametrize("seed", range(30))
def test_segments_match_their_definition(seed):
    rng = random.Random(seed)
    scores = [rng.random() * 3 for _ in range(12)]
    gaps = [rng.random() * 3 for _ in scores]
    values, at = [], []
    for score, gap in zip(scores, gaps, strict=True):
        values += [-gap, score]
        at.append(len(values) - 1)
    found = {(at[i], at[j]) for _, i, j in toxic_passages.best_segments(scores, gaps)}
    assert found == segments_by_definition(values)


def test_toxic_passages_lie_where_the_toxic_words_are(spark):
    rng = random.Random(4)
    plain, bad = [f"p{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], ["vex", "grob", "snarl", "mok"]

    def text(n: int) -> str:  # invented words stand for toxic ones
        words = [rng.choice(plain) for _ in range(200)]
        words[50 : 50 + n] = [rng.choice(bad) for _ in range(n)]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(8 * (i % 2))) for i in range(300)], "doc_id long, text string")
    scorer = toxic_passages.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    for r in toxic_passages.toxicity_scores(docs, scorer).collect():
        assert (r["score"] >= 0.5) == (r["doc_id"] % 2 == 1)
        assert [(p["first_word"], p["last_word"]) for p in r["passages"]] == [(50, 57)] * (r["doc_id"] % 2)


def test_training_follows_the_slope_of_the_loss():
    rng = np.random.default_rng(0)
    own = rng.integers(0, word_prediction.CLASSES, 500)
    around = rng.integers(0, word_prediction.CLASSES, (4, 500)) + np.arange(4)[:, None] * word_prediction.CLASSES
    trainer = word_prediction.Trainer(word_prediction.first_weights())
    before = word_prediction.log_probabilities(trainer.parts, own, around).mean()
    for _ in range(200):
        trainer.step(own, around)
    assert word_prediction.log_probabilities(trainer.parts, own, around).mean() > before + 0.3


def test_class_probabilities_sum_to_one():
    parts = word_prediction._parts(word_prediction.first_weights())
    around = np.arange(4)[:, None] * word_prediction.CLASSES + np.zeros((1, word_prediction.CLASSES), int)
    logs = word_prediction.log_probabilities(parts, np.arange(word_prediction.CLASSES), around)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_likelihoods_prefer_word_order(spark):
    """Half of the texts repeat a fixed order of words, the others have the same words in any order."""
    rng = random.Random(6)
    order = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(order * 40 if i % 2 else rng.choices(order, k=480))) for i in range(200)] + [(None, None), (500, "")]
    found = word_prediction.likelihoods(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    empty = [r for r in found if r["n_words"] == 0]
    assert len(empty) == 2 and all(r["log_likelihood"] == 0 and r["per_word"] is None for r in empty)
    ordered, mixed = ([r["per_word"] for r in found if r["n_words"] and r["doc_id"] % 2 == odd] for odd in (1, 0))
    assert min(ordered) > max(mixed)


def test_likelihoods_know_where_rare_words_stand(spark):
    """Each rare word follows either of two common words; in a few texts they have changed places."""
    rng = random.Random(8)
    rare = {side: [f"{side}{i}" for i in range(1500)] for side in ("red", "blue")}
    common = [f"c{i}" for i in range(60)]

    def text(swapped: bool) -> str:
        found = []
        for _ in range(150):
            side = rng.choice(["red", "blue"])
            found += [side, rng.choice(rare[{"red": "blue", "blue": "red"}[side] if swapped else side]), rng.choice(common)]
        return " ".join(found)

    rows = [(i, text(i % 40 == 0)) for i in range(1200)]
    found = word_prediction.likelihoods(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    right, swapped = ([r["per_word"] for r in found if (r["doc_id"] % 40 == 0) == odd] for odd in (False, True))
    assert min(right) > max(swapped)


def test_every_distinct_word_has_its_own_count(spark, monkeypatch):
    monkeypatch.setattr(word_prediction, "CHUNK_WORDS", 20_000)
    texts = [" ".join(f"w{i * 500 + k} the" for k in range(500)) for i in range(200)] + ["w7 w7", None, ""]
    chunks = word_prediction.numbered(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = word_prediction.word_table(chunks).groupBy("n").count().collect()
    assert {r["n"]: r["count"] for r in found} == {1: 99_999, 3: 1, 100_000: 1}


def test_likelihoods_of_no_documents(no_documents):
    assert word_prediction.likelihoods(no_documents).count() == 0


def test_pipeline_packs_different_clean_documents(spark, data_dir, tokenizer_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert_gapless(rows, 2048)
    packed = spark.createDataFrame([(i,) for i in {r["doc_id"] for r in rows}], "doc_id long")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = documents.join(packed, "doc_id")
    assert kept.count() == packed.count() and kept.select("text").distinct().count() == kept.count()
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").join(packed.withColumn("in", F.lit(1)), "doc_id", "left")
    assert labels.filter("toxic = 1").selectExpr("avg(coalesce(in, 0))").first()[0] < 0.15


def test_pipeline_stages_keep_columns_and_accept_empty_tables(spark, odd_documents, no_documents, data_dir, tokenizer_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd_documents, no_documents):
            found = stage(spark, docs, data_dir)
            assert found.columns == docs.columns and found.count() <= docs.count()


def test_dictionaries_hold_pieces_of_whole_texts():
    texts = [letter * 5000 for letter in "abcdefgh"]
    found = compression_quality._dictionary(texts, 8192)
    assert len(found) == 8192 and set(found) - {10} == set(b"abcdefgh")
    assert compression_quality._dictionary(["ab", "c"], 8192) == b"ab\nc"
    ends = compression_quality._dictionary(["x" * 9000 + "y" * 512], 1024)
    assert ends == b"x" * 512 + b"y" * 512


def test_neighbours_of_a_large_chunk_take_little_memory(monkeypatch):
    rng = np.random.default_rng(4)
    ranks = rng.permutation(np.minimum(np.arange(5000), word_prediction.COMMON))
    codes = np.concatenate([[0], rng.integers(0, 5001, 1 << 20), [0]]).astype(np.uint16)
    tracemalloc.start()
    total = sum(len(own) for own, _, _ in word_prediction._neighbours(ranks, codes))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == np.count_nonzero(codes) and peak < 16e6
    whole = [np.concatenate(x) for x in zip(*word_prediction._neighbours(ranks, codes[:5000]), strict=True)]
    monkeypatch.setattr(word_prediction, "PART_WORDS", 7)
    parts = [np.concatenate(x) for x in zip(*word_prediction._neighbours(ranks, codes[:5000]), strict=True)]
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts, strict=True))
