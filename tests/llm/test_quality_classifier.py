import os

import numpy as np
from pyspark.sql import functions as F

from spendlake.llm.common import read_documents, read_labels
from spendlake.llm.quality_classifier import drop_rejected, estimate, judged, posterior, train, train_judge


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(5)
    truth, accuracy = rng.random(40_000) < 0.2, np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(rng.random((len(truth), 4)) < accuracy, truth[:, None], ~truth[:, None]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = estimate([(tuple(p.tolist()), int(n)) for p, n in zip(patterns, counts)])
    assert np.abs(found - accuracy).max() < 0.05
    assert ((posterior(votes, found) > 0.5) == truth).mean() > 0.95


def test_scorer_finds_the_telling_features():
    rng = np.random.default_rng(6)
    features = [np.unique(rng.integers(0, 5000, 40)).astype(np.uint32) for _ in range(3000)]
    bad = np.array([bool(np.isin(f, range(25)).any()) for f in features])
    scorer = train(features, bad.astype(float))
    assert np.mean([(scorer.probability(f) > 0.5) == b for f, b in zip(features, bad)]) > 0.97


def test_held_out_accuracy(spark, data_root):
    """Trained on four fifths of the labels and held against the rest."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_documents(spark, folder), read_labels(spark, folder)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)) == 0
    judge = train_judge(docs, labels.where(~held_out))
    scores = judged(docs.join(labels.where(held_out), "doc_id"), judge).select("row.quality", "row.toxic", "low_quality", F.col("toxic").alias("p")).collect()
    assert len(scores) > 500
    assert np.mean([(r.low_quality >= 0.5) == (r.quality == 0) for r in scores]) > 0.97
    assert np.mean([r.p >= 0.5 for r in scores if r.toxic]) > 0.85
    assert np.mean([r.p < 0.5 for r in scores if not r.toxic]) > 0.98


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (5, None, 0), (None, 0, 1), (6, 1, None)], "doc_id long, quality int, toxic int")
    kept = drop_rejected(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert kept.where("doc_id IN (1, 2, 3)").count() == 4
    assert drop_rejected(no_documents, labels.limit(0)).count() == 0
    assert drop_rejected(odd_documents, labels.limit(0)).count() > 0


def test_junk_and_abuse_go_without_labels(spark):
    """Made-up texts: plain ones, rows of symbols, and insults."""
    rng = np.random.default_rng(7)
    words = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(30))
    texts = {"plain": words, "junk": lambda: words().replace(" ", " ### | "), "abuse": lambda: f"{words()} you stupid idiot"}
    kinds = ["plain"] * 8 + ["junk", "abuse"]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for n in (10, 600):
        docs = spark.createDataFrame([(i, texts[kinds[i % 10]](), kinds[i % 10]) for i in range(n)], "doc_id long, text string, kind string")
        assert {r.kind: r["count"] for r in drop_rejected(docs, labels).groupBy("kind").count().collect()} == {"plain": 0.8 * n}


def test_texts_without_letters_are_scored(spark):
    """Made-up rows of symbols and digits."""
    docs = spark.createDataFrame([(1, "### $$$ | 123 " * 9), (2, " \n"), (3, None), (4, "plain words of a text")], "doc_id long, text string")
    kept = drop_rejected(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4}


def test_labels_teach_insults_that_no_list_holds(spark):
    """Made-up texts in which made-up words are the insults; only the first half has labels."""
    rng = np.random.default_rng(8)
    insults = ["flurbik", "grondak", "snivvel", "plortzen"]
    words = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 3)) for _ in range(60))
    rows = [(i, f"{words()} {rng.choice(insults)} {words()}" if i % 5 == 0 else words(), int(i % 5 == 0)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 1000").select("doc_id", F.lit(1).alias("quality"), "toxic")
    kept = drop_rejected(docs.drop("toxic"), labels).where("doc_id >= 1000")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(1000, 2000) if i % 5]
