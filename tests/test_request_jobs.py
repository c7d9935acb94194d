"""The named jobs on the smallest tables, against plain-Python recounts and against each other."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from reqsift.plans import queries as q
from reqsift.sources.tables import read_requests


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def prepared(spark, folder):
    return {r["request_id"]: r for r in q.prepare_requests(spark, folder).collect()}


def _vocabulary(grams, most=300):
    """{gram: requests with it} of the ``most`` frequent grams that ten or more requests hold, by gram."""
    tf, df = Counter(), Counter()
    for g in grams:
        tf.update(g)
        df.update(set(g))
    return {g: df[g] for g in sorted(sorted((g for g in tf if df[g] >= 10), key=lambda g: (-tf[g], g))[:most])}


def _tfidf(grams, vocabulary, n):
    """{gram: value} of one request, of length 1."""
    raw = {g: k * (math.log((1 + n) / (1 + vocabulary[g])) + 1) for g, k in Counter(grams).items() if g in vocabulary}
    norm = math.sqrt(sum(v * v for v in raw.values()))
    return {g: v / norm for g, v in raw.items()}


def test_sample_takes_no_row_twice(spark, folder):
    raw = read_requests(spark, folder)
    everything = Counter(tuple(r) for r in raw.collect())
    assert Counter(tuple(r) for r in q.sample_rows(spark, folder).collect()) == everything
    some = Counter(tuple(r) for r in q.sample_rows(spark, folder, 50).collect())
    assert sum(some.values()) == 50 and some <= everything


def test_detector_jobs_agree_with_each_other(spark, folder, prepared):
    split = {r["request_id"]: r["split"] for r in q.train_test_split(spark, folder).collect()}
    scores = {r["request_id"]: r for r in q.score_requests(spark, folder).collect()}
    assert set(scores) == {i for i, s in split.items() if s == "test" and prepared[i]["y"] in (0, 1)}
    reloaded = q.model_persist(spark, folder).collect()
    assert len(reloaded) == len(scores)
    assert all(r["score_before"] == r["score_after"] == scores[r["request_id"]]["score"] for r in reloaded)

    results = q.cv_results(spark, folder).collect()
    best = q.best_model(spark, folder).first()
    assert [r["param_classifier__C"] for r in results] == [0.1, 1.0, 10.0]
    assert best["best_score"] == pytest.approx(max(r["mean_test_roc_auc"] for r in results))
    assert all(r["mean_test_f1"] == pytest.approx(np.mean([r[f"split{i}_test_f1"] for i in range(5)])) for r in results)

    right = sum(r["pred"] == r["y"] for r in scores.values()) / len(scores)
    summary = q.evaluate_detector(spark, folder).first()
    assert summary["accuracy"] == pytest.approx(right) and 0.5 < summary["roc_auc"] <= 1

    live = q.score_live_requests(spark, folder)
    sessions = q.live_attack_sessions(spark, folder)
    assert sessions.agg(F.sum("flagged")).first()[0] == live.filter("pred = 1").count() > 0
    assert sessions.filter("flagged > requests or max_score <= 0.5 or first_flagged_at > last_flagged_at").count() == 0
