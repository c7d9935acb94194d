"""Checks over the shipped tables: laws that hold whatever rows were drawn."""

import os

import pytest
from pyspark.sql import functions as F

from reqsift.operators import evaluation as ev
from reqsift.operators.prepare import prepare_requests
from reqsift.operators.profiling import basic_statistics, method_share
from reqsift.operators.sampling import split_summary, train_test_split
from reqsift.sources.tables import read_requests, read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_prepared_ids_unique_and_statistics_consistent(spark, folder):
    prepared = prepare_requests(read_requests(spark, folder)).cache()
    n = prepared.count()
    assert prepared.select("request_id").distinct().count() == n
    stats = basic_statistics(prepared).first()
    assert stats["total_requests"] == n
    assert sum(stats["method_distribution"].values()) == pytest.approx(1.0)
    shares = method_share(prepared).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    summary = split_summary(train_test_split(prepared)).first()
    assert summary["train_size"] + summary["test_size"] == n


def test_scored_set_metrics_agree_with_confusion_counts(spark, folder):
    scored = ev.scored_set(read_table(spark, folder, "request_scores"), read_requests(spark, folder)).cache()
    counts = {r["model_version"]: r for r in ev.confusion_counts(scored, ["model_version"]).collect()}
    for r in ev.binary_metrics(scored, ["model_version"]).collect():
        c = counts[r["model_version"]]
        assert r["accuracy"] == pytest.approx((c["tp"] + c["tn"]) / c["rows"])
    norm = ev.confusion_normalized(ev.confusion_matrix(scored, ["model_version"]), ["model_version"])
    sums = norm.groupBy("model_version", "y").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)
    curve = ev.roc_curve(scored, ["model_version"]).collect()
    last = {}
    for r in sorted(curve, key=lambda r: r["point"]):
        last[r["model_version"]] = (r["fpr"], r["tpr"])
    assert all(v == (1.0, 1.0) for v in last.values())
