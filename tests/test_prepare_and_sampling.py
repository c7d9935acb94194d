import datetime as dt

import pytest
from pyspark.sql import functions as F

from reqsift.operators.prepare import dedup_requests, label_conflicts, label_spelling_audit, prepare_requests, validate_labels, with_label
from reqsift.operators.sampling import allocate, fold_sizes, stratified_kfold, stratified_subsample, train_test_split
from reqsift.operators.sampling import test_rows as holdout_rows
from reqsift.sources.tables import null_tokens

SCHEMA = "request_id long, method string, url string, content string, classification string, received_at timestamp"
T0 = dt.datetime(2026, 2, 1)


def _requests(spark, rows):
    full = [(i, m, u, c, k, T0 + dt.timedelta(seconds=s)) for i, m, u, c, k, s in rows]
    return null_tokens(spark.createDataFrame(full, SCHEMA))


def test_labels_parse_numbers_words_and_reject_the_rest(spark):
    values = [" 1 ", "0.9", "ATTACK", " Benign ", "2", "1e0", "+1", " anomalous　", "maybe", "1d", None, "nan", "inf"]
    df = spark.createDataFrame([(v,) for v in values], "classification string")
    got = [r["y"] for r in with_label(df).collect()]
    assert got == [1, 0, 1, 0, 2, 1, 1, 1, None, None, None, None, None]


def test_dedup_keeps_first_arrival_on_raw_values(spark):
    rows = [
        (1, "GET", "/a", None, "0", 5),
        (2, "POST", "/a", None, "0", 1),
        (3, "GET", "/a", "", "0", 0),
        (4, "GET", "/a ", None, "0", 9),
        (5, "GET", "/a", None, " 0 ", 9),
        (6, "GET", "/a", None, "0", 1),
    ]
    kept = dedup_requests(_requests(spark, rows))
    ids = sorted(r["request_id"] for r in kept.collect())
    # Null content equals null; '' is a missing-value token, so it is null too
    # and request 3 (earliest) wins its group. Trailing space and padding make new keys.
    assert ids == [3, 4, 5]


def test_prepare_normalises_method_url_and_body(spark):
    rows = [
        (1, None, "/a", "x=1", "1", 0),
        (2, " post ", None, None, "0", 1),
        (3, "\t", "/c", None, "attack", 2),
        (4, "get", " /d ", "NA", "oops", 3),
    ]
    got = {r["request_id"]: r for r in prepare_requests(_requests(spark, rows)).collect()}
    assert got[1]["method"] == "UNKNOWN" and got[1]["raw_request"] == "/a x=1"
    assert got[2]["method"] == "POST" and got[2]["url"] == "" and got[2]["raw_request"] == ""
    assert got[3]["method"] == "" and got[3]["y"] == 1
    assert 4 not in got
    rejected = validate_labels(_requests(spark, rows)).collect()
    assert [(r["request_id"], r["reason"]) for r in rejected] == [(4, "unparsed")]


def test_label_audit_counts_distinct_requests(spark):
    rows = [(1, "GET", "/a", None, "1", 0), (1, "GET", "/a", None, "1", 0), (2, "GET", "/b", None, "NA", 0)]
    got = {r["classification"]: (r["y"], r["requests"]) for r in label_spelling_audit(_requests(spark, rows)).collect()}
    assert got == {"1": (1, 1), None: (None, 1)}


def test_allocation_is_exact_and_proportional():
    assert allocate({0: 3, 1: 1}, 2) == {0: 2, 1: 0} or allocate({0: 3, 1: 1}, 2) == {0: 1, 1: 1}
    sizes = allocate({0: 5919, 1: 3567}, 9486 - holdout_rows(9486, 0.2))
    assert sum(sizes.values()) == 9486 - 1898
    assert holdout_rows(35, 0.2) == 7


def test_fold_sizes_lay_labels_end_to_end():
    sizes = fold_sizes([(0, 4354), (1, 3157)], 5)
    assert sizes[0] == [871, 871, 871, 871, 870]
    assert sizes[1] == [632, 631, 631, 631, 632]


def _labelled(spark, n, positive_every=3):
    return spark.createDataFrame([(i, int(i % positive_every == 0)) for i in range(n)], "request_id long, y int")


def test_split_sizes_exact_and_independent_of_partitioning(spark):
    df = _labelled(spark, 1003)
    a = {r["request_id"]: r["split"] for r in train_test_split(df).collect()}
    b = {r["request_id"]: r["split"] for r in train_test_split(df.repartition(7)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == holdout_rows(1003, 0.2)
    counts = train_test_split(df).groupBy("y", "split").count().collect()
    per = {(r["y"], r["split"]): r["count"] for r in counts}
    quotas = allocate({0: 668, 1: 335}, 1003 - holdout_rows(1003, 0.2))
    assert per[(0, "train")] == quotas[0] and per[(1, "train")] == quotas[1]


def test_single_row_label_is_an_error(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "request_id long, y int")
    with pytest.raises(ValueError):
        train_test_split(df)


def test_kfold_balanced(spark):
    split = train_test_split(_labelled(spark, 2000)).cache()
    folds = stratified_kfold(split).groupBy("fold", "y").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["y"], []).append(r["count"])
    for counts in by_label.values():
        assert max(counts) - min(counts) <= 1
    train = split.filter(F.col("split") == "train").count()
    assert sum(r["count"] for r in folds) == train


def test_subsample_exact(spark):
    df = _labelled(spark, 5000)
    out = stratified_subsample(df, 2000)
    assert out.count() == 2000
    assert out.filter("y = 1").count() == allocate({0: 3333, 1: 1667}, 2000)[1]


def test_unstratified_split_still_gives_the_asked_folds(spark):
    rows = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "request_id long, y int")
    split = train_test_split(rows, stratify=False)
    folds = [r["fold"] for r in stratified_kfold(split).collect()]
    assert len(folds) == 160 and sorted(set(folds)) == [0, 1, 2, 3, 4]


def test_columns_are_found_whatever_their_case(spark):
    # Made-up requests that differ in their URL alone.
    rows = [(i, "GET", f"http://shop/{i}", None, "normal") for i in range(3)]
    raw = spark.createDataFrame(rows, "request_id long, Method string, URL string, content string, classification string")
    got = {(r["url"], r["method"]) for r in prepare_requests(raw, order=("request_id",)).collect()}
    assert got == {(f"http://shop/{i}", "GET") for i in range(3)}


def test_label_conflicts_count_every_request_of_a_text(spark):
    rows = [
        (1, "get", "/a", None, "0", 1), (1, "get", "/a", None, "0", 1), (2, "GET ", " /a", "", "attack", 2), (3, "GET", "/a", None, "normal", 3),
        (4, "GET", "/b", None, "1", 4), (5, "GET", "/b", None, "attack", 5), (6, "GET", "/b", None, "maybe", 6), (7, "POST", "/a", None, "1", 7),
    ]
    assert [tuple(r) for r in label_conflicts(_requests(spark, rows)).collect()] == [("GET", "/a", 2, 1)]
