import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from reqsift.operators import gram_counts, joint_newton, training
from reqsift.operators.evaluation import binary_metrics, roc_auc
from reqsift.operators.explain import explain_alerts
from reqsift.operators.newton import as_mllib_model, design_arrays, newton_logistic
from reqsift.operators.training import (
    ALL_TRAIN,
    SharedRows,
    best_c,
    count_grams,
    detector_model,
    fit_logistic,
    fold_fits,
    grid_search,
    out_of_fold_scores,
    score_with,
    weights_for,
)
from reqsift.operators.vectorize import feature_pipeline
from reqsift.plans import detector
from reqsift.session import cut_lineage
from pyspark.sql import functions as F


def _data(rng, n=400, d=6):
    x = rng.normal(size=(n, d))
    x[:, -1] = 1.0
    w = rng.normal(size=d)
    y = (rng.random(n) < 1 / (1 + np.exp(-x @ w))).astype(float)
    return x, y


def _numpy_optimum(x, y, s, c):
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        g = b + c * x.T @ (s * (p - y))
        h = np.eye(len(b)) + c * (x.T * (s * p * (1 - p))) @ x
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-14:
            break
    return b


def test_class_weights_example():
    w = weights_for({0: 3, 1: 1}, True)
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)
    assert weights_for({0: 3, 1: 1}, False) == {0: 1.0, 1: 1.0}


@pytest.mark.parametrize("c", [0.1, 1.0, 10.0])
def test_newton_reaches_the_penalised_optimum(spark, c):
    rng = np.random.default_rng(11)
    x, y = _data(rng)
    weights = {0: 0.8, 1: 1.3}
    s = np.where(y == 1, weights[1], weights[0])
    rows = [(i, int(y[i]), Vectors.dense(x[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, ["request_id", "y", "features"]).repartition(3)
    model, beta = fit_logistic(df, c, weights)
    expected = _numpy_optimum(x, y, s, c)
    assert np.allclose(beta, expected, rtol=1e-6, atol=1e-8)
    p = 1 / (1 + np.exp(-x @ beta))
    gradient = beta + c * x.T @ (s * (p - y))
    assert np.abs(gradient).max() < 1e-6
    scored = {r["request_id"]: r["score"] for r in score_with(model, df).collect()}
    assert scored[0] == pytest.approx(p[0], rel=1e-9)


def test_model_wrapper_scores_sigmoid(spark):
    model = as_mllib_model(np.array([0.5, -1.0, 0.25]))
    df = spark.createDataFrame([(1, 1, Vectors.dense([1.0, 2.0, 1.0]))], ["request_id", "y", "features"])
    row = score_with(model, df).first()
    assert row["score"] == pytest.approx(1 / (1 + np.exp(-(0.5 - 2.0 + 0.25))))
    assert row["pred"] == 0


def test_newton_design_is_weighted(spark):
    df = spark.createDataFrame([(1, 1, Vectors.dense([1.0, 1.0])), (2, 0, Vectors.dense([-1.0, 1.0]))], ["request_id", "y", "features"])
    design = design_arrays(df, F.lit(1.0))
    beta, passes = newton_logistic(design, 1.0, 2)
    assert passes >= 2 and beta[0] > 0


@pytest.fixture(scope="module")
def requests(spark):
    """Requests invented for the test: attacks mostly carry a keyword that benign ones lack."""
    rng = random.Random(2)
    rows = []
    for i in range(240):
        y = i % 2
        words = rng.choices(["shop", "cart", "item", "page"], k=3) + (["union select"] if y and rng.random() < 0.9 else [])
        text = " ".join(words)
        rows.append((i, rng.choice(["GET", "POST"]), text, "", text, y, i // 2 % 3))
    schema = "request_id long, method string, url string, body string, raw_request string, y int, fold int"
    return rows, spark.createDataFrame(rows, schema).cache()


@pytest.mark.parametrize("lexical", [False, True])
def test_counted_rows_give_the_vectors_of_the_whole_pipeline(requests, lexical):
    _, df = requests
    fits = fold_fits(df, [0, 1, 2], lexical=lexical, max_features=20)
    counted = count_grams(df, fits)
    for fold in (0, ALL_TRAIN):
        short = {r["request_id"]: r["features"].toArray() for r in counted.vectors(fits[fold].features).collect()}
        whole = feature_pipeline(fits[fold].features).transform(df).select("request_id", "features").collect()
        assert len(short) == len(whole) == 240
        assert all(np.allclose(short[r["request_id"]], r["features"].toArray()) for r in whole)


@pytest.mark.parametrize("lexical", [False, True])
@pytest.mark.parametrize("dense", [1_024, 8])
def test_shared_fits_equal_single_fits(requests, monkeypatch, lexical, dense):
    """Also with few dense columns, where conjugate gradients find the steps."""
    monkeypatch.setattr(joint_newton, "WHOLE_HESSIAN", dense)
    monkeypatch.setattr(joint_newton, "DENSE_COLUMNS", dense)
    monkeypatch.setattr(joint_newton, "LEFT_GAIN", 1e-14)  # as exact as the single fits
    _, df = requests
    fits = fold_fits(df, [0, 1, 2], lexical=lexical, max_features=20)
    shared, counted = SharedRows(df, fits), count_grams(df, fits)
    wanted = [(0, 0.1), (0, 10.0), (2, 1.0), (ALL_TRAIN, 10.0)]
    for (fold, c), beta in zip(wanted, shared.fit(wanted)):
        vectors = counted.vectors(fits[fold].features).where(F.col("fold") != fold)
        _, single = fit_logistic(vectors, c, fits[fold].weights)
        assert np.allclose(shared.coefficients(fold, beta), single, rtol=1e-5, atol=1e-7)


@pytest.mark.parametrize("c", [0.1, 10.0])
def test_l1_fit_meets_its_optimality_conditions(requests, c):
    _, df = requests
    fits = fold_fits(df, [0, 1, 2])
    shared = SharedRows(df, fits)
    beta = shared.coefficients(1, shared.fit([(1, c)], "l1")[0])
    rows = count_grams(df, fits).vectors(fits[1].features).where("fold != 1").collect()
    x, y = np.array([r["features"].toArray() for r in rows]), np.array([r["y"] for r in rows])
    s = np.array([fits[1].weights[v] for v in y])
    slope = c * x.T @ (s * (1 / (1 + np.exp(-x @ beta)) - y))
    assert (beta == 0).any() and (c < 1 or beta.any())
    assert np.allclose(slope[beta != 0], -np.sign(beta[beta != 0]), atol=1e-4) and np.abs(slope[beta == 0]).max() <= 1 + 1e-4


def test_unknown_penalty_is_refused():
    with pytest.raises(ValueError, match="unknown penalty"):
        joint_newton.minimise(None, [], "l3")


def test_grid_search_tells_attacks_apart(requests):
    search = grid_search(requests[1], c_values=(0.1, 1.0))
    assert search.metrics.count() == 2 * 3 * 2 * 3
    assert best_c(search)[1] > 0.85


def test_grid_metrics_are_those_of_all_scores(spark, requests):
    """Each fold's metrics are the ones that the general operators find from the single scores, ties included."""
    _, df = requests
    fits = fold_fits(df, [0, 1, 2], max_features=20)
    shared = SharedRows(df, fits)
    wanted = [(0, 0.1), (2, 10.0)]
    packed = shared.rows.scores([(shared.order.index(f), b) for (f, _), b in zip(wanted, shared.fit(wanted))])
    found = {(r["c"], r["fold"], r["part"], r["metric"]): r["value"] for r in training.grid_metrics(packed, wanted).collect()}
    single = []
    for r in packed.collect():
        pairs = zip(np.frombuffer(r["scores"]).tolist(), np.frombuffer(r["labels"], dtype=np.uint8).tolist())
        single += [(r["model"], "test" if r["held_out"] else "train", s, y, int(s > 0.5)) for s, y in pairs]
    assert len(single) == 2 * 240 and len({s[2] for s in single}) < 2 * 240
    scored = spark.createDataFrame(single, "model int, part string, score double, y int, pred int")
    by = ["model", "part"]
    for r in binary_metrics(scored, by).join(roc_auc(scored, by), by).collect():
        fold, c = wanted[r["model"]]
        for metric in ("accuracy", "f1", "roc_auc"):
            assert found.pop((c, fold, r["part"], metric)) == pytest.approx(r[metric], abs=1e-12)
    assert not found


@pytest.mark.parametrize("lexical", [False, True])
def test_scores_need_no_list_of_every_gram(requests, lexical):
    _, df = requests
    features = fold_fits(df, [], lexical=lexical)[ALL_TRAIN].features
    model = detector_model(features, as_mllib_model(np.linspace(-3, 3, len(features.feature_names) + 1)))
    scores = score_with(model, df)
    assert "regexp_extract_all" not in scores._jdf.queryExecution().optimizedPlan().toString()
    expected = model.transform(df).select("request_id", vector_to_array("_probability")[1].alias("score"))
    assert scores.select("request_id", "score").orderBy("request_id").collect() == expected.orderBy("request_id").collect()


def test_explanations_sum_to_the_score(requests):
    _, df = requests
    fits = fold_fits(df, [], max_features=30)
    shared = SharedRows(df, fits)
    beta = shared.coefficients(ALL_TRAIN, shared.fit([(ALL_TRAIN, 10.0)])[0])
    features = fits[ALL_TRAIN].features
    model = detector_model(features, as_mllib_model(beta))
    alerts = {r["request_id"]: r["score"] for r in score_with(model, df).collect() if r["pred"] == 1}
    parts = {}
    for r in explain_alerts(model, features.feature_names, df).orderBy("request_id", "rank").collect():
        parts.setdefault(r["request_id"], []).append(r)
    assert parts.keys() == alerts.keys() and alerts
    for i, own in parts.items():
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r["contribution"], r["feature"]))
        total = sum(r["contribution"] for r in own) + beta[-1]
        assert math.log(alerts[i] / (1 - alerts[i])) == pytest.approx(total)


def test_out_of_fold_scores_come_from_the_other_folds(requests):
    _, df = requests
    got = {r["request_id"]: r for r in out_of_fold_scores(df, 1.0).collect()}
    fits = fold_fits(df, [0, 1, 2])
    vectors = count_grams(df, fits).vectors(fits[1].features)
    lr, _ = fit_logistic(vectors.where("fold != 1"), 1.0, fits[1].weights)
    expected = score_with(lr, vectors.where("fold = 1")).collect()
    assert len(got) == 240 and expected
    assert all(got[r["request_id"]]["score"] == pytest.approx(r["score"], abs=1e-3) and got[r["request_id"]]["fold"] == 1 for r in expected)


def test_fits_without_a_fold_start_from_the_fit_on_all_rows(requests, monkeypatch):
    _, df = requests
    seen, minimise = [], training.minimise
    monkeypatch.setattr(training, "minimise", lambda rows, wanted, penalty="l2", starts=None: seen.append(starts) or minimise(rows, wanted, penalty, starts))
    shared = SharedRows(df, fold_fits(df, [0, 1, 2], max_features=20))
    shared.fit([(0, 1.0), (1, 1.0)])
    assert seen[0] is None and all(s is shared.whole[1.0, "l2"] for s in seen[1])


def test_gram_sums_leave_a_task_once_for_all_folds(spark):
    rows = spark.createDataFrame([(i, "/same?q=1", i % 5) for i in range(50)], "request_id long, raw_request string, fold int")
    plan = training.fit_statistics(rows, [0, 1, 2, 3, 4])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_searches_from_one_place_share_a_hessian(requests):
    _, df = requests
    rows = SharedRows(df, fold_fits(df, [])).rows
    start = np.zeros(len(rows.place))
    found = rows.slopes({0: (0, start, True), 1: (0, start.copy(), True), 2: (0, start + 0.1, True), 3: (0, start, False)})
    assert found[0][2] is found[1][2] and found[3][2] is None
    assert not np.allclose(found[0][2], found[2][2])


def test_texts_are_stored_once_for_split_and_folds(spark, monkeypatch):
    rows = [(i, "GET", f"/shop?id={i}", None, str(i % 2), i) for i in range(200)]
    raw = spark.createDataFrame(rows, "request_id long, method string, url string, content string, classification string, received_at long")
    stored = []
    monkeypatch.setattr(detector, "cut_lineage", lambda df: stored.append(df.columns) or cut_lineage(df))
    split, folded = detector.training_folds(raw)
    assert len(stored) == 1 and split.count() == 200 and folded.count() == 160
