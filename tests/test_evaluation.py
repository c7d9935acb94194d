import itertools
import random

import pytest

from reqsift.operators import evaluation as ev
from reqsift.operators.profiling import histogram


def _scored(spark, rows):
    return spark.createDataFrame(
        [(g, i, y, float(s), int(s > 0.5)) for i, (g, y, s) in enumerate(rows)],
        "g string, request_id long, y int, score double, pred int",
    )


def _pairwise_auc(pos, neg):
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_example(spark):
    rows = [("a", 1, s) for s in (0.9, 0.8, 0.5)] + [("a", 0, s) for s in (0.8, 0.3, 0.1)]
    auc = ev.roc_auc(_scored(spark, rows), ["g"]).first()["roc_auc"]
    assert auc == pytest.approx(0.833333, abs=1e-6)


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for _ in range(300):
            y = int(rng.random() < 0.4)
            rows.append((g, y, round(rng.random() * 0.5 + 0.3 * y, 2)))
    rows.append(("c", 1, 0.4))
    got = {r["g"]: r["roc_auc"] for r in ev.roc_auc(_scored(spark, rows), ["g"], buckets=8).collect()}
    for g in ("a", "b"):
        pos = [s for gg, y, s in rows if gg == g and y == 1]
        neg = [s for gg, y, s in rows if gg == g and y == 0]
        assert got[g] == pytest.approx(_pairwise_auc(pos, neg), abs=1e-12)
    assert got["c"] is None


def _curve_by_counting(rows):
    """For each threshold, count the rows at or above it; drop points where neither step changes."""
    scores = sorted({s for _, s in rows}, reverse=True)
    above = [tuple(sum(s >= t and y == side for y, s in rows) for side in (0, 1)) for t in scores]
    steps = [(b[0] - a[0], b[1] - a[1]) for a, b in zip([(0, 0), *above], above)]
    last = len(scores) - 1
    kept = [i for i in range(len(scores)) if i in (0, last) or steps[i] != steps[i + 1]]
    negatives, positives = above[-1]
    return [(float("inf"), 0.0, 0.0)] + [(scores[i], above[i][0] / negatives, above[i][1] / positives) for i in kept]


def test_roc_curve_matches_counts_at_every_threshold(spark):
    rng = random.Random(3)
    rows = [("a", int(rng.random() < 0.5), round(rng.random(), 1)) for _ in range(400)]
    rows += [("a", y, s) for s in (2.0, 3.0, 4.0) for y in (0, 1)]  # equal steps: the middle ones go
    got = ev.roc_curve(_scored(spark, rows), ["g"], buckets=4).orderBy("point").collect()
    expected = _curve_by_counting([(y, s) for _, y, s in rows])
    assert [r["point"] for r in got] == list(range(len(expected)))
    for r, point in zip(got, expected):
        assert (r["threshold"], r["fpr"], r["tpr"]) == pytest.approx(point)


@pytest.mark.parametrize("spread", [1, 12])  # 12: most scores are packed near 0
def test_approximate_auc_is_close(spark, spread):
    rng = random.Random(5)
    rows = [("a", int(rng.random() < 0.3), rng.random() ** spread) for _ in range(2000)] + [("b", 1, 0.5)]
    exact = _pairwise_auc([s for g, y, s in rows if g == "a" and y], [s for _, y, s in rows if not y])
    approx = {r["g"]: r["roc_auc_approx"] for r in ev.roc_auc_approx(_scored(spark, rows), ["g"]).collect()}
    assert abs(exact - approx["a"]) <= 0.003 and approx["b"] is None
    assert {r["g"]: r["roc_auc"] for r in ev.roc_auc(_scored(spark, rows), ["g"]).collect()} == {"a": pytest.approx(exact, abs=1e-12), "b": None}


def test_paired_outcomes_count_common_requests(spark):
    rng = random.Random(11)
    rows = [(v, i, i % 2, rng.choice([0, 1])) for v in ("m1", "m2", "m3") for i in range(60) if rng.random() < 0.7]
    expected = {}
    for (v, i, y, p), (w, j, _, q) in itertools.product(rows, rows):
        if v < w and i == j:
            case = expected.setdefault((v, w), [0, 0, 0, 0, 0])
            case[0] += 1
            case[{(True, True): 1, (True, False): 2, (False, True): 3, (False, False): 4}[p == y, q == y]] += 1
    got = ev.paired_outcomes(spark.createDataFrame(rows, "model_version string, request_id long, y int, pred int")).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == expected


def test_report_holds_matrix_and_entries_and_ids_are_sorted(spark):
    rows = [("a", 1, 0.2), ("a", 0, 0.1), ("a", 0, 0.9), ("a", 0, 0.8), ("b", 1, 0.7)]
    report = {r["g"]: r for r in ev.evaluation_report(_scored(spark, rows), ["g"]).collect()}
    assert report["a"]["confusion_matrix"] == [[1, 2], [1, 0]] and report["b"]["confusion_matrix"] == [[0, 0], [0, 1]]
    assert set(report["a"]["classification_report"]) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert report["a"]["classification_report"]["accuracy"]["support"] == 4
    assert report["b"]["roc_auc"] is None and report["b"]["classification_report"]["1"]["f1_score"] == report["b"]["f1"] == 1.0
    many = spark.range(5000).selectExpr("'a' as g", "(id * 7919) % 5000 as request_id")
    assert ev.sorted_ids(many, ["g"]).first()["ids"] == list(range(5000))


def test_metrics_zero_denominators_and_confusion_cells(spark):
    rows = [("a", 1, 0.2), ("a", 0, 0.1), ("a", 0, 0.5)]
    m = ev.binary_metrics(_scored(spark, rows), ["g"]).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    assert m["accuracy"] == pytest.approx(2 / 3)
    cells = {(r["y"], r["pred"]): r["count"] for r in ev.confusion_matrix(_scored(spark, rows), ["g"]).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    report = {r["entry"]: r for r in ev.classification_report(_scored(spark, rows), ["g"]).collect()}
    assert report["1"]["f1_score"] == 0.0 and report["accuracy"]["precision"] is None
    assert report["0"]["support"] == 2 and report["weighted avg"]["support"] == 3


def test_histogram_edges_and_constant_data(spark):
    df = spark.createDataFrame([("a", 0, float(v)) for v in range(5)] + [("b", 0, 3.0)] * 3, "g string, y int, v double")
    out = histogram(df, ["g"], ["y"], "v", 4, full_classes=(0, 1)).orderBy("g", "y", "bin").collect()
    a = [r["count"] for r in out if r["g"] == "a" and r["y"] == 0]
    b = [r for r in out if r["g"] == "b" and r["y"] == 0]
    assert a == [1, 1, 1, 2]
    assert [r["count"] for r in b] == [0, 0, 3, 0] and b[0]["lower"] == 2.5 and b[-1]["upper"] == 3.5
    assert sum(r["count"] for r in out if r["y"] == 1) == 0 and len(out) == 16


def test_score_drift_counts_each_known_score_once(spark):
    scores = [("v1", 1, 0.5), ("v1", 1, 0.5), ("v1", 2, 0.75), ("v1", 3, None), ("v1", 4, float("nan")), ("v1", 99, 1.0), ("v2", 5, 0.25)]
    requests = [(i, f"2026-02-0{1 + i // 5} 23:30:00") for i in (1, 1, 2, 3, 4, 5)]
    logged = spark.createDataFrame(requests, "request_id long, at string").selectExpr("request_id", "cast(at as timestamp) as logged_at")
    out = ev.score_drift(spark.createDataFrame(scores, "model_version string, request_id long, score double"), logged)
    got = {(r["model_version"], str(r["capture_day"])): tuple(r)[2:] for r in out.collect()}
    assert got == {("v1", "2026-02-01"): (2, 0.625, 0.5), ("v2", "2026-02-02"): (1, 0.25, 0.0)}


def test_best_thresholds_match_trying_every_score(spark):
    rng = random.Random(17)
    rows = [("a", int(rng.random() < 0.4), round(rng.random(), 2)) for _ in range(500)]
    rows += [("b", 1, 0.9), ("b", 1, 0.4), ("b", 0, 0.3), ("b", 0, 0.1), ("c", 0, 0.2), ("c", 0, 0.7), ("a", 1, float("nan"))]
    got = {r["g"]: r for r in ev.best_thresholds(_scored(spark, rows), ["g"], buckets=8).collect()}

    def f1(own, flagged):
        tp = sum(y for y, _ in flagged)
        return 2 * tp / (len(flagged) + sum(y for y, _ in own)) if flagged or any(y for y, _ in own) else 0.0

    for g in ("a", "b", "c"):
        own = [(y, s) for v, y, s in rows if v == g and s == s]
        best, threshold = max((f1(own, [r for r in own if r[1] >= t]), t) for t in {s for _, s in own})
        assert (got[g]["f1"], got[g]["threshold"]) == (best, threshold)
        assert got[g]["alerts"] == sum(s >= threshold for _, s in own)
        assert got[g]["default_f1"] == f1(own, [r for r in own if r[1] > 0.5]) <= best
    assert got["b"]["threshold"] == 0.4 and got["c"]["threshold"] == 0.7 and got["c"]["f1"] == 0.0


def _history_by_counting(rows):
    """For each version and hour, the metrics of every row scored until then."""
    out = {}
    for v, h in {(v, h) for v, h, _, _ in rows}:
        own = [(y, s) for w, hour, y, s in rows if w == v and hour <= h]
        pos, neg = [s for y, s in own if y], [s for y, s in own if not y]
        right = sum((s > 0.5) == bool(y) for y, s in own)
        out[v, h] = (len(own), right / len(own), _pairwise_auc(pos, neg) if pos and neg else None)
    return out


@pytest.mark.parametrize("since", [None, 4])
def test_evaluation_history_covers_all_hours_until_each(spark, since):
    rng = random.Random(23)
    rows = [(v, rng.randrange(9), int(rng.random() < 0.4), round(rng.random(), 1)) for v in ("m1", "m2") for _ in range(150)]
    rows += [("m3", 2, 1, 0.5), ("m3", 5, 0, 0.5)]
    scored = spark.createDataFrame(rows, "model_version string, hour long, y int, score double")
    got = ev.evaluation_history(ev.hourly_points(scored), since, buckets=4).collect()
    expected = {k: v for k, v in _history_by_counting(rows).items() if since is None or k[1] >= since}
    assert {(r["model_version"], r["hour"]) for r in got} == expected.keys()
    for r in got:
        n, accuracy, auc = expected[r["model_version"], r["hour"]]
        assert (r["rows"], r["accuracy"]) == (n, pytest.approx(accuracy))
        assert r["roc_auc"] == (None if auc is None else pytest.approx(auc, abs=1e-12))
