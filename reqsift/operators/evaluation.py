"""Evaluation of scored requests, per group (model version, or C / fold / part).

Every operator takes a frame with the group columns ``by``, the true label
``y`` (0 or 1), ``score`` and ``pred`` and returns one small table. Counts are
single aggregations combined map-side. The exact ROC AUC and the ROC curve need
running sums over the distinct scores; those run bucket by bucket
(:func:`reqsift.operators.ranking.ordered_scan`), so a group with billions of
distinct scores never lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.operators.prepare import with_label
from reqsift.operators.ranking import ordered_scan, value_bucket
from reqsift.session import broadcast_small, cut_lineage

SCORE_BUCKETS = 1024


def predict(score: Column, threshold: float = 0.5) -> Column:
    """Class 1 when the score is strictly above ``threshold``."""
    return F.when(score > F.lit(threshold), 1).otherwise(0)


def request_labels(requests: DataFrame) -> DataFrame:
    """``request_id, y`` of every request with a 0/1 label."""
    labelled = with_label(requests.select("request_id", "classification").dropDuplicates(["request_id"]))
    return labelled.filter(F.col("y").isin(0, 1)).select("request_id", "y")


def scored_set(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Logged scores joined to request labels: ``model_version, request_id, y, score, pred``.

    Repeated score rows count once, failed scores (null) and requests without a
    0/1 label are dropped. Both sides are partitioned by ``request_id`` once:
    the dedup of the score log and the join reuse that partitioning.
    """
    distinct_scores = (
        scores.filter(F.col("score").isNotNull())
        .select("model_version", "request_id", "score")
        .repartition("request_id")
        .dropDuplicates(["request_id", "model_version"])
    )
    joined = distinct_scores.join(request_labels(requests), "request_id")
    return joined.select("model_version", "request_id", "y", "score", predict(F.col("score")).alias("pred"))


def confusion_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    """``rows, tn, fp, fn, tp`` per group."""
    y, p = F.col("y"), F.col("pred")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def metrics_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    return counts.select(
        *by,
        "rows",
        _safe_div(tp + tn, rows).alias("accuracy"),
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; a zero denominator gives 0."""
    return metrics_from_counts(confusion_counts(scored, by), by)


def _score_points(scored: DataFrame, by: list[str], buckets: int) -> DataFrame:
    """One row per group and distinct score: ``pos, neg`` and a bucket of the score.

    The table is small beside the score log, which is read only once to build it.
    """
    points = scored.groupBy(*by, F.col("score").cast("double").alias("score")).agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg")
    )
    return value_bucket(cut_lineage(points), "score", buckets)


def roc_auc(scored: DataFrame, by: list[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Exact ROC AUC per group; tied scores get half credit; null with one class.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P N).
    """
    points = _score_points(scored, by, buckets)
    scanned = ordered_scan(points, by, "_bucket", [F.col("score")], sums={"neg_below": F.col("neg")}, rank=None)
    return scanned.groupBy(*by).agg(
        (
            F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0))
            / (F.sum("pos").cast("double") * F.sum("neg"))
        ).alias("roc_auc"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("roc_auc")).alias("roc_auc"))


def roc_auc_approx(scored: DataFrame, by: list[str], points: int = 1000) -> DataFrame:
    """Approximate ROC AUC per group from ``points`` score quantiles of each class.

    One aggregation with a fixed-size sketch per group and class. However the scores are
    spread, the result is off by at most about ``1 / points``. Null with one class.
    """
    shares = [(i + 0.5) / points for i in range(points)]

    def quantiles(y):
        of_class = F.percentile_approx(F.when(F.col("y") == y, F.col("score")), shares, 10 * points)
        entries = F.transform(of_class, lambda s: F.struct(F.lit(y).alias("y"), s.alias("score")))
        return F.coalesce(entries, F.array().cast("array<struct<y:int,score:double>>"))

    sketch = scored.groupBy(*by).agg(F.concat(quantiles(0), quantiles(1)).alias("_q"))
    return roc_auc(sketch.select(*by, F.inline("_q")), by).withColumnRenamed("roc_auc", "roc_auc_approx")


def best_thresholds(scored: DataFrame, by: list[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Per group, the score from which on flagging a request gives the highest F1, and what it gives there.

    Every score of the group is tried. If several reach the same F1, the highest is
    taken, which flags the fewest requests. ``default_f1`` is the F1 of ``pred``'s fixed rule, a score above 0.5.
    """
    points = _score_points(scored.filter(~F.isnan("score")), by, buckets)
    sums = {"pos_below": F.col("pos"), "neg_below": F.col("neg")}
    scanned = ordered_scan(points, by, "_bucket", [F.col("score")], sums=sums, rank=None)
    above = F.col("score") > 0.5
    totals = points.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
    )

    def f1(tp: Column, alerts: Column) -> Column:
        return _safe_div(2 * tp, alerts + F.col("P"))

    tp = F.col("P") - F.col("pos_below")
    alerts = tp + F.col("N") - F.col("neg_below")
    tried = scanned.join(broadcast_small(totals), by).select(
        *by,
        F.struct(
            f1(tp, alerts).alias("f1"), F.col("score").alias("threshold"), alerts.alias("alerts"),
            _safe_div(tp, alerts).alias("precision"), _safe_div(tp, F.col("P")).alias("recall"),
            f1(F.col("tp"), F.col("tp") + F.col("fp")).alias("default_f1"),
        ).alias("_t"),
    )
    best = tried.groupBy(*by).agg(F.max("_t").alias("_t"))
    return best.select(*by, *[f"_t.{c}" for c in ("threshold", "alerts", "precision", "recall", "f1", "default_f1")])


def hourly_points(scored: DataFrame) -> DataFrame:
    """``model_version, hour, score, pos, neg``: labels counted per distinct score and hour. Points of separate rows can be added up."""
    return scored.groupBy("model_version", "hour", F.col("score").cast("double").alias("score")).agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg")
    )


def _pairs_won(tie: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per hour, how many pairs of a positive and a negative with a lower ``value`` it adds; equal values count ``tie``."""

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        _, value = np.unique(frame["value"], return_inverse=True)
        pos, neg = np.zeros((2, value.max() + 1))
        out, before = [], 0.0
        for hour, at in sorted(frame.groupby("hour").indices.items()):
            new_pos, new_neg = frame["pos"].to_numpy()[at], frame["neg"].to_numpy()[at]
            np.add.at(pos, value[at], new_pos)
            np.add.at(neg, value[at], new_neg)
            won = float(pos @ (np.cumsum(neg) - (1 - tie) * neg))
            out.append((frame["model_version"].iloc[0], frame["_bucket"].iloc[0], hour, new_pos.sum(), new_neg.sum(), won - before))
            before = won
        return pd.DataFrame(out, columns=["model_version", "_bucket", "hour", "pos", "neg", "won"])

    return count


def evaluation_history(points: DataFrame, since: int | None = None, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Metrics of each ``model_version`` over all its rows up to the end of each ``hour`` in which it has some.

    ``points`` are those of :func:`hourly_points`; with ``since``, only hours from there on
    are worked out, and all earlier ones are first added up. The ROC AUC is exact and null while
    there is only one label. Scores are cut into buckets; pairs within a bucket are
    counted bucket by bucket, pairs across buckets from the buckets' totals alone.
    """
    hour = F.col("hour") if since is None else F.greatest("hour", F.lit(since - 1))
    merged = points.groupBy("model_version", hour.cast("long").alias("hour"), "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    merged = cut_lineage(value_bucket(cut_lineage(merged), "score", buckets))
    schema = "model_version string, _bucket int, hour long, pos long, neg long, won double"
    within = cut_lineage(merged.withColumnRenamed("score", "value").groupBy("model_version", "_bucket").applyInPandas(_pairs_won(0.5), schema))
    across = within.withColumn("value", F.col("_bucket")).groupBy("model_version").applyInPandas(_pairs_won(0.0), schema)
    won = within.unionByName(across).groupBy("model_version", "hour").agg(F.sum("won").alias("won"))
    above = F.col("score") > 0.5
    counts = merged.groupBy("model_version", "hour").agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(above, 0).otherwise(F.col("pos"))).alias("fn"), F.sum(F.when(above, 0).otherwise(F.col("neg"))).alias("tn"),
    )
    until = Window.partitionBy("model_version").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)  # one row an hour
    cells = ("tp", "fp", "fn", "tn", "won")
    so_far = counts.join(won, ["model_version", "hour"]).select("model_version", "hour", *[F.sum(c).over(until).alias(c) for c in cells])
    so_far = so_far.withColumn("rows", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    pairs = (F.col("tp") + F.col("fn")).cast("double") * (F.col("fp") + F.col("tn"))
    so_far = so_far.withColumn("roc_auc", F.when(pairs > 0, F.col("won") / pairs))
    metrics = metrics_from_counts(so_far, ["model_version", "hour", "roc_auc"])
    columns = ["model_version", "hour", "rows", "accuracy", "precision", "recall", "f1", "roc_auc"]
    return metrics.select(*columns) if since is None else metrics.filter(F.col("hour") >= since).select(*columns)


def _label_pred_grid(groups: DataFrame, by: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(a).alias("y"), F.lit(b).alias("pred")) for a in (0, 1) for b in (0, 1)])
    return groups.select(*by, F.explode(cells).alias("_c")).select(*by, "_c.y", "_c.pred")


def confusion_matrix(scored: DataFrame, by: list[str]) -> DataFrame:
    """Four rows per group, (y, pred) in {0, 1}^2, empty cells with count 0."""
    counts = scored.groupBy(*by, "y", "pred").agg(F.count(F.lit(1)).alias("count"))
    groups = scored.select(*by).distinct()
    grid = _label_pred_grid(groups, by)
    return grid.join(counts, by + ["y", "pred"], "left").select(
        *by, F.col("y").cast("int"), F.col("pred").cast("int"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def confusion_normalized(matrix: DataFrame, by: list[str]) -> DataFrame:
    """Each confusion cell over its true-class total (null for an empty class)."""
    total = F.sum("count").over(Window.partitionBy(*by, "y"))
    return matrix.select(*by, "y", "pred", F.when(total > 0, F.col("count") / total).alias("share"))


def classification_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    c = confusion_counts(scored, by)
    tp, fp, fn, tn, rows = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))

    def f1(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    per = c.select(
        *by, "rows",
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        _safe_div(tp + tn, rows).alias("acc"),
    )

    def wavg(a, b):
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("rows"))

    def entry(name, precision, recall, f1_score, support):
        return F.struct(
            F.lit(name).alias("entry"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1_score.cast("double").alias("f1_score"),
            support.cast("long").alias("support"),
        )

    no_value = F.lit(None).cast("double")
    entries = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        entry("accuracy", no_value, no_value, F.col("acc"), F.col("rows")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
              (F.col("f0") + F.col("f1")) / 2, F.col("rows")),
        entry("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("rows")),
    )
    return per.select(*by, F.explode(entries).alias("e")).select(
        *by, "e.entry", "e.precision", "e.recall", "e.f1_score", F.col("e.support").cast("long").alias("support")
    )


def roc_curve(scored: DataFrame, by: list[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """ROC points per group: (+inf, 0, 0) then one point per kept distinct score, descending.

    A distinct score is kept when it is the highest or the lowest, or when the
    counts at the next lower score differ from its own (a non-zero second
    difference of the cumulative counts).
    """
    points = _score_points(scored, by, buckets)
    totals = points.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    scanned = ordered_scan(
        points, by, "_bucket", [F.col("score")],
        sums={"pos_below": F.col("pos"), "neg_below": F.col("neg")}, rank="asc_rank",
    )
    # Counts at the next lower distinct score: within the bucket by lag, across a
    # bucket edge from the highest point of the nearest lower non-empty bucket.
    edges = points.groupBy(*by, "_bucket").agg(F.max(F.struct("score", "pos", "neg")).alias("_top"))
    prev_edge = Window.partitionBy(*by).orderBy("_bucket")
    edges = edges.select(*by, "_bucket", F.lag("_top").over(prev_edge).alias("_below_top"))
    in_bucket = Window.partitionBy(*by, "_bucket").orderBy("score")
    with_lower = scanned.join(broadcast_small(edges), by + ["_bucket"]).select(
        "*",
        F.coalesce(F.lag("pos").over(in_bucket), F.col("_below_top.pos")).alias("_lower_pos"),
        F.coalesce(F.lag("neg").over(in_bucket), F.col("_below_top.neg")).alias("_lower_neg"),
    )
    with_lower = with_lower.join(broadcast_small(totals), by)
    n_distinct = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_d"))
    with_lower = with_lower.join(broadcast_small(n_distinct), by)
    is_lowest = F.col("asc_rank") == 0
    is_highest = F.col("asc_rank") == F.col("_d") - 1
    keep = is_lowest | is_highest | (F.col("_lower_pos") != F.col("pos")) | (F.col("_lower_neg") != F.col("neg"))
    kept = with_lower.filter(keep).select(
        *by, "score", "_bucket",
        (F.col("P") - F.col("pos_below")).alias("tps"),
        (F.col("N") - F.col("neg_below")).alias("fps"),
        "P", "N",
    )
    # Point numbers: rank in descending score order, again bucket by bucket.
    flipped = kept.withColumn("_desc_bucket", -F.col("_bucket"))
    numbered = ordered_scan(flipped, by, "_desc_bucket", [F.col("score").desc()], rank="_desc_rank")
    def rate(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    curve = numbered.select(
        *by,
        (F.col("_desc_rank") + 1).cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        rate("fps", "N").alias("fpr"),
        rate("tps", "P").alias("tpr"),
    )
    start = totals.select(
        *by, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(curve)


def score_histogram(scored: DataFrame, by: list[str], bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins of the score per group and true class, edges shared by both classes."""
    from reqsift.operators.profiling import histogram

    return histogram(scored.withColumn("_v", F.col("score")), by, ["y"], "_v", bins, full_classes=(0, 1))


def error_rows(scored: DataFrame, kind: str) -> DataFrame:
    """False positives (``kind='false_positive'``) or false negatives of a scored frame."""
    if kind == "false_positive":
        return scored.filter((F.col("pred") == 1) & (F.col("y") == 0))
    if kind == "false_negative":
        return scored.filter((F.col("pred") == 0) & (F.col("y") == 1))
    raise ValueError(f"unknown error kind {kind!r}")


def metric_ranking(metrics: DataFrame, by: list[str]) -> DataFrame:
    """The five metrics as rows with upper-case names, numbered by ascending value."""
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    rows = F.array(*[F.struct(F.lit(n.upper()).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    long = metrics.select(*by, F.explode(rows).alias("m")).select(*by, "m.metric", "m.value")
    order = Window.partitionBy(*by).orderBy(F.col("value").asc_nulls_last(), "metric")
    return long.withColumn("position", F.row_number().over(order).cast("int"))


def score_drift(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ``model_version`` and UTC ``capture_day``: number of scores, mean score and share above 0.5.

    Repeated rows count once; scores that are null or NaN, or whose request is
    unknown, do not count.
    """
    valid = scores.filter(F.col("score").isNotNull() & ~F.isnan("score")).dropDuplicates(["model_version", "request_id"])
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("logged_at").cast("timestamp")) / 86_400_000_000).cast("int"))
    days = requests.groupBy("request_id").agg(F.min("logged_at").alias("logged_at")).select("request_id", day.alias("capture_day"))
    return valid.join(days, "request_id").groupBy("model_version", "capture_day").agg(
        F.count(F.lit(1)).alias("scores"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") > 0.5).cast("double")).alias("positive_rate"),
    )


def evaluation_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """One record per group: the five metrics, ``confusion_matrix`` as [[tn, fp], [fn, tp]] and the
    ``classification_report`` as a map from its five entries to their values."""
    counts = confusion_counts(scored, by)
    cells = counts.select(*by, F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"))
    values = F.struct("entry", F.struct("precision", "recall", "f1_score", "support"))
    report = classification_report(scored, by).groupBy(*by).agg(
        F.map_from_entries(F.collect_list(values)).alias("classification_report")  # five entries
    )
    metrics = metrics_from_counts(counts, by).join(roc_auc(scored, by), by)
    return metrics.drop("rows").join(cells, by).join(report, by)


def paired_outcomes(scored: DataFrame) -> DataFrame:
    """How often each of two model versions was right on the requests that both scored.

    Requests are first counted by who was right, so pairs of versions are formed once for
    each such pattern and not for each request.
    """
    right = F.struct("model_version", (F.col("pred") == F.col("y")).alias("right"))
    patterns = scored.groupBy("request_id").agg(F.array_sort(F.collect_list(right)).alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.expr(
        "flatten(transform(p, a -> transform(filter(p, b -> b.model_version > a.model_version), b -> "
        "struct(a.model_version AS version_a, b.model_version AS version_b, a.right AS a, b.right AS b))))"
    )
    a, b, n = F.col("a"), F.col("b"), F.col("n")

    def requests(case: Column, name: str) -> Column:
        return F.sum(F.when(case, n).otherwise(0)).alias(name)

    return patterns.select("n", F.inline(pairs)).groupBy("version_a", "version_b").agg(
        F.sum("n").alias("requests"),
        requests(a & b, "both_correct"),
        requests(a & ~b, "only_a_correct"),
        requests(~a & b, "only_b_correct"),
        requests(~a & ~b, "both_wrong"),
    )


def sorted_ids(errors: DataFrame, by: list[str], id_col: str = "request_id", out: str = "ids") -> DataFrame:
    """Ascending id arrays per group, built in two levels.

    Ids are first gathered and sorted per group and bucket of near-equal size, and the
    sorted pieces are then joined in order, so no single task sorts all ids of a group.
    The final array still lives in one row per group.
    """
    ranged = value_bucket(errors, id_col, out="_range")
    pieces = ranged.groupBy(*by, "_range").agg(F.array_sort(F.collect_list(id_col)).alias("_ids"))
    return pieces.groupBy(*by).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_range", "_ids"))), lambda s: s["_ids"])).alias(out)
    )
