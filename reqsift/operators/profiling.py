"""Profiling of the prepared requests: statistics, distributions and histograms.

All of these are aggregations that Spark combines map-side, so a hot method or
label costs nothing extra; outputs are small tables (one row per method,
feature, class or bin).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.config import SPECIAL_CHARACTERS, SUSPICIOUS_KEYWORDS
from reqsift.functions.lexical import FEATURE_NAMES, PROFILED_FEATURE_BINS, keyword_count
from reqsift.functions.text import count_literal
from reqsift.operators.ranking import ordered_scan, value_bucket
from reqsift.session import broadcast_small, cut_lineage


def basic_statistics(prepared: DataFrame) -> DataFrame:
    """One row: counts, attack ratio, request length (url + body) mean/min/max, method shares.

    One aggregation per method, then a tiny aggregation over those rows.
    """
    length = F.length("url") + F.length("body")
    per_method = prepared.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(length).alias("sl"),
        F.min(length).alias("mn"),
        F.max(length).alias("mx"),
    )
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    attack = F.coalesce(F.sum("sy"), F.lit(0)).cast("long")
    row = per_method.agg(
        total.alias("total_requests"),
        attack.alias("attack_requests"),
        (total - attack).alias("benign_requests"),
        F.when(total == 0, F.lit(0.0)).otherwise(attack / total).alias("attack_ratio"),
        (F.sum("sl") / F.sum("n")).cast("double").alias("average_request_length"),
        F.coalesce(F.min("mn"), F.lit(0)).cast("long").alias("min_request_length"),
        F.coalesce(F.max("mx"), F.lit(0)).cast("long").alias("max_request_length"),
        F.map_from_entries(F.collect_list(F.struct("method", "n"))).alias("_counts"),
    )
    shares = F.transform_values("_counts", lambda k, v: v / F.col("total_requests"))
    return row.withColumn("method_distribution", shares.cast("map<string,double>")).drop("_counts")


def method_counts(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("method").agg(F.count(F.lit(1)).alias("requests"))


def method_share(prepared: DataFrame) -> DataFrame:
    """Share of rows per prepared method (exact strings)."""
    counts = method_counts(prepared)
    return counts.select("method", (F.col("requests") / F.sum("requests").over(Window.partitionBy())).alias("share"))


def method_distribution(prepared: DataFrame) -> DataFrame:
    """Rows per prepared method, most frequent first."""
    return method_counts(prepared).select("method", F.col("requests").cast("long")).orderBy(F.desc("requests"), "method")


def class_distribution(prepared: DataFrame) -> DataFrame:
    """Rows labelled Attack (y = 1) and Benign (y = 0); other labels are left out."""
    named = prepared.filter(F.col("y").isin(0, 1)).select(
        F.when(F.col("y") == 1, "Attack").otherwise("Benign").alias("class")
    )
    return named.groupBy("class").agg(F.count(F.lit(1)).cast("long").alias("requests")).orderBy("class")


def feature_values(features: DataFrame, names=None) -> DataFrame:
    """Long form ``(request_id, y, feature, value)`` of the profiled features."""
    names = names or [n for n, _ in PROFILED_FEATURE_BINS]
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])
    return features.select("request_id", "y", F.explode(pairs).alias("_f")).select("request_id", "y", "_f.feature", "_f.value")


def _bin_of(v: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Bin of ``v`` among ``k`` equal bins on [lo, hi], consistent with :func:`_edge`."""
    raw = F.least(F.greatest(F.floor((v - lo) / (hi - lo) * k), F.lit(0)), k - 1)
    down = F.when(v < _edge(lo, hi, k, raw), 1).otherwise(0)
    up = F.when((raw < k - 1) & (v >= _edge(lo, hi, k, raw + 1)), 1).otherwise(0)
    return (raw - down + up).cast("int")


def _edge(lo: Column, hi: Column, k: Column, i: Column) -> Column:
    """Edge ``i`` of ``k`` equal bins on [lo, hi]; the last edge is exactly ``hi``."""
    return F.when(i >= k, hi).otherwise(lo + i * ((hi - lo) / k))


def histogram(
    values: DataFrame,
    range_by: list[str],
    extra_by: list[str],
    value: str,
    bins,
    full_classes=None,
) -> DataFrame:
    """Equal-width histogram of ``value``.

    Bin edges come from the minimum and maximum per ``range_by`` group (or
    v - 0.5 and v + 0.5 when all values equal v); counts are per ``range_by +
    extra_by`` and bin, with empty bins included. The last bin is closed.
    ``bins`` is an int or a column. ``full_classes`` lists the values of the
    single ``extra_by`` column that always get a full set of bins.
    """
    k = bins if isinstance(bins, Column) else F.lit(int(bins))
    stats = values.groupBy(*range_by).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    stats = stats.select(
        *range_by,
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    if not isinstance(bins, Column):
        stats = stats.withColumn("_k", k)
    small = broadcast_small(stats)
    binned = values.join(small, range_by).withColumn(
        "bin", _bin_of(F.col(value), F.col("_lo"), F.col("_hi"), F.col("_k"))
    )
    counts = binned.groupBy(*range_by, *extra_by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin"))
    if full_classes is not None:
        (extra,) = extra_by
        grid = grid.select("*", F.explode(F.array(*[F.lit(c) for c in full_classes])).alias(extra))
    grid = grid.select(
        *range_by, *extra_by, "bin",
        _edge(F.col("_lo"), F.col("_hi"), F.col("_k"), F.col("bin")).alias("lower"),
        _edge(F.col("_lo"), F.col("_hi"), F.col("_k"), F.col("bin") + 1).alias("upper"),
    )
    return grid.join(counts, range_by + extra_by + ["bin"], "left").select(
        *range_by, *extra_by, F.col("bin").cast("int"), "lower", "upper",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def feature_histograms(features: DataFrame) -> DataFrame:
    """Histograms of the eleven profiled features, per feature and class, each class on its own range."""
    spec = features.sparkSession.createDataFrame(PROFILED_FEATURE_BINS, "feature string, _k int")
    values = feature_values(features.filter(F.col("y").isin(0, 1))).join(F.broadcast(spec), "feature")
    return _feature_histograms(values)


def _feature_histograms(values: DataFrame) -> DataFrame:
    stats = values.groupBy("feature", "y").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"), F.first("_k").alias("_k"))
    same = F.col("_mn") == F.col("_mx")
    stats = stats.select(
        "feature", "y", "_k",
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    small = broadcast_small(stats)
    binned = values.drop("_k").join(small, ["feature", "y"]).withColumn(
        "bin", _bin_of(F.col("value"), F.col("_lo"), F.col("_hi"), F.col("_k"))
    )
    counts = binned.groupBy("feature", "y", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin")).select(
        "feature", "y", "bin",
        _edge(F.col("_lo"), F.col("_hi"), F.col("_k"), F.col("bin")).alias("lower"),
        _edge(F.col("_lo"), F.col("_hi"), F.col("_k"), F.col("bin") + 1).alias("upper"),
    )
    return grid.join(counts, ["feature", "y", "bin"], "left").select(
        "feature", F.col("y").cast("int"), F.col("bin").cast("int"), "lower", "upper",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def feature_class_means(features: DataFrame) -> DataFrame:
    """Mean of each profiled feature per class y in {0, 1} with rows."""
    values = feature_values(features.filter(F.col("y").isin(0, 1)))
    return values.groupBy("feature", "y").agg(F.avg("value").alias("mean")).select(
        "feature", F.col("y").cast("int"), "mean"
    )


def class_feature_profile(features: DataFrame) -> DataFrame:
    """Per label: requests and mean request length, special characters, keyword hits, entropy."""
    return features.groupBy("y").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.avg("request_length").alias("avg_request_length"),
        F.avg("special_char_count").alias("avg_special_char_count"),
        F.avg("suspicious_keyword_count").alias("avg_suspicious_keyword_count"),
        F.avg("entropy").alias("avg_entropy"),
    )


def _per_item_class_counts(prepared: DataFrame, items, count_sql, item_col: str) -> DataFrame:
    """Per item and class y in {0, 1}: summed occurrences and rows with at least one."""
    rows = prepared.filter(F.col("y").isin(0, 1))
    counted = rows.select("y", *[F.expr(count_sql(item)).alias(f"_c{i}") for i, item in enumerate(items)])
    aggs = []
    for i in range(len(items)):
        aggs += [F.sum(f"_c{i}").alias(f"_o{i}"), F.count_if(F.col(f"_c{i}") > 0).alias(f"_r{i}")]
    per_class = counted.groupBy("y").agg(*aggs)
    long = per_class.select(
        "y",
        F.explode(
            F.array(*[
                F.struct(F.lit(item).alias(item_col), F.col(f"_o{i}").alias("occurrences"), F.col(f"_r{i}").alias("requests"))
                for i, item in enumerate(items)
            ])
        ).alias("_e"),
    ).select("y", f"_e.{item_col}", "_e.occurrences", "_e.requests")
    spark = prepared.sparkSession
    grid = spark.createDataFrame([(item, y) for item in items for y in (0, 1)], f"{item_col} string, y int")
    return grid.join(long, [item_col, "y"], "left").select(
        item_col, F.col("y").cast("int"),
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
    )


def keyword_class_counts(prepared: DataFrame, keywords=SUSPICIOUS_KEYWORDS) -> DataFrame:
    """Per keyword and class: non-overlapping matches in lower(raw_request), and rows matching."""
    return _per_item_class_counts(prepared, list(keywords), lambda k: keyword_count("lower(raw_request)", k), "keyword")


def special_char_class_counts(prepared: DataFrame, chars=SPECIAL_CHARACTERS) -> DataFrame:
    """Per special character and class: occurrences in raw_request, and rows containing it."""
    return _per_item_class_counts(prepared, list(chars), lambda c: count_literal("raw_request", c), "character")


def feature_drift(log: DataFrame, live: DataFrame) -> DataFrame:
    """Per lexical feature: ``log_mean``, ``live_mean`` and the ``distance`` of both distributions.

    The distance is the largest gap between the shares of requests at or below any value
    (Kolmogorov-Smirnov). Entropy is compared to 9 decimals. An empty side gives a null
    mean and no distance. Requests are counted per distinct value before anything is sorted.
    """

    def values(df, of_log, of_live):
        pairs = [F.struct(F.lit(n).alias("feature"), _compared(n).alias("value")) for n in FEATURE_NAMES]
        return df.select(F.inline(F.array(*pairs)), F.lit(of_log).alias("log"), F.lit(of_live).alias("live"))

    both = values(log, 1, 0).union(values(live, 0, 1))
    points = cut_lineage(both.groupBy("feature", "value").agg(F.sum("log").alias("log"), F.sum("live").alias("live")))
    below = {"log_below": F.col("log"), "live_below": F.col("live")}
    scanned = ordered_scan(value_bucket(points, "value"), ["feature"], "_bucket", [F.col("value")], sums=below, rank=None)
    totals = points.groupBy("feature").agg(
        F.sum("log").alias("n_log"),
        F.sum("live").alias("n_live"),
        F.try_divide(F.sum(F.col("value") * F.col("log")), F.sum("log")).alias("log_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("live")), F.sum("live")).alias("live_mean"),
    )
    names = log.sparkSession.createDataFrame([(n,) for n in FEATURE_NAMES], "feature string")

    def share(side):
        return F.try_divide(F.col(f"{side}_below") + F.col(side), F.col(f"n_{side}"))

    gaps = scanned.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(F.abs(share("log") - share("live"))).alias("distance"))
    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select("feature", "log_mean", "live_mean", "distance")


def _compared(name: str) -> Column:
    return (F.round(F.col(name), 9) if name == "entropy" else F.col(name)).cast("double")
