"""Training the detector: class weights, the logistic fit, the grid search and scoring.

The objective is an L2-penalised, class-weighted logistic regression whose
intercept is penalised like every other coefficient::

    0.5 * (|w|^2 + b^2) + C * sum_i s_i * log(1 + exp(-z_i * (w . x_i + b)))

The intercept is an ordinary, penalised coefficient of a constant 1.0 column
(the last design position). A single fit on ready vectors is found exactly by the
Newton solver of :mod:`reqsift.operators.newton`; the fits of a grid search share their passes over sparse rows
(:mod:`reqsift.operators.joint_newton`), which also offers the l1 penalty and takes vocabularies of any size that fits the driver.
Coefficients are wrapped as an MLlib ``LogisticRegressionModel``.

The grid search fits the features once per fold (vocabulary, idf, categories,
weights from the fold's fit rows only) and shares them across all values of C.
Per-fold vocabularies come from a single aggregation: a fold's fit statistics
are the totals minus the fold's own. The request text is then read once more, to
count the grams of all folds' vocabularies; everything after that works on these
short sparse counts.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsift.functions.lexical import FEATURE_NAMES
from reqsift.operators.evaluation import metrics_from_counts, predict
from reqsift.operators.features import with_features
from reqsift.operators.gram_counts import gram_stats, spread
from reqsift.operators.joint_newton import FitSpace, Rows, as_blocks, minimise
from reqsift.operators.newton import as_mllib_model, design_arrays, newton_logistic
from reqsift.operators.vectorize import (
    FittedFeatures,
    feature_pipeline,
    fitted_stages,
    select_vocabulary,
    text_stages,
    transform,
)
from reqsift.session import cut_lineage

ALL_TRAIN = -1
ANALYZER, NGRAM_RANGE = "char_wb", (3, 5)
MIN_DF, MAX_FEATURES = 10, 300
C_VALUES = (0.1, 1.0, 10.0)


def weights_for(counts: dict, balanced: bool) -> dict:
    """Per-label row weight: ``n / (labels * n_label)`` when balanced, else 1."""
    n = sum(counts.values())
    k = len(counts)
    return {c: (n / (k * v) if balanced else 1.0) for c, v in counts.items()}


def _weight_col(weights: dict):
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col("y") == c, F.lit(float(w))).otherwise(expr)
    return expr


def fit_logistic(vectors: DataFrame, c: float, weights: dict, features: str = "features", beta0=None, design=None):
    """Fit the penalised objective on ``vectors`` (``y``, ``features``; last position the bias).

    ``design`` may pass the cached output of :func:`logistic_design` to reuse
    it across several C values. Returns the MLlib model and the coefficients.
    """
    own = design is None
    if own:
        design = logistic_design(vectors, weights, features)
    try:
        beta, _ = newton_logistic(design, c, len(design.first()["x"]), beta0)
    finally:
        if own:
            design.unpersist()
    return as_mllib_model(beta, features), beta


def logistic_design(vectors: DataFrame, weights: dict, features: str = "features") -> DataFrame:
    """Dense ``x, y, w`` rows for the Newton passes, cached."""
    return design_arrays(vectors, _weight_col(weights), features)


def _counts(df: DataFrame) -> dict:
    return {r["y"]: r["n"] for r in df.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}


def score_with(model, df: DataFrame, keep=("request_id", "y")) -> DataFrame:
    """Attack probability ``score`` and class ``pred`` (score > 0.5) from a fitted model."""
    out = transform(model, df)
    score = vector_to_array(F.col("_probability"))[1]
    cols = [c for c in keep if c in df.columns]
    return out.select(*cols, score.alias("score")).withColumn("pred", predict(F.col("score")))


@dataclass
class FoldFit:
    fold: int
    features: FittedFeatures
    weights: dict
    n_rows: int


def training_rows(folded: DataFrame) -> DataFrame:
    """The rows a detector can learn from (label 0 or 1), spread evenly by request id."""
    rows = folded.filter(F.col("y").isin(0, 1)).select("request_id", "method", "url", "body", "raw_request", "y", "fold")
    return spread(rows)


def fit_statistics(rows: DataFrame, folds: list[int]) -> DataFrame:
    """``fit, gram, df, tf`` of every fold's fit rows, and of all rows (``ALL_TRAIN``), for grams that may be frequent enough."""
    totals = gram_stats(rows, folds, NGRAM_RANGE).where(F.col("df") >= MIN_DF)
    per_fit = [F.struct(F.lit(f).alias("fit"), (F.col("df") - F.col(f"df_{f}")).alias("df"), (F.col("tf") - F.col(f"tf_{f}")).alias("tf")) for f in folds]
    return totals.select("gram", F.inline(F.array(*per_fit, F.struct(F.lit(ALL_TRAIN).alias("fit"), "df", "tf")))).select("fit", "gram", "df", "tf")


def fit_vocabularies(rows: DataFrame, folds: list[int], max_features: int | None = MAX_FEATURES) -> DataFrame:
    """``fit, gram, index, df, tf``: the vocabulary of every fold's fit rows, and of all rows (``ALL_TRAIN``)."""
    return select_vocabulary(fit_statistics(rows, folds), MIN_DF, max_features, by=("fit",))


def fold_fits(
    rows: DataFrame, folds: list[int], balanced: bool = True, lexical: bool = False, max_features: int | None = MAX_FEATURES
) -> dict[int, FoldFit]:
    """Fit vocabulary, idf, method categories, numeric scale and class weights for
    every fold's fit rows (all training rows outside the fold) and for all rows
    (key ``ALL_TRAIN``), from one aggregation per statistic.

    The vocabularies reach the driver, as they are part of the saved model.
    Raises ``ValueError`` if one is empty.
    """
    fits = [*folds, ALL_TRAIN]
    if max_features is None:
        chosen = fit_statistics(rows, folds).where(F.col("df") >= MIN_DF)  # sorted here rather than ranked by Spark
    else:
        chosen = fit_vocabularies(rows, folds, max_features)
    vocab = chosen.select("fit", "gram", "df").toArrow().to_pandas()
    methods = rows.groupBy("fold", "method", "y").agg(F.count(F.lit(1)).alias("n")).collect()
    numeric = []
    if lexical:
        feats = with_features(rows.select("request_id", "fold", "url", "body", "raw_request"))
        numeric = feats.groupBy("fold").agg(*[F.max(F.abs(F.col(n))).alias(n) for n in FEATURE_NAMES]).collect()

    out = {}
    for f in fits:
        fit_rows = [r for r in methods if f == ALL_TRAIN or r["fold"] != f]
        label_counts: dict = {}
        for r in fit_rows:
            label_counts[r["y"]] = label_counts.get(r["y"], 0) + r["n"]
        n_fit = sum(label_counts.values())
        scale = None
        if lexical:
            largest = [[r[n] for r in numeric if f == ALL_TRAIN or r["fold"] != f] for n in FEATURE_NAMES]
            scale = [float(max(values, default=0)) or 1.0 for values in largest]
        own = vocab[vocab["fit"] == f]
        grams = sorted(zip(own["gram"], own["df"].tolist()))
        if not grams:
            raise ValueError(f"the n-gram vocabulary of fit {f} is empty")
        features = FittedFeatures(
            [gram for gram, _ in grams],
            [math.log((1.0 + n_fit) / (1.0 + df)) + 1.0 for _, df in grams],
            sorted({r["method"] for r in fit_rows}), n_fit, scale, ANALYZER, NGRAM_RANGE,
        )
        out[f] = FoldFit(f, features, weights_for(label_counts, balanced), n_fit)
    return out


@dataclass
class CountedRows:
    """Training rows as sparse counts ``_counts`` of the grams in ``vocabulary``, without their text."""

    rows: DataFrame
    vocabulary: list[str]

    def vectors(self, ff: FittedFeatures) -> DataFrame:
        """``request_id, y, fold, features`` under a transform whose grams are all in ``vocabulary``."""
        at = {g: i for i, g in enumerate(self.vocabulary)}
        own = VectorSlicer(inputCol="_counts", outputCol="_tf", indices=[at[g] for g in ff.vocabulary])
        return PipelineModel([own, *fitted_stages(ff)]).transform(self.rows).select("request_id", "y", "fold", "features")


def count_grams(rows: DataFrame, fits: dict[int, FoldFit]) -> CountedRows:
    """Read the text of ``rows`` once for all ``fits``."""
    vocabulary = sorted({g for fit in fits.values() for g in fit.features.vocabulary})
    lexical = fits[ALL_TRAIN].features.numeric_scale is not None
    counted = transform(PipelineModel(text_stages(vocabulary, ANALYZER, NGRAM_RANGE, lexical)), rows)
    columns = ["request_id", "method", "y", "fold", F.col("_tf").alias("_counts"), *(["_numeric"] if lexical else [])]
    return CountedRows(cut_lineage(counted.select(*columns)), vocabulary)


def detector_model(ff: FittedFeatures, lr: LogisticRegressionModel) -> PipelineModel:
    """The whole detector: features then classifier, one persistable ``PipelineModel``."""
    return PipelineModel(feature_pipeline(ff).stages + [lr])


class SharedRows:
    """The training rows in sparse blocks, for fits that share their passes."""

    def __init__(self, rows: DataFrame, fits: dict[int, FoldFit]):
        self.grams = sorted({g for fit in fits.values() for g in fit.features.vocabulary})
        self.at = {g: i for i, g in enumerate(self.grams)}
        self.fits = fits
        self.methods = sorted({m for fit in fits.values() for m in fit.features.categories})
        self.order = list(fits)
        self.whole: dict[tuple[float, str], np.ndarray] = {}  # coefficients of the fits on all training rows
        lexical = fits[ALL_TRAIN].features.numeric_scale is not None
        numbers = F.array(*[F.col(n).cast("double") for n in FEATURE_NAMES]) if lexical else F.array().cast("array<double>")
        wide = (with_features(rows) if lexical else rows).select("fold", "y", "method", F.lower("raw_request").alias("text"), numbers.alias("numeric"))
        blocks = cut_lineage(as_blocks(wide, self.methods, self.at)).persist()
        n_numeric = len(FEATURE_NAMES) if lexical else 0
        # The rarer a gram, the larger its idf; methods, numbers and the intercept count as frequent.
        idf = np.full(len(self.grams), np.inf)
        for fit in fits.values():
            places = self._gram_places(fit.features)
            idf[places] = np.minimum(idf[places], fit.features.idf)
        frequency = np.concatenate((-idf, np.zeros(len(self.methods) + n_numeric + 1)))
        self.rows = Rows(blocks, [self._space(f) for f in self.order], len(self.grams), len(self.methods), n_numeric, frequency)

    def _gram_places(self, features: FittedFeatures) -> np.ndarray:
        return np.array([self.at[g] for g in features.vocabulary], dtype=np.int64)

    def _places(self, features: FittedFeatures) -> np.ndarray:
        """Where the fit's own columns, in the order of its vectors, lie among the shared ones."""
        numeric = len(self.grams) + len(self.methods) + np.arange(len(features.numeric_scale or []))
        methods = [len(self.grams) + self.methods.index(m) for m in features.categories]
        return np.concatenate((numeric, self._gram_places(features), methods, [len(self.grams) + len(self.methods) + len(numeric)])).astype(np.int64)

    def _space(self, fold: int) -> FitSpace:
        fit, ff = self.fits[fold], self.fits[fold].features
        own = [*(1 / s for s in ff.numeric_scale or []), *ff.idf, *[1.0] * len(ff.categories), 1.0]
        scale = np.zeros(len(self.grams) + len(self.methods) + len(ff.numeric_scale or []) + 1)
        scale[self._places(ff)] = own
        return FitSpace(scale, (fit.weights.get(0, 1.0), fit.weights.get(1, 1.0)), None if fold == ALL_TRAIN else fold)

    def fit(self, wanted: list[tuple[int, float]], penalty: str = "l2") -> list[np.ndarray]:
        """Coefficients over the shared columns for each (fold left out, C).

        Each C is first fitted on all training rows. That is close to its fits without a fold, which start from there and need few passes.
        """
        new = [c for c in dict.fromkeys(c for _, c in wanted) if (c, penalty) not in self.whole]
        if new:
            found = minimise(self.rows, [(self.order.index(ALL_TRAIN), c) for c in new], penalty)
            self.whole |= {(c, penalty): beta for c, beta in zip(new, found)}
        folds = [(f, c) for f, c in wanted if f != ALL_TRAIN]
        starts = [self.whole[c, penalty] for _, c in folds]
        fitted = dict(zip(folds, minimise(self.rows, [(self.order.index(f), c) for f, c in folds], penalty, starts))) if folds else {}
        return [self.whole[c, penalty] if f == ALL_TRAIN else fitted[f, c] for f, c in wanted]

    def coefficients(self, fold: int, beta: np.ndarray) -> np.ndarray:
        """``beta`` in the order of the fit's own vectors, the intercept last."""
        return beta[self._places(self.fits[fold].features)]


@dataclass
class GridSearch:
    metrics: DataFrame  # c, fold, part, metric, value
    timings: list  # (c, fold, fit_time, score_time), the common time in equal parts
    fits: dict[int, FoldFit]
    c_values: tuple
    shared: SharedRows
    penalty: str

    def refit(self, c: float) -> np.ndarray:
        """Coefficients of the fit on all training rows."""
        return self.shared.coefficients(ALL_TRAIN, self.shared.fit([(ALL_TRAIN, c)], self.penalty)[0])


def grid_search(
    rows: DataFrame, c_values=C_VALUES, balanced: bool = True, lexical: bool = False,
    max_features: int | None = MAX_FEATURES, penalty: str = "l2",
) -> GridSearch:
    """Cross-validate every C over the folds; metrics on validation ('test') and fit ('train') rows.

    All fits run side by side, so a pass over the rows serves every fold and C.
    """
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    fits = fold_fits(rows, folds, balanced, lexical, max_features)
    shared = SharedRows(rows, fits)
    grid = tuple(float(c) for c in c_values)
    wanted = [(f, c) for f in folds for c in grid]
    t0 = time.perf_counter()
    betas = shared.fit(wanted, penalty)
    t1 = time.perf_counter()
    scored = shared.rows.scores([(shared.order.index(f), beta) for (f, _), beta in zip(wanted, betas)])
    metrics = cut_lineage(grid_metrics(scored, wanted))
    t2 = time.perf_counter()
    timings = [(c, f, (t1 - t0) / len(wanted), (t2 - t1) / len(wanted)) for f, c in wanted]
    return GridSearch(metrics, timings, fits, grid, shared, penalty)


def out_of_fold_scores(rows: DataFrame, c: float) -> DataFrame:
    """``request_id, y, fold, score, pred`` of every row, from a detector fitted on the other folds alone."""
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    fits = fold_fits(rows, folds)
    shared = SharedRows(rows, fits)
    scored = []
    for fold, beta in zip(folds, shared.fit([(f, c) for f in folds])):
        model = detector_model(fits[fold].features, as_mllib_model(shared.coefficients(fold, beta)))
        scored.append(score_with(model, rows.filter(F.col("fold") == fold), keep=("request_id", "y", "fold")))
    return reduce(DataFrame.unionByName, scored)


def _slice_outcomes(scores: pa.Table) -> pa.Table:
    """Confusion counts of a slice of scores, and how many pairs of a positive and a lower negative it holds (ties count half)."""
    keys = scores.select(["model", "held_out", "slice"]).slice(0, 1)
    score = np.concatenate([np.frombuffer(b, dtype=np.float64) for b in scores["scores"].to_pylist()])
    y = np.concatenate([np.frombuffer(b, dtype=np.uint8) for b in scores["labels"].to_pylist()])
    _, place = np.unique(score, return_inverse=True)
    pos = np.bincount(place, y)
    neg = np.bincount(place) - pos
    alert = score > 0.5
    counts = {"tp": alert & (y == 1), "fp": alert & (y == 0), "fn": ~alert & (y == 1), "tn": ~alert & (y == 0)}
    for name, rows in counts.items():
        keys = keys.append_column(name, pa.array([int(rows.sum())]))
    return keys.append_column("won", pa.array([float(pos @ (np.cumsum(neg) - neg / 2))]))


def grid_metrics(scores: DataFrame, wanted: list[tuple[int, float]]) -> DataFrame:
    """Long form ``c, fold, part, metric, value`` for accuracy, f1 and the exact roc_auc.

    ``scores`` are packed (:meth:`reqsift.operators.joint_newton.Rows.scores`), one model for each (fold left out, C) of ``wanted``. Only slices of
    scores are sorted, each in a task of its own; pairs across slices follow from their totals.
    """
    counts = ("tp", "fp", "fn", "tn")
    schema = "model long, held_out boolean, slice long, tp long, fp long, fn long, tn long, won double"
    slices = scores.groupBy("model", "held_out", "slice").applyInArrow(_slice_outcomes, schema)
    lower = Window.partitionBy("model", "held_out").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # 256 rows at most
    below = F.coalesce(F.sum(F.col("fp") + F.col("tn")).over(lower), F.lit(0))
    won = slices.withColumn("won", F.col("won") + (F.col("tp") + F.col("fn")) * below)
    totals = won.groupBy("model", "held_out").agg(*[F.sum(c).alias(c) for c in (*counts, "won")])
    pairs = (F.col("tp") + F.col("fn")).cast("double") * (F.col("fp") + F.col("tn"))
    totals = totals.withColumns({"rows": sum((F.col(c) for c in counts[1:]), F.col("tp")), "roc_auc": F.when(pairs > 0, F.col("won") / pairs)})
    wide = metrics_from_counts(totals, ["model", "held_out", "roc_auc"])
    fold, c = (F.get(F.array(*[F.lit(w[i]) for w in wanted]), F.col("model").cast("int")) for i in (0, 1))
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("accuracy", "f1", "roc_auc")])
    part = F.when(F.col("held_out"), "test").otherwise("train")
    return wide.select(c.alias("c"), fold.alias("fold"), part.alias("part"), F.inline(values))


def cv_results(search: GridSearch, spark) -> DataFrame:
    """The grid search results table, one row per C in grid order."""
    m = search.metrics
    folds = sorted({r["fold"] for r in m.select("fold").distinct().collect()})
    aggs = []
    order = []
    for part in ("test", "train"):
        for metric in ("accuracy", "f1", "roc_auc"):
            sel = (F.col("part") == part) & (F.col("metric") == metric)
            for i in folds:
                name = f"split{i}_{part}_{metric}"
                aggs.append(F.max(F.when(sel & (F.col("fold") == i), F.col("value"))).alias(name))
                order.append(name)
            aggs.append(F.avg(F.when(sel, F.col("value"))).alias(f"mean_{part}_{metric}"))
            aggs.append(F.stddev_pop(F.when(sel, F.col("value"))).alias(f"std_{part}_{metric}"))
            order += [f"mean_{part}_{metric}", f"std_{part}_{metric}"]
    wide = m.groupBy("c").agg(*aggs)
    for metric in ("accuracy", "f1", "roc_auc"):
        rank = F.rank().over(Window.partitionBy().orderBy(F.desc(f"mean_test_{metric}")))
        wide = wide.withColumn(f"rank_test_{metric}", rank.cast("int"))
    times = spark.createDataFrame(search.timings, "c double, fold int, fit_time double, score_time double")
    tstats = times.groupBy("c").agg(
        F.avg("fit_time").alias("mean_fit_time"), F.stddev_pop("fit_time").alias("std_fit_time"),
        F.avg("score_time").alias("mean_score_time"), F.stddev_pop("score_time").alias("std_score_time"),
    )
    grid = spark.createDataFrame([(c, i) for i, c in enumerate(search.c_values)], "c double, _pos int")
    out = grid.join(wide, "c").join(tstats, "c").orderBy("_pos")
    params = F.concat(F.lit("{'classifier__C': "), F.col("c").cast("string"), F.lit("}"))
    ranks = [f"rank_test_{m}" for m in ("accuracy", "f1", "roc_auc")]
    return out.select(
        F.col("c").alias("param_classifier__C"), params.alias("params"), *order, *ranks,
        "mean_fit_time", "std_fit_time", "mean_score_time", "std_score_time",
    )


def best_c(search: GridSearch) -> tuple[float, float]:
    """C with the highest mean validation ROC AUC; the earliest in grid order wins a tie."""
    rows = (
        search.metrics.filter((F.col("part") == "test") & (F.col("metric") == "roc_auc"))
        .groupBy("c").agg(F.avg("value").alias("mean")).collect()
    )
    means = {r["c"]: r["mean"] for r in rows}
    best = None
    for c in search.c_values:
        score = means.get(c)
        if score is not None and (best is None or score > best[1]):
            best = (c, score)
    if best is None:
        raise ValueError("no C value has a validation ROC AUC")
    return best
