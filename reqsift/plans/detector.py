"""The batch jobs: profile the log, train and tune the detector, evaluate it.

Each job writes its side outputs (tables, JSON documents, CSV reports, the
saved model) into an output folder and returns its headline table. Training
is the expensive step, so a fitted run is kept per (input files,
choices) for the life of the Spark session; every query that needs the
detector reuses it instead of refitting.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.functions.lexical import FEATURE_NAMES
from reqsift.operators import evaluation as ev
from reqsift.operators import profiling as pr
from reqsift.operators.explain import coefficient_table, top_coefficients, top_coefficients_by_direction
from reqsift.operators.features import with_features
from reqsift.operators.newton import as_mllib_model
from reqsift.operators.prepare import label_and_split, prepare_requests, prepared_columns, quarantine
from reqsift.operators.sampling import deal_twins, sample_rows, split_summary, stratified_kfold, stratified_subsample, train_test_split
from reqsift.operators.training import (
    ALL_TRAIN,
    MAX_FEATURES,
    GridSearch,
    best_c,
    cv_results,
    detector_model,
    grid_search,
    score_with,
    training_rows,
)
from reqsift.operators.vectorize import FittedFeatures
from reqsift.session import cut_lineage, run_folder
from reqsift.sources.csv import read_csv, write_csv
from reqsift.sources.reports import read_json_document, write_json_document, write_table
from reqsift.sources.tables import read_requests, table_path

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


def write_prepared(raw: DataFrame, out: str) -> DataFrame:
    """Write the quarantine and prepared tables under ``out``; returns the prepared table.

    The labelled dedup survivors are materialised once and both tables are
    cut from them.
    """
    labelled, _ = label_and_split(raw)
    labelled = cut_lineage(labelled)
    write_table(quarantine(labelled), os.path.join(out, "quarantine"))
    return write_table(prepared_columns(labelled.filter(F.col("y").isNotNull())), os.path.join(out, "prepared"))


def profile_requests(raw: DataFrame, out: str, sample_size: int = 10_000) -> DataFrame:
    """Clean and profile the log; writes quarantine, prepared table, statistics JSON,
    distribution and histogram tables and a CSV of ``sample_size`` raw rows. Returns the statistics row."""
    prepared = write_prepared(raw, out)
    stats = pr.basic_statistics(prepared)
    write_json_document(stats, os.path.join(out, "statistics.json"))
    write_table(pr.class_distribution(prepared), os.path.join(out, "class_distribution"))
    write_table(pr.method_distribution(prepared), os.path.join(out, "method_distribution"))
    features = cut_lineage(with_features(prepared).select("request_id", "y", *FEATURE_NAMES))
    write_table(pr.feature_histograms(features), os.path.join(out, "feature_histograms"))
    write_table(pr.feature_class_means(features), os.path.join(out, "feature_class_means"))
    write_csv(sample_rows(raw, sample_size, SEED), os.path.join(out, "sample.csv"), single_file=True)
    return stats


@dataclass
class DetectorRun:
    """A trained detector with what its reports need."""

    split: DataFrame
    search: GridSearch
    cv: DataFrame
    best_c: float
    best_score: float
    features: FittedFeatures
    beta: list
    model: PipelineModel
    model_path: str


def training_folds(raw: DataFrame, sample_size: int | None = None, grouped: bool = False) -> tuple[DataFrame, DataFrame]:
    """The prepared log split into train and test rows, and its train rows dealt into folds.

    With ``grouped``, requests with equal method and text share a part and a fold, and only labels 0 and 1 are kept.
    """
    prepared = cut_lineage(prepare_requests(raw))
    if sample_size is not None:
        prepared = cut_lineage(stratified_subsample(prepared, sample_size, SEED))
    if grouped:
        shares = [TEST_SHARE, *[(1 - TEST_SHARE) / FOLDS] * FOLDS]
        dealt = deal_twins(prepared.filter(F.col("y").isin(0, 1)), shares, SEED)
        dealt = cut_lineage(dealt.withColumn("split", F.when(F.col("part") == 0, "test").otherwise("train")))
        return dealt.drop("part"), dealt.filter(F.col("part") > 0).withColumn("fold", F.col("part") - 1)
    # A row's part and fold follow from its id at once, so the texts are not stored again with them.
    split = train_test_split(prepared, TEST_SHARE, SEED)
    return split, stratified_kfold(split, FOLDS)


def train_detector(
    raw: DataFrame, out: str, balanced: bool = True, lexical: bool = False, sample_size: int | None = None,
    max_features: int | None = MAX_FEATURES, penalty: str = "l2", grouped: bool = False,
) -> DetectorRun:
    """Split, grid-search with k-fold cross-validation, refit the best C on all
    training rows and save the model.

    ``balanced`` weighs both classes alike; ``lexical`` adds the lexical features to
    the grams; ``sample_size`` first draws so many prepared rows; ``max_features`` bounds
    the vocabulary (None: every gram that is frequent enough); ``penalty`` is "l2", or "l1" to keep
    only the features that the detector needs; ``grouped`` keeps equal requests on one side of the split. Writes the split
    summary, grid results, best parameters, the model folder and its coefficients.
    """
    spark = raw.sparkSession
    split, folded = training_folds(raw, sample_size, grouped)
    write_json_document(split_summary(split, SEED), os.path.join(out, "split_summary.json"))
    search = grid_search(training_rows(folded), balanced=balanced, lexical=lexical, max_features=max_features, penalty=penalty)
    cv = cv_results(search, spark)
    write_csv(cv, os.path.join(out, "cv_results.csv"), single_file=True)
    best, best_score = best_c(search)
    with open_text(os.path.join(out, "best_params.json")) as fh:
        fh.write(json.dumps({"classifier__C": best}))
    fit = search.fits[ALL_TRAIN]
    beta = search.refit(best)
    model = detector_model(fit.features, as_mllib_model(beta))
    model_path = os.path.join(out, "model")
    model.write().save(model_path)
    run = DetectorRun(split, search, cv, best, best_score, fit.features, list(beta), model, model_path)
    write_table(coefficients(run), os.path.join(out, "coefficients"))
    return run


class open_text:
    """Write a small text document through Spark's file system layer (local or shared storage)."""

    def __init__(self, path: str):
        self.path = path
        self.parts: list[str] = []

    def __enter__(self):
        return self

    def write(self, text: str):
        self.parts.append(text)

    def __exit__(self, *exc):
        if exc[0] is None:
            from pyspark.sql import SparkSession

            spark = SparkSession.getActiveSession()
            spark.createDataFrame([("".join(self.parts),)], "value string").coalesce(1).write.mode("errorifexists").text(self.path)
        return False


def test_rows(run: DetectorRun) -> DataFrame:
    return run.split.filter((F.col("split") == "test") & F.col("y").isin(0, 1))


def score_requests(run: DetectorRun, model: PipelineModel | None = None) -> DataFrame:
    """Holdout scores of the refitted detector: ``request_id, y, score, pred``."""
    return score_with(model or run.model, test_rows(run), keep=("request_id", "y"))


def coefficients(run: DetectorRun) -> DataFrame:
    spark = run.split.sparkSession
    names = run.features.feature_names
    return coefficient_table(spark, names, run.beta[: len(names)])


def evaluate_detector(run: DetectorRun, out: str, top_k: int = 25, chart_top_k: int = 15) -> DataFrame:
    """Score the holdout with the saved model and write every evaluation report."""
    spark = run.split.sparkSession
    model = PipelineModel.load(run.model_path)
    scored = cut_lineage(score_requests(run, model).withColumn("model_version", F.lit("detector")))
    by = ["model_version"]
    report = write_evaluation(scored, run.split, by, out)
    top = top_coefficients(coefficients(run), top_k).select("feature", "coefficient", "abs_coefficient", "direction")
    top_path = os.path.join(out, "top_coefficients.csv")
    write_csv(top, top_path, single_file=True)
    back = read_csv(spark, top_path, "feature string, coefficient double, abs_coefficient double, direction string")
    write_table(top_coefficients_by_direction(back, chart_top_k), os.path.join(out, "top_coefficients_chart"))
    return report.select("accuracy", "precision", "recall", "f1", "roc_auc")


def holdout_with_leaks(run: DetectorRun, name: str, out: str) -> DataFrame:
    """One row for the split ``name``: its sizes, how many test requests also stand in the training rows, and the holdout metrics.

    Writes the split summary and the evaluation as JSON under ``out``.
    """
    rows = run.split.filter(F.col("y").isin(0, 1))
    write_json_document(split_summary(rows, SEED), os.path.join(out, f"{name}_split.json"))
    twins = rows.groupBy("method", "raw_request").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    )
    sizes = twins.agg(
        F.sum("train").alias("train_size"), F.sum("test").alias("test_size"),
        F.sum(F.when(F.col("train") > 0, F.col("test")).otherwise(0)).alias("twins_in_train"),
    ).withColumn("split", F.lit(name))
    report = ev.evaluation_report(cut_lineage(score_requests(run).withColumn("split", F.lit(name))), ["split"])
    path = os.path.join(out, f"{name}_evaluation.json")
    write_json_document(report, path)
    metrics = read_json_document(run.split.sparkSession, path, report.schema)
    return sizes.join(metrics, "split").select(
        "split", "train_size", "test_size", "twins_in_train", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def write_evaluation(scored: DataFrame, requests: DataFrame, by: list[str], out: str) -> DataFrame:
    """Write every evaluation table of ``scored`` under ``out``; returns the reports as read from their JSON document.

    The ids of false positives and false negatives go to tables of their own, which may
    be of any length; ``requests`` gives the errors' text for the review CSVs.
    """
    report = ev.evaluation_report(scored, by)
    path = os.path.join(out, "evaluation.json")
    write_json_document(report, path)
    for kind in ("false_positive", "false_negative"):
        write_table(ev.error_rows(scored, kind).select(*by, "request_id"), os.path.join(out, f"{kind}_ids"))
    matrix = ev.confusion_matrix(scored, by)
    write_table(matrix, os.path.join(out, "confusion_matrix"))
    write_table(ev.confusion_normalized(matrix, by), os.path.join(out, "confusion_normalized"))
    write_table(ev.roc_curve(scored, by), os.path.join(out, "roc_curve"))
    write_table(ev.score_histogram(scored, by), os.path.join(out, "score_histogram"))
    write_error_csvs(misclassified(scored, requests), out)
    return read_json_document(scored.sparkSession, path, report.schema)


def evaluation_summary(scored: DataFrame, by: list[str]) -> DataFrame:
    """One nested record per group: the five metrics, confusion counts and error ids."""
    counts = ev.confusion_counts(scored, by)
    metrics = ev.metrics_from_counts(counts, by).join(ev.roc_auc(scored, by), by)
    fp_ids = ev.sorted_ids(ev.error_rows(scored, "false_positive"), by, out="false_positive_ids")
    fn_ids = ev.sorted_ids(ev.error_rows(scored, "false_negative"), by, out="false_negative_ids")
    empty = F.array().cast("array<bigint>")
    return (
        metrics.join(counts.select(*by, "tn", "fp", "fn", "tp"), by)
        .join(fp_ids, by, "left")
        .join(fn_ids, by, "left")
        .select(
            *by, "accuracy", "precision", "recall", "f1", "roc_auc",
            F.col("tn").cast("long"), F.col("fp").cast("long"), F.col("fn").cast("long"), F.col("tp").cast("long"),
            F.coalesce("false_positive_ids", empty).alias("false_positive_ids"),
            F.coalesce("false_negative_ids", empty).alias("false_negative_ids"),
        )
    )


def misclassified(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """False positives and negatives with their prepared request columns."""
    errors = scored.filter(F.col("pred") != F.col("y")).select(
        *[c for c in ("model_version",) if c in scored.columns], "request_id", "y", "pred", "score",
        F.when(F.col("pred") == 1, "false_positive").otherwise("false_negative").alias("error"),
    )
    cols = requests.select("request_id", "method", "url", "body", "raw_request")
    joined = errors.join(cols, "request_id")
    keep = [c for c in ("model_version",) if c in scored.columns]
    return joined.select(
        *keep, "request_id", "error", "method", "url", "body", "raw_request",
        F.col("y").cast("int").alias("true_label"), F.col("pred").cast("int").alias("predicted_label"),
        F.col("score").alias("predicted_score"),
    )


def write_error_csvs(review: DataFrame, out: str) -> None:
    """False positives and false negatives as separate CSVs, each skipped when empty."""
    review = review.cache()
    for kind in ("false_positive", "false_negative"):
        part = review.filter(F.col("error") == kind)
        if part.limit(1).count():
            write_csv(part, os.path.join(out, f"{kind}s.csv"))
    review.unpersist()


_RUNS: dict = {}


def fitted_run(spark: SparkSession, folder: str, **choices) -> DetectorRun:
    """The detector trained on the log in ``folder`` with the ``choices`` of :func:`train_detector`.

    Fitted once per session for the same files; a changed file means a new fit.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, "http_requests"))
    state = files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first()  # reads no content
    key = (spark.sparkContext.applicationId, folder, tuple(state), tuple(sorted(choices.items())))
    if key not in _RUNS:
        _RUNS[key] = train_detector(read_requests(spark, folder), run_folder(spark, "train_detector"), **choices)
    return _RUNS[key]
