"""Named queries over a folder of request tables.

Every function takes a Spark session and the folder holding
``http_requests.parquet`` (and, where used, ``request_scores.parquet`` and
``live_requests.parquet``) and returns a DataFrame. Side outputs go to a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.operators import evaluation as ev
from reqsift.operators import profiling as pr
from reqsift.operators import prepare as prep
from reqsift.operators import sampling as smp
from reqsift.operators import vectorize as vz
from reqsift.operators.explain import explain_alerts
from reqsift.operators.explain import top_coefficients as top_coefs
from reqsift.operators.explain import top_coefficients_by_direction as top_by_direction
from reqsift.operators.features import request_features as features_of
from reqsift.operators.features import with_features
from reqsift.operators.gram_counts import gram_stats, new_patterns, spread, tfidf_long
from reqsift.operators.training import ALL_TRAIN, count_grams, fit_logistic, fit_vocabularies, fold_fits, out_of_fold_scores, score_with, training_rows
from reqsift.plans import detector as det
from reqsift.session import cut_lineage, run_folder
from reqsift.sources.csv import read_csv, write_csv
from reqsift.sources.reports import read_json_document, write_json_document, write_table
from reqsift.sources.tables import read_requests, read_table


# ---------------------------------------------------------------- cleaning

def _raw(spark, folder):
    return read_requests(spark, folder)


def _prepared(spark, folder):
    return prep.prepare_requests(_raw(spark, folder))


def dedup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """First row per (url, content, classification) on raw values, all columns."""
    return prep.dedup_requests(_raw(spark, folder))


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw classification and parsed integer label per request id."""
    return prep.normalize_labels(_raw(spark, folder))


def validate_labels(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Quarantined requests (unparsed labels after dedup), written to a quarantine table."""
    rejected = write_table(prep.validate_labels(_raw(spark, folder)), os.path.join(run_folder(spark, "validate_labels"), "quarantine"))
    if strict:
        prep.require_valid_labels(rejected)
    return rejected


def prepare_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The clean request table, written as Parquet next to its quarantine table."""
    out = run_folder(spark, "prepare_requests")
    return det.write_prepared(_raw(spark, folder), out)


def label_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw label spelling, its parsed value and how many requests use it."""
    return prep.label_spelling_audit(_raw(spark, folder))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that look the same to the detector but carry both labels."""
    return prep.label_conflicts(_raw(spark, folder))


# ---------------------------------------------------------------- lexical features

def request_features(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve lexical features of every prepared request."""
    return features_of(_prepared(spark, folder))


def _one_feature(name):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return features_of(_prepared(spark, folder)).select("request_id", name)

    query.__name__ = name
    query.__doc__ = f"``request_id, {name}`` of every prepared request."
    return query


url_length = _one_feature("url_length")
body_length = _one_feature("body_length")
request_length = _one_feature("request_length")
special_char_count = _one_feature("special_char_count")
special_char_ratio = _one_feature("special_char_ratio")
parameter_count = _one_feature("parameter_count")
unique_special_char_count = _one_feature("unique_special_char_count")
digit_count = _one_feature("digit_count")
digit_ratio = _one_feature("digit_ratio")
uppercase_ratio = _one_feature("uppercase_ratio")
suspicious_keyword_count = _one_feature("suspicious_keyword_count")
entropy = _one_feature("entropy")


def _featured(spark, folder):
    return with_features(_prepared(spark, folder))


def class_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: requests and mean length, special characters, keyword hits and entropy."""
    return pr.class_feature_profile(_featured(spark, folder))


def keyword_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per suspicious keyword and class: occurrences and requests with a match."""
    return pr.keyword_class_counts(_prepared(spark, folder))


def special_char_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per special character and class: occurrences and requests containing it."""
    return pr.special_char_class_counts(_prepared(spark, folder))


# ---------------------------------------------------------------- profiling

def basic_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset summary of the prepared requests, one row."""
    return pr.basic_statistics(_prepared(spark, folder))


def method_share(spark: SparkSession, folder: str) -> DataFrame:
    return pr.method_share(_prepared(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pr.class_distribution(_prepared(spark, folder))


def method_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pr.method_distribution(_prepared(spark, folder))


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms read the features twice (ranges, then bins), so they are materialised once."""
    return pr.feature_histograms(cut_lineage(_featured(spark, folder)))


def feature_class_means(spark: SparkSession, folder: str) -> DataFrame:
    return pr.feature_class_means(_featured(spark, folder))


STATISTICS_SCHEMA = (
    "total_requests bigint, attack_requests bigint, benign_requests bigint, attack_ratio double, "
    "average_request_length double, min_request_length bigint, max_request_length bigint, "
    "method_distribution map<string,double>"
)


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics written as one JSON document (nulls kept) and read back."""
    path = os.path.join(run_folder(spark, "json_export"), "statistics.json")
    write_json_document(pr.basic_statistics(_prepared(spark, folder)), path)
    return read_json_document(spark, path, STATISTICS_SCHEMA)


def profile_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and profile the log with every side output; returns the statistics row."""
    return det.profile_requests(_raw(spark, folder), run_folder(spark, "profile_requests"))


# ---------------------------------------------------------------- logged model scores

def _scored(spark, folder):
    return ev.scored_set(read_table(spark, folder, "request_scores"), _raw(spark, folder))


BY_VERSION = ["model_version"]


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each model version's logged scores."""
    return ev.binary_metrics(_scored(spark, folder), BY_VERSION)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, folder), BY_VERSION)


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc_approx(_scored(spark, folder), BY_VERSION)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(_scored(spark, folder), BY_VERSION)


def confusion_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_normalized(ev.confusion_matrix(_scored(spark, folder), BY_VERSION), BY_VERSION)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_report(_scored(spark, folder), BY_VERSION)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, folder), BY_VERSION)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ev.score_histogram(_scored(spark, folder), BY_VERSION)


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per model version, also written as a JSON report."""
    summary = det.evaluation_summary(cut_lineage(_scored(spark, folder)), BY_VERSION)
    path = os.path.join(run_folder(spark, "evaluation_summary"), "evaluation.json")
    write_json_document(summary, path)
    return spark.read.schema(summary.schema).json(path)


def metric_ranking(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored(spark, folder)
    metrics = ev.binary_metrics(scored, BY_VERSION).join(ev.roc_auc(scored, BY_VERSION), BY_VERSION)
    return ev.metric_ranking(metrics, BY_VERSION)


def false_positives(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_rows(_scored(spark, folder), "false_positive").select("model_version", "request_id", "score")


def false_negatives(spark: SparkSession, folder: str) -> DataFrame:
    return ev.error_rows(_scored(spark, folder), "false_negative").select("model_version", "request_id", "score")


def _misjudged_requests(spark, folder, scored):
    """The prepared text of the requests that some model version got wrong, and of no others."""
    wrong = scored.filter(F.col("pred") != F.col("y")).select("request_id").distinct()
    raw = _raw(spark, folder).select(*prep.PREPARE_INPUT).join(wrong, "request_id", "left_semi")
    return prep.prepared_columns(raw.dropDuplicates(["request_id"]))


def evaluate_deployed_models(spark: SparkSession, folder: str) -> DataFrame:
    """One evaluation record per deployed model from its logged scores, with every evaluation table written."""
    scored = cut_lineage(_scored(spark, folder))
    out = run_folder(spark, "evaluate_deployed_models")
    return det.write_evaluation(scored, _misjudged_requests(spark, folder, scored), BY_VERSION, out)


def compare_deployed_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of model versions: how often both, one or neither was right on the requests that both scored."""
    return ev.paired_outcomes(_scored(spark, folder))


def tune_alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The alert threshold at which each deployed model does best on its logged scores."""
    return ev.best_thresholds(_scored(spark, folder), BY_VERSION)


def misclassified_review(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of every model version with their cleaned request text; written as two CSVs."""
    scored = cut_lineage(_scored(spark, folder))
    review = cut_lineage(det.misclassified(scored, _misjudged_requests(spark, folder, scored)))
    det.write_error_csvs(review, run_folder(spark, "misclassified_review"))
    return review


# ---------------------------------------------------------------- sampling

def stratified_subsample(spark: SparkSession, folder: str, sample_size: int = 2000) -> DataFrame:
    return smp.stratified_subsample(_prepared(spark, folder), sample_size, 42).select("request_id", "y")


def _split(spark, folder):
    return smp.train_test_split(_prepared(spark, folder), 0.2, 42)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).select("request_id", "y", "split")


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    return smp.stratified_kfold(cut_lineage(_split(spark, folder)), 5).select("request_id", "y", "fold")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Split sizes, positive shares and seed, also written as JSON."""
    summary = smp.split_summary(_split(spark, folder), 42)
    path = os.path.join(run_folder(spark, "split_summary"), "split_summary.json")
    write_json_document(summary, path)
    return spark.read.schema(summary.schema).json(path)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    train = _split(spark, folder).filter(F.col("split") == "train")
    return smp.class_weights(train)


def sample_rows(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """Seeded sample of raw rows, written as a headed CSV."""
    sample = cut_lineage(smp.sample_rows(_raw(spark, folder), n, 42))
    write_csv(sample, os.path.join(run_folder(spark, "sample_rows"), "sample.csv"), single_file=True)
    return sample


# ---------------------------------------------------------------- n-grams and vectors

def _grams(spark, folder, analyzer):
    prepared = _prepared(spark, folder).select("request_id", "raw_request")
    return vz.gram_counts(prepared, analyzer)


def char_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return _grams(spark, folder, "char_wb")


def char_ngrams_plain(spark: SparkSession, folder: str) -> DataFrame:
    return _grams(spark, folder, "char")


def word_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return _grams(spark, folder, "word")


def _vocabulary(prepared, max_features):
    rows = spread(prepared.select("request_id", "raw_request"))
    vocab = cut_lineage(vz.select_vocabulary(gram_stats(rows), 10, max_features))
    if vocab.isEmpty():
        raise ValueError("the n-gram vocabulary is empty")
    return vocab


def ngram_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return _vocabulary(_prepared(spark, folder), 300)


def ngram_vocabulary_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    return _vocabulary(_prepared(spark, folder), None)


def _prepared_and_idf(spark, folder):
    prepared = cut_lineage(_prepared(spark, folder).select("request_id", "method", "raw_request"))
    return prepared, _vocabulary(prepared, 300).withColumn("idf", vz.idf_value(prepared.count(), F.col("df")))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _prepared_and_idf(spark, folder)[1].select("gram", "idf")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    prepared, vocab = _prepared_and_idf(spark, folder)
    return tfidf_long(prepared, vocab)


def method_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot method codes of all prepared rows, categories fitted on the train split."""
    split = cut_lineage(_split(spark, folder))
    categories = vz.method_categories(split.filter(F.col("split") == "train"))
    return vz.one_hot_long(split, categories)


def max_abs_scale(spark: SparkSession, folder: str) -> DataFrame:
    feats = cut_lineage(features_of(_prepared(spark, folder)))
    return vz.max_abs_scale(feats, vz.max_abs(feats))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The design matrix in long form (TF-IDF block, then method block), fitted on all prepared rows."""
    prepared, vocab = _prepared_and_idf(spark, folder)
    m = vocab.count()
    tfidf = tfidf_long(prepared, vocab).select(
        "request_id", F.col("index").alias("position"), F.concat(F.lit("tfidf__"), "gram").alias("feature"), "value"
    )
    methods = vz.one_hot_long(prepared, vz.method_categories(prepared), offset=m).select(
        "request_id", F.col("index").alias("position"), "feature", F.lit(1.0).alias("value")
    )
    return tfidf.unionByName(methods)


def fold_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary refitted from each fold's fit rows."""
    _, folded = det.training_folds(_raw(spark, folder))
    vocab = fit_vocabularies(training_rows(folded), list(range(det.FOLDS)))
    return vocab.filter(F.col("fit") != ALL_TRAIN).withColumnRenamed("fit", "fold")


def score_drift_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and share of predicted attacks per deployed model and UTC day of capture."""
    scores = read_table(spark, folder, "request_scores").select("model_version", "request_id", "score")
    return ev.score_drift(scores, read_table(spark, folder, "http_requests").select("request_id", "logged_at"))


# ---------------------------------------------------------------- training

CV_COLUMNS = (
    "param_classifier__C", "mean_test_accuracy", "std_test_accuracy", "mean_test_f1", "std_test_f1",
    "mean_test_roc_auc", "std_test_roc_auc", "mean_train_roc_auc", "rank_test_roc_auc",
)


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression (C = 1) on all labelled prepared rows."""
    rows = training_rows(cut_lineage(_prepared(spark, folder)).withColumn("fold", F.lit(0)))
    fits = fold_fits(rows, [])
    fit = fits[ALL_TRAIN]
    _, beta = fit_logistic(count_grams(rows, fits).vectors(fit.features), 1.0, fit.weights)
    names = fit.features.feature_names
    out = [(i, n, float(b)) for i, (n, b) in enumerate(zip(names, beta))] + [(-1, "intercept", float(beta[-1]))]
    return spark.createDataFrame(out, "position int, feature string, coefficient double")


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    return det.fitted_run(spark, folder).search.metrics


def cv_results(spark: SparkSession, folder: str) -> DataFrame:
    return det.fitted_run(spark, folder).cv


def train_detector(spark: SparkSession, folder: str) -> DataFrame:
    return det.fitted_run(spark, folder).cv.select(*CV_COLUMNS)


def train_detector_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    return det.fitted_run(spark, folder, balanced=False).cv.select(*CV_COLUMNS)


def train_detector_with_lexical(spark: SparkSession, folder: str) -> DataFrame:
    return det.fitted_run(spark, folder, lexical=True).cv.select(*CV_COLUMNS)


def train_detector_subsampled(spark: SparkSession, folder: str) -> DataFrame:
    """The search results with the sizes of the split, for the default of no subsample before training."""
    run = det.fitted_run(spark, folder)
    sizes = smp.split_summary(run.split).select("train_size", "test_size")
    first, *rest = [c for c in CV_COLUMNS if c != "rank_test_roc_auc"]
    return run.cv.crossJoin(F.broadcast(sizes)).select(first, "train_size", "test_size", *rest, "rank_test_roc_auc")  # sizes has one row


def train_detector_full_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The search results without a limit on the vocabulary, and the number of grams that the saved model knows."""
    run = det.fitted_run(spark, folder, max_features=None)
    first, *rest = CV_COLUMNS
    return run.cv.select(first, F.lit(len(run.features.vocabulary)).cast("long").alias("vocabulary_size"), *rest)


def train_detector_l1(spark: SparkSession, folder: str) -> DataFrame:
    """The search results under the l1 penalty, and how many features the saved model keeps."""
    run = det.fitted_run(spark, folder, penalty="l1")
    kept = sum(b != 0 for b in run.beta[:-1])  # the intercept is last
    first, *rest = CV_COLUMNS
    return run.cv.select(first, F.lit(kept).cast("long").alias("selected_features"), *rest)


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    run = det.fitted_run(spark, folder)
    return spark.createDataFrame([(run.best_c, run.best_score)], "best_c double, best_score double")


def leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout metrics of the usual split beside those of a split that keeps equal requests together."""
    out = run_folder(spark, "leakage_report")
    plain = det.holdout_with_leaks(det.fitted_run(spark, folder), "plain", out)
    return plain.unionByName(det.holdout_with_leaks(det.fitted_run(spark, folder, grouped=True), "grouped", out))


def find_label_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled request scored by a detector that has seen neither it nor its equals; suspects are written with their text."""
    prepared = cut_lineage(_prepared(spark, folder).filter(F.col("y").isin(0, 1)))
    dealt = smp.deal_twins(prepared, [1 / det.FOLDS] * det.FOLDS, det.SEED).withColumnRenamed("part", "fold")
    scores = out_of_fold_scores(cut_lineage(training_rows(dealt)), det.fitted_run(spark, folder).best_c)
    judged = cut_lineage(scores.select("request_id", F.col("y").cast("int"), "fold", "score", (F.col("pred") != F.col("y")).alias("suspect")))
    review = judged.filter("suspect").join(prepared.drop("y"), "request_id")
    write_table(review, os.path.join(run_folder(spark, "find_label_errors"), "suspects"))
    return judged


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return det.score_requests(det.fitted_run(spark, folder)).select("request_id", "y", "score", "pred")


def model_persist(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores from the model in memory and from the saved folder loaded in a new session."""
    run = det.fitted_run(spark, folder)
    test_path = os.path.join(run_folder(spark, "model_persist"), "test_rows")
    write_table(det.test_rows(run).select("request_id", "method", "url", "body", "raw_request", "y"), test_path)
    before = score_with(run.model, spark.read.parquet(test_path), keep=("request_id",))
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(run.model_path)
    after_path = os.path.join(os.path.dirname(test_path), "reloaded_scores")
    score_with(reloaded, other.read.parquet(test_path), keep=("request_id",)).write.parquet(after_path)
    after = spark.read.parquet(after_path)
    return before.select("request_id", F.col("score").alias("score_before")).join(
        after.select("request_id", F.col("score").alias("score_after")), "request_id"
    )


def coefficient_table(spark: SparkSession, folder: str) -> DataFrame:
    return det.coefficients(det.fitted_run(spark, folder)).select("feature", "coefficient", "abs_coefficient")


def top_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Top 25 per direction, written as CSV and read back."""
    run = det.fitted_run(spark, folder)
    top = top_coefs(det.coefficients(run), 25).select("feature", "coefficient", "abs_coefficient", "direction")
    path = os.path.join(run_folder(spark, "top_coefficients"), "top_coefficients.csv")
    write_csv(top, path, single_file=True)
    return read_csv(spark, path, "feature string, coefficient double, abs_coefficient double, direction string")


def top_coefficients_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    back = top_coefficients(spark, folder)
    return top_by_direction(back, 15)


def evaluate_detector(spark: SparkSession, folder: str) -> DataFrame:
    run = det.fitted_run(spark, folder)
    return det.evaluate_detector(run, run_folder(spark, "evaluate_detector"))


def detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, train and evaluate with every side output; one summary row."""
    profile_requests(spark, folder).collect()
    run = det.fitted_run(spark, folder)
    metrics = det.evaluate_detector(run, run_folder(spark, "detection_run")).collect()[0]
    sizes = smp.split_summary(run.split).collect()[0]
    row = (sizes["train_size"], sizes["test_size"], run.best_c) + tuple(metrics[m] for m in ("accuracy", "precision", "recall", "f1", "roc_auc"))
    return spark.createDataFrame(
        [row],
        "train_size bigint, test_size bigint, best_c double, accuracy double, precision double, recall double, f1 double, roc_auc double",
    )


def live_requests_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct live requests with method, url, body and raw_request normalised."""
    return _distinct_requests(spark, folder, "live_requests")


def _distinct_requests(spark, folder, table, *more):
    """Every request id of ``table`` once, prepared, with the columns ``more``."""
    rows = read_requests(spark, folder, table).select("request_id", "method", "url", "content", *more)
    return prep.prepared_columns(rows.dropDuplicates(["request_id"]), keep=("request_id", *more))


def score_live_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk scores of production traffic with the saved detector, written as a table."""
    run = det.fitted_run(spark, folder)
    model = PipelineModel.load(run.model_path)
    scores = score_with(model, live_requests_prepared(spark, folder), keep=("request_id",))
    return write_table(scores, os.path.join(run_folder(spark, "score_live_requests"), "scores"))


def live_attack_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions (equal cookies; requests without one form a single session) that sent suspected attacks, written as a table."""
    model = PipelineModel.load(det.fitted_run(spark, folder).model_path)
    live = _distinct_requests(spark, folder, "live_requests", "cookie", "logged_at")
    scores = score_with(model, live, keep=("cookie", "logged_at"))
    flagged_at = F.when(F.col("pred") == 1, F.col("logged_at"))
    sessions = scores.groupBy("cookie").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("pred") == 1).alias("flagged"),
        F.max("score").alias("max_score"),
        F.min(flagged_at).alias("first_flagged_at"),
        F.max(flagged_at).alias("last_flagged_at"),
    )
    return write_table(sessions.filter(F.col("flagged") > 0), os.path.join(run_folder(spark, "live_attack_sessions"), "sessions"))


def explain_live_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Which parts of each suspected attack in production traffic raised or lowered its score, written as a table."""
    run = det.fitted_run(spark, folder)
    parts = explain_alerts(PipelineModel.load(run.model_path), run.features.feature_names, live_requests_prepared(spark, folder))
    return write_table(parts, os.path.join(run_folder(spark, "explain_live_alerts"), "explanations"))


def new_live_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Text patterns that spread in production traffic but never occurred in the labelled log."""
    live = _distinct_requests(spark, folder, "live_requests", "logged_at")
    return new_patterns(live, _distinct_requests(spark, folder, "http_requests"), "logged_at")


def live_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each lexical feature of production traffic has moved from the labelled log."""
    log, live = (with_features(_distinct_requests(spark, folder, t)) for t in ("http_requests", "live_requests"))
    return pr.feature_drift(log, live)


PREPARED_SCHEMA = "request_id bigint, method string, url string, body string, raw_request string, y int"


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared rows written as headed CSV files and read back unchanged."""
    prepared = cut_lineage(_prepared(spark, folder))
    path = os.path.join(run_folder(spark, "csv_export"), "prepared.csv")
    write_csv(prepared, path)
    return read_csv(spark, path, PREPARED_SCHEMA)
