"""Explaining the fitted detector: coefficients and the features that push hardest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsift.operators.evaluation import predict
from reqsift.operators.vectorize import transform


def coefficient_table(spark: SparkSession, names: list[str], coefficients, classes=(0, 1), attack_label: int = 1) -> DataFrame:
    """``position, feature, coefficient, abs_coefficient`` for every design position.

    ``coefficients`` are the attack-class weights (the model width, not the
    data, bounds their number). Fails if the model has no coefficients or the
    attack label is not one of its classes.
    """
    if coefficients is None or names is None:
        raise ValueError("the detector is not fitted")
    if attack_label not in classes:
        raise ValueError(f"attack label {attack_label!r} is not a class of the model {list(classes)}")
    if len(names) != len(coefficients):
        raise ValueError("feature names and coefficients differ in length")
    rows = [(i, n, float(c), abs(float(c))) for i, (n, c) in enumerate(zip(names, coefficients))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double, abs_coefficient double")


def top_coefficients(coefs: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` largest coefficients as 'attack', then the ``k`` smallest as 'benign'.

    Ties at a cut go to the earlier design position. Direction follows rank,
    not sign, so with fewer than 2k features one can appear under both.
    """
    attack = coefs.orderBy(F.desc("coefficient"), "position").limit(k).withColumn("direction", F.lit("attack"))
    benign = coefs.orderBy(F.asc("coefficient"), "position").limit(k).withColumn("direction", F.lit("benign"))
    return attack.unionByName(benign)


def top_coefficients_by_direction(top: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` strongest per direction from a top-coefficient table, ascending by coefficient.

    ``top`` needs ``feature``, ``coefficient`` and ``direction`` (and may carry
    ``_row``, its order as read; ties go to the earlier row).
    """
    missing = [c for c in ("feature", "coefficient", "direction") if c not in top.columns]
    if missing:
        raise ValueError(f"top coefficient table lacks columns {missing}")
    if "_row" not in top.columns:
        top = top.withColumn("_row", F.monotonically_increasing_id())
    strength = F.when(F.col("direction") == "attack", -F.col("coefficient")).otherwise(F.col("coefficient"))
    per_direction = Window.partitionBy("direction").orderBy(strength, "_row")
    kept = (
        top.filter(F.col("direction").isin("attack", "benign"))
        .withColumn("_k", F.row_number().over(per_direction))
        .filter(F.col("_k") <= k)
    )
    order = Window.partitionBy().orderBy("coefficient", "_row", "direction")
    return kept.select(
        "feature",
        "coefficient",
        "direction",
        F.initcap("direction").alias("direction_label"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def explain_alerts(model: PipelineModel, names: list[str], requests: DataFrame) -> DataFrame:
    """What each feature added to the score of every request that ``model`` takes for an attack.

    One row per request and non-zero feature: its ``contribution`` (value times
    coefficient, so above 0 it speaks for an attack), its ``rank`` from the highest
    contribution down, and the request's ``score``. A request's contributions and the
    model's intercept sum to the log-odds of its score. ``names`` are the model's features by position.
    """
    classifier = model.stages[-1]
    weights = [(i, name, float(classifier.coefficients[i])) for i, name in enumerate(names)]  # the intercept's place follows them
    known = F.broadcast(requests.sparkSession.createDataFrame(weights, "position int, feature string, coefficient double"))  # as long as the model
    scored = transform(model, requests).select(
        "request_id", vector_to_array("_probability")[1].alias("score"), F.unwrap_udt(classifier.getFeaturesCol()).alias("v")
    )
    places = F.coalesce("v.indices", F.sequence(F.lit(0), F.size("v.values") - 1))  # a dense vector lists no positions
    entries = scored.filter(predict(F.col("score")) == 1).select(
        "request_id", "score", F.inline(F.arrays_zip(places.alias("position"), F.col("v.values").alias("value")))
    ).toDF("request_id", "score", "position", "value")
    parts = entries.filter(F.col("value") != 0).join(known, "position")
    parts = parts.withColumn("contribution", F.col("value") * F.col("coefficient"))
    order = Window.partitionBy("request_id").orderBy(F.desc("contribution"), "feature")
    return parts.select("request_id", F.row_number().over(order).cast("int").alias("rank"), "feature", "contribution", "score")
