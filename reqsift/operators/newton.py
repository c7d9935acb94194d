"""Exact fit of the penalised logistic objective by Newton's method on Spark.

The design matrix has at most a few hundred columns (the vocabulary cap plus
the method categories), so each Newton step needs only a d x d Hessian. Every
iteration is one Spark job: each partition turns its rows into a dense NumPy
block (via Arrow, no per-row Python), computes its share of the loss, gradient
and Hessian, and the shares are combined with a tree reduction; the d x d
system is solved on the driver. This reaches the optimum to machine precision
in a handful of passes, where first-order solvers need hundreds.

Objective (the intercept, if any, is a column of ones penalised like the rest)::

    0.5 * |beta|^2 + C * sum_i s_i * (log(1 + exp(x_i . beta)) - y_i * x_i . beta)
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partials_fn(beta: np.ndarray):
    d = beta.shape[0]

    def partials(batches):
        loss = 0.0
        grad = np.zeros(d)
        hess = np.zeros((d, d))
        rows = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            s = batch.column(2).to_numpy(zero_copy_only=False)
            z = x @ beta
            p = np.exp(-np.logaddexp(0.0, -z))
            loss += float(np.sum(s * (np.logaddexp(0.0, z) - y * z)))
            grad += x.T @ (s * (p - y))
            hess += (x * (s * p * (1.0 - p))[:, None]).T @ x
            rows += batch.num_rows
        blob = np.concatenate([[loss, rows], grad, hess.ravel()]).tobytes()
        yield pa.RecordBatch.from_pydict({"blob": [blob]}, schema=pa.schema([("blob", pa.binary())]))

    return partials


def _evaluate(design: DataFrame, beta: np.ndarray, depth: int = 2):
    d = beta.shape[0]
    parts = design.mapInArrow(_partials_fn(beta), "blob binary")
    total = parts.rdd.map(lambda r: np.frombuffer(r["blob"], dtype=np.float64)).treeReduce(np.add, depth=depth)
    loss = total[0]
    grad = total[2 : 2 + d]
    hess = total[2 + d :].reshape(d, d)
    return loss, grad, hess


def newton_logistic(
    design: DataFrame,
    c: float,
    size: int,
    beta0: np.ndarray | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> tuple[np.ndarray, int]:
    """Minimise the objective over ``design`` (columns ``x`` array<double>, ``y``, ``w``).

    Damped Newton: a step that does not lower the objective is halved. Raises
    ``RuntimeError`` if ``max_iter`` steps do not reach the minimum.
    Returns the coefficients and the number of passes over the data.
    """
    beta = np.zeros(size) if beta0 is None else np.asarray(beta0, dtype=float).copy()
    loss, grad, hess = _evaluate(design, beta)
    objective = 0.5 * beta @ beta + c * loss
    passes = 1
    for _ in range(max_iter):
        g = beta + c * grad
        h = np.eye(size) + c * hess
        step = np.linalg.solve(h, g)
        t = 1.0
        while True:
            candidate = beta - t * step
            c_loss, c_grad, c_hess = _evaluate(design, candidate)
            passes += 1
            c_obj = 0.5 * candidate @ candidate + c * c_loss
            if c_obj <= objective + 1e-12 * max(1.0, abs(objective)) :
                break
            if t < 1e-8:
                if np.max(np.abs(g)) <= 1e-6 * max(1.0, abs(objective)):
                    return beta, passes  # the minimum, as far as sums of this size can tell
                raise RuntimeError("the logistic fit found no step that lowers its objective")
            t /= 2.0
        beta, loss, grad, hess, objective = candidate, c_loss, c_grad, c_hess, c_obj
        if np.max(np.abs(t * step)) <= tol * max(1.0, np.max(np.abs(beta))):
            return beta, passes
    raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")


def design_arrays(vectors: DataFrame, weight: F.Column, features: str = "features") -> DataFrame:
    """``x`` (dense array of the feature vector), ``y`` and ``w`` as doubles, cached."""
    return vectors.select(
        vector_to_array(F.col(features)).alias("x"),
        F.col("y").cast("double").alias("y"),
        weight.cast("double").alias("w"),
    ).cache()


def as_mllib_model(beta: np.ndarray, features: str = "features") -> LogisticRegressionModel:
    """Wrap fitted coefficients as an MLlib ``LogisticRegressionModel`` (intercept 0,
    the bias being the last feature), so scoring and persistence stay in the JVM."""
    from pyspark.ml.common import _py2java

    sc = SparkContext.getOrCreate()  # also from a thread that has no active session
    jvm = sc._jvm
    jcoef = _py2java(sc, Vectors.dense([float(v) for v in beta]))
    uid = jvm.org.apache.spark.ml.util.Identifiable.randomUID("logreg")
    jmodel = jvm.org.apache.spark.ml.classification.LogisticRegressionModel(uid, jcoef, 0.0)
    model = LogisticRegressionModel(jmodel)
    model._transfer_params_from_java()
    return model.setFeaturesCol(features).setPredictionCol("_prediction").setProbabilityCol("_probability").setRawPredictionCol("_raw")
