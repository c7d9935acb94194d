"""The lexical features of prepared requests as a DataFrame operator and a pipeline stage."""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.config import SPECIAL_CHARACTERS, SUSPICIOUS_KEYWORDS
from reqsift.functions.lexical import FEATURE_NAMES, feature_expressions, feature_select_sql


def with_features(
    df: DataFrame,
    special_characters=SPECIAL_CHARACTERS,
    suspicious_keywords=SUSPICIOUS_KEYWORDS,
    max_entropy_length: int = 2048,
) -> DataFrame:
    """Add the twelve feature columns; needs ``url``, ``body`` and ``raw_request``.

    ``raw_request`` is derived from ``url`` and ``body`` when it is absent.
    """
    missing = [c for c in ("url", "body") if c not in df.columns]
    if missing:
        raise ValueError(f"request features need columns url and body; missing {missing}")
    if "raw_request" not in df.columns:
        from reqsift.functions.text import py_strip

        df = df.withColumn("raw_request", F.expr(py_strip("concat(url, ' ', body)")))
    exprs = feature_expressions(
        special_characters=special_characters,
        suspicious_keywords=suspicious_keywords,
        max_entropy_length=max_entropy_length,
    )
    return df.select("*", *[F.expr(sql).alias(name) for name, sql in exprs.items()])


def request_features(prepared: DataFrame, **kwargs) -> DataFrame:
    """``request_id`` and the twelve features of each prepared request."""
    return with_features(prepared, **kwargs).select("request_id", *FEATURE_NAMES)


def feature_stage(**kwargs) -> SQLTransformer:
    """The features as a persistable pipeline stage (``SQLTransformer``)."""
    return SQLTransformer(statement=feature_select_sql("__THIS__", **kwargs))
