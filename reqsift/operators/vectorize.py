"""TF-IDF of character n-grams, method one-hot, max-abs scaling and the design matrix.

Two representations of the same fitted transform:

* long form tables (``request_id, gram, count``, ``request_id, position, value``)
  built from joins and aggregations, for inspection and SQL checks;
* a persistable MLlib ``PipelineModel`` (``SQLTransformer`` for the grams and
  lexical features, ``CountVectorizerModel``, ``ElementwiseProduct``,
  ``Normalizer``, method indicator columns,
  ``VectorAssembler``) for training and scoring.

Gram volume is about three grams per character, so the gram rows are never
shuffled: grams are counted where their request lies (:mod:`reqsift.operators.gram_counts`), and only partial per-gram
aggregates cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsift.functions.lexical import FEATURE_NAMES, feature_expressions
from reqsift.functions.ngrams import grams_sql, symbols_sql
from reqsift.functions.text import sql_string
from reqsift.operators.gram_counts import gram_vectors, request_grams, spread
from reqsift.operators.ranking import ordered_scan


def grams_column(analyzer: str = "char_wb", ngram_range=(3, 5), text: str = "raw_request"):
    return F.expr(grams_sql(text, analyzer, tuple(ngram_range)))


def gram_counts(df: DataFrame, analyzer: str = "char_wb", ngram_range=(3, 5), extra: tuple[str, ...] = ()) -> DataFrame:
    """Long form ``request_id, *extra, gram, count``: how often each gram was emitted per request. ``df`` has one row per request."""
    rows = spread(df.select("request_id", *extra, F.expr(symbols_sql("raw_request", analyzer)).alias("_text")))
    return request_grams(rows, "_text", analyzer, tuple(ngram_range))


def first_code_points(col: str) -> F.Column:
    """A bucket monotone in code-point order: the first two code points of the string."""
    second = F.coalesce(F.ascii(F.substring(col, 2, 1)), F.lit(0)).cast("long")
    return F.ascii(col).cast("long") * F.lit(1114112) + second


def select_vocabulary(stats: DataFrame, min_df: int = 10, max_features: int | None = 300, by: tuple[str, ...] = ()) -> DataFrame:
    """Grams with ``df >= min_df``, then the ``max_features`` with the highest ``tf``.

    Ties at the cut go to the smaller gram. ``index`` numbers the kept grams in
    code-point order. With a cap, each group keeps at most ``max_features``
    rows (a group-limited window, trimmed before its shuffle); without one, the
    index is an exact distributed rank.
    """
    kept = stats.filter(F.col("df") >= min_df)
    if max_features is not None:
        top = Window.partitionBy(*by).orderBy(F.desc("tf"), "gram")
        kept = kept.withColumn("_r", F.row_number().over(top)).filter(F.col("_r") <= max_features).drop("_r")
        index = Window.partitionBy(*by).orderBy("gram")
        return kept.withColumn("index", (F.row_number().over(index) - 1).cast("int")).select(*by, "gram", "index", "df", "tf")
    bucketed = kept.withColumn("_b", first_code_points("gram"))
    ranked = ordered_scan(bucketed, list(by), "_b", [F.col("gram")], rank="index")
    return ranked.select(*by, "gram", F.col("index").cast("int"), "df", "tf")


def idf_value(n_docs, df_col):
    """Smoothed inverse document frequency ``ln((1 + n) / (1 + df)) + 1``."""
    return F.log((F.lit(n_docs) + 1.0) / (df_col + 1.0)) + 1.0


def method_categories(df: DataFrame) -> list[str]:
    """Distinct prepared methods, sorted by code point (one row per method reaches the driver)."""
    return sorted(r["method"] for r in df.select("method").distinct().collect())


def one_hot_long(df: DataFrame, categories: list[str], offset: int = 0) -> DataFrame:
    """``request_id, index, feature`` for requests whose method is a fitted category."""
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(m, i) for i, m in enumerate(categories)], "method string, index int"
    )
    small = F.broadcast(table) if len(categories) <= 100_000 else table
    return df.join(small, "method").select(
        "request_id", (F.col("index") + offset).cast("int").alias("index"),
        F.concat(F.lit("categorical__method_"), F.col("method")).alias("feature"),
    )


def max_abs(features: DataFrame, names=FEATURE_NAMES) -> dict[str, float]:
    """Largest absolute value of each feature over ``features`` (0 replaced by 1)."""
    row = features.agg(*[F.max(F.abs(F.col(n))).alias(n) for n in names]).collect()[0]
    return {n: (float(row[n]) if row[n] not in (None, 0) else 1.0) for n in names}


def max_abs_scale(features: DataFrame, scale: dict[str, float], names=FEATURE_NAMES) -> DataFrame:
    return features.select("request_id", *[(F.col(n) / F.lit(scale[n])).cast("double").alias(n) for n in names])


@dataclass
class FittedFeatures:
    """Everything fitted for one design matrix."""

    vocabulary: list[str]
    idf: list[float]
    categories: list[str]
    n_docs: int
    numeric_scale: list[float] | None = None
    analyzer: str = "char_wb"
    ngram_range: tuple[int, int] = (3, 5)

    @property
    def feature_names(self) -> list[str]:
        names = []
        if self.numeric_scale is not None:
            names += [f"numeric__{n}" for n in FEATURE_NAMES]
        names += [f"tfidf__{g}" for g in self.vocabulary]
        names += [f"categorical__method_{m}" for m in self.categories]
        return names


def grams_statement(analyzer: str, ngram_range: tuple[int, int]) -> str:
    return f"SELECT *, {grams_sql('raw_request', analyzer, ngram_range)} AS _grams FROM __THIS__"


def text_stages(vocabulary: list[str], analyzer: str, ngram_range: tuple[int, int], lexical: bool) -> list:
    """Stages that read the request text: gram counts in ``_tf`` and, if ``lexical``, the features in ``_numeric``."""
    stages = [
        SQLTransformer(statement=grams_statement(analyzer, ngram_range)),
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_grams", outputCol="_tf"),
    ]
    if lexical:
        cols = ", ".join(f"CAST({sql} AS DOUBLE) AS _num_{n}" for n, sql in feature_expressions().items())
        stages.append(SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__"))
        stages.append(VectorAssembler(inputCols=[f"_num_{n}" for n in FEATURE_NAMES], outputCol="_numeric"))
    return stages


def fitted_stages(ff: FittedFeatures) -> list:
    """Stages from ``_tf``, ``_numeric`` and ``method`` to ``features``.

    The method block is one indicator column per fitted category, so a method
    unseen in fitting is all zeros. The last position is a constant 1.0, which
    carries the penalised intercept.
    """
    stages = [
        ElementwiseProduct(scalingVec=Vectors.dense(ff.idf), inputCol="_tf", outputCol="_tfidf_raw"),
        Normalizer(p=2.0, inputCol="_tfidf_raw", outputCol="_tfidf"),
        VectorSizeHint(inputCol="_tfidf", size=len(ff.vocabulary)),
    ]
    blocks = ["_tfidf"]
    if ff.numeric_scale is not None:
        inverse = [1.0 / s for s in ff.numeric_scale]
        stages.append(ElementwiseProduct(scalingVec=Vectors.dense(inverse), inputCol="_numeric", outputCol="_numeric_scaled"))
        stages.append(VectorSizeHint(inputCol="_numeric_scaled", size=len(FEATURE_NAMES)))
        blocks.insert(0, "_numeric_scaled")
    extra = [f"IF(method = {sql_string(m)}, 1D, 0D) AS _method_{i}" for i, m in enumerate(ff.categories)]
    stages.append(SQLTransformer(statement=f"SELECT *, {', '.join([*extra, '1D AS _bias'])} FROM __THIS__"))
    blocks += [*[f"_method_{i}" for i in range(len(ff.categories))], "_bias"]
    return [*stages, VectorAssembler(inputCols=blocks, outputCol="features")]


def feature_pipeline(ff: FittedFeatures) -> PipelineModel:
    """The fitted transform as a persistable ``PipelineModel`` producing ``features``.

    Needs ``method`` and ``raw_request`` (and ``url``, ``body`` for the lexical features).
    """
    lexical = ff.numeric_scale is not None
    return PipelineModel(text_stages(ff.vocabulary, ff.analyzer, ff.ngram_range, lexical) + fitted_stages(ff))


def transform(model: Transformer, df: DataFrame) -> DataFrame:
    """``model.transform(df)``, but for the column ``_grams``, where the model begins with grams within words.

    Spelling out every gram of a request takes most of a detector's time. Here only the grams
    that the model knows are looked up, in Python tasks; the model's other stages run as they are.
    """
    stages = model.stages if isinstance(model, PipelineModel) else []
    if len(stages) < 2 or not isinstance(stages[0], SQLTransformer) or stages[0].getStatement() != grams_statement("char_wb", (3, 5)):
        return model.transform(df)
    counts = gram_vectors(df, F.lower("raw_request"), stages[1].vocabulary)
    return PipelineModel(stages[2:]).transform(df.withColumn(stages[1].getOutputCol(), counts))
