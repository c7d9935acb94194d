"""Cleaning the labelled request log.

Order matters and follows the data's meaning: repeated requests are dropped on
raw values first (dedup), then labels are parsed, unparsed labels are
quarantined, and the remaining rows are projected to the clean request table
that every feature and model uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.config import DEDUP_KEY
from reqsift.functions.labels import parse_label
from reqsift.functions.text import py_strip

PREPARED_COLUMNS = ("request_id", "method", "url", "body", "raw_request", "y")

# Raw columns the prepared table is built from; the rest of a request row is
# projected away before dedup so the scan reads only these.
PREPARE_INPUT = ("request_id", "method", "url", "content", "classification")


def dedup_requests(df: DataFrame, key=DEDUP_KEY, order=("received_at", "request_id")) -> DataFrame:
    """Keep the first row per ``key``, compared on raw values (null equals null).

    "First" is the smallest ``order`` tuple. It is one aggregation: each key
    keeps the minimum of ``struct(order..., row)``, which Spark combines
    map-side, so a key holding a large share of the rows costs no more than any
    other.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    kept = df.groupBy(*key).agg(first)
    return kept.select(
        *[F.col(f"_first.{c}").alias(c) if c not in key else F.col(c) for c in df.columns]
    )


def with_label(df: DataFrame, label_column: str = "classification", out: str = "y") -> DataFrame:
    """Add the parsed integer label ``out`` (null when unparsed)."""
    return df.withColumn(out, F.expr(parse_label(f"`{label_column}`")))


def normalize_labels(df: DataFrame, label_column: str = "classification") -> DataFrame:
    """One row per request id: raw classification and parsed label ``y``."""
    distinct = df.select("request_id", label_column).dropDuplicates(["request_id"])
    return with_label(distinct, label_column).select("request_id", label_column, "y")


def quarantine(labelled: DataFrame, label_column: str = "classification") -> DataFrame:
    """Rows whose label did not parse, with the reason: 'missing' or 'unparsed'."""
    reason = F.when(F.col(label_column).isNull(), "missing").otherwise("unparsed")
    return labelled.filter(F.col("y").isNull()).select(
        *[c for c in ("request_id", "row_id") if c in labelled.columns], label_column, reason.alias("reason")
    )


def normalized_method_sql(method: str = "method") -> str:
    """SQL for the prepared method: null gives 'UNKNOWN', else upper-cased then stripped."""
    return f"CASE WHEN `{method}` IS NULL THEN 'UNKNOWN' ELSE {py_strip(f'upper(`{method}`)')} END"


def prepared_columns(df: DataFrame, method="method", url="url", content="content", keep=("request_id",)) -> DataFrame:
    """Project a request row to ``*keep, method, url, body, raw_request`` (and ``y``, where there is one).

    method: null gives 'UNKNOWN', else Unicode upper-case then Python strip;
    url and body: null gives ''; raw_request: strip(url + ' ' + body).
    """
    method_sql = normalized_method_sql(method)
    url_sql = f"coalesce(`{url}`, '')"
    body_sql = f"coalesce(`{content}`, '')" if content in df.columns else "''"
    raw_sql = py_strip(f"concat({url_sql}, ' ', {body_sql})")
    cols = [F.col(c) for c in keep]
    cols += [
        F.expr(method_sql).alias("method"),
        F.expr(url_sql).alias("url"),
        F.expr(body_sql).alias("body"),
        F.expr(raw_sql).alias("raw_request"),
    ]
    if "y" in df.columns:
        cols.append(F.col("y"))
    return df.select(*cols)


def with_names(df: DataFrame, names) -> DataFrame:
    """Give columns that are spelled like one of ``names`` but for case (``URL``) that name."""
    spelled = {c.lower(): c for c in df.columns if [o.lower() for o in df.columns].count(c.lower()) == 1}
    wrong = {spelled[n.lower()]: n for n in names if n not in df.columns and n.lower() in spelled}
    return df.withColumnsRenamed(wrong)


def label_and_split(df: DataFrame, key=DEDUP_KEY, order=("received_at", "request_id"), dedup: bool = True, keep=PREPARE_INPUT):
    """Dedup then parse labels; returns ``(labelled, quarantined)``.

    Only ``keep``, the key and the order columns are carried (``keep=None``
    carries every column).
    """
    df = with_names(df, [*PREPARE_INPUT, *key, *order])
    for c in key:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    if keep is not None:
        wanted = list(dict.fromkeys([*keep, *key, *order]))
        df = df.select(*[c for c in wanted if c in df.columns])
    kept = dedup_requests(df, key, order) if dedup else df
    labelled = with_label(kept)
    return labelled, quarantine(labelled)


def prepare_requests(df: DataFrame, key=DEDUP_KEY, order=("received_at", "request_id"), dedup: bool = True) -> DataFrame:
    """The clean request table: dedup survivors with a parsed label, projected."""
    labelled, _ = label_and_split(df, key, order, dedup)
    return prepared_columns(labelled.filter(F.col("y").isNotNull()))


def validate_labels(df: DataFrame, key=DEDUP_KEY, order=("received_at", "request_id")) -> DataFrame:
    """Dedup survivors whose label cannot be parsed (empty means the labels are valid)."""
    _, rejected = label_and_split(df, key, order)
    return rejected


def require_valid_labels(rejected: DataFrame) -> None:
    """Strict mode: fail when any row was quarantined."""
    bad = rejected.limit(5).collect()
    if bad:
        sample = ", ".join(repr(r["classification"]) for r in bad)
        raise ValueError(f"labels could not be parsed, e.g. {sample}")


def label_conflicts(df: DataFrame) -> DataFrame:
    """Requests with the same method and text but both labels: ``benign_requests`` and ``attack_requests`` of each.

    Every request id counts once, repeated requests included.
    """
    rows = with_label(df.select(*PREPARE_INPUT).dropDuplicates(["request_id"]))
    same = prepared_columns(rows.filter(F.col("y").isin(0, 1))).groupBy("method", "raw_request")
    counts = same.agg(F.count_if(F.col("y") == 0).alias("benign_requests"), F.count_if(F.col("y") == 1).alias("attack_requests"))
    return counts.filter((F.col("benign_requests") > 0) & (F.col("attack_requests") > 0))


def label_spelling_audit(df: DataFrame, label_column: str = "classification") -> DataFrame:
    """Every raw spelling of the label with its parsed value and request count."""
    pairs = df.select("request_id", label_column).distinct()
    counts = pairs.groupBy(label_column).agg(F.count(F.lit(1)).alias("requests"))
    return with_label(counts, label_column).select(label_column, "y", "requests")
