"""Filtering URLs by rules and by character language models, in Spark SQL functions only.

All URLs that a rule accepts or rejects teach two character models, one for each
side. Every character of another URL is then predicted from up to
``ORDER`` characters before it: from the longest run that the models know, with
each order smoothed towards the next shorter one. The mean difference of the two
log-probabilities per character is compared with a cut that is calibrated on
all rule-judged URLs: each half of them is scored by models of the other half.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.llm.tables import written

ORDER = 4
BROADCAST_GRAMS = 500_000  # a model table with more rows is joined by shuffle
SMOOTHING = 2.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first "://", up to a slash, question mark, hash or the end; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of ``rules`` that fits, as text like ``example.org/en/``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(str(r))) for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _characters(text: Column) -> Column:
    """Each character of a text with the ORDER characters before it, as arrays of one entry per position."""
    padded = F.concat(F.lit("^" * ORDER), text, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substr(padded, i, F.lit(ORDER + 1)))


def count_url_grams(judged: DataFrame) -> DataFrame:
    """From ``judged`` (address, accepted, half): how often each half's accepted and rejected URLs hold every gram.

    A gram is a character with the characters before it.
    """
    spelled = judged.select("half", "accepted", F.explode(_characters(F.col("address"))).alias("gram"))
    counted = spelled.groupBy("half", "gram").agg(
        F.sum(F.col("accepted").cast("long")).alias("yes"), F.sum((~F.col("accepted")).cast("long")).alias("no")
    )
    return written(counted, "url-grams")


def fit_url_models(counted: DataFrame) -> list[DataFrame]:
    """From :func:`count_url_grams`: for each order, the log-ratio of every gram.

    Order k is smoothed with order k - 1, so a rare gram leans on its shorter end.
    """
    tables: list[DataFrame] = []
    for order in range(ORDER + 1):
        grams = counted.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        before = F.substr(F.col("gram"), F.lit(1), F.lit(order))
        heads = grams.groupBy(before.alias("head")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        kept = grams.withColumn("head", before).join(heads, "head")
        if tables:
            shorter = tables[-1].select(F.col("gram").alias("tail"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
            kept = kept.withColumn("tail", F.right("gram", F.lit(order))).join(shorter, "tail", "left")
        else:
            kept = kept.withColumns({"q_yes": F.lit(1 / 256), "q_no": F.lit(1 / 256)})
        p = {
            side: (F.col(side) + SMOOTHING * F.coalesce(f"q_{side}", F.lit(1 / 256))) / (F.col(f"all_{side}") + SMOOTHING)
            for side in ("yes", "no")
        }
        # Written, so that an order's plan does not hold those of all shorter ones.
        tables.append(written(kept.select("gram", p["yes"].alias("p_yes"), p["no"].alias("p_no")), "url-model"))
    return [t.select(F.col("gram").alias(f"g{k}"), (F.log("p_yes") - F.log("p_no")).alias(f"d{k}")) for k, t in enumerate(tables)]


def with_score(urls: DataFrame, models: list[DataFrame], address: Column) -> DataFrame:
    """Add ``score``: the mean log-ratio per character of ``address``, above 0 where accepted URLs explain it better.

    Null where ``address`` is null. The row keeps all its columns; each row is spelled out and summed up within its own task before any shuffle.
    """
    columns = urls.columns
    spelled = urls.withColumn("_row", F.monotonically_increasing_id()).withColumn("_gram", F.explode_outer(_characters(address)))
    for k, table in enumerate(models):
        table = F.broadcast(table) if table.count() <= BROADCAST_GRAMS else table
        spelled = spelled.join(table, F.right("_gram", F.lit(k + 1)) == F.col(f"g{k}"), "left").drop(f"g{k}")
    ratio = F.coalesce(*[F.col(f"d{k}") for k in reversed(range(len(models)))], F.lit(0.0))
    found = spelled.select("_row", *columns, F.when(F.col("_gram").isNotNull(), ratio).alias("_ratio"))
    return found.groupBy("_row", *columns).agg(F.avg("_ratio").alias("score")).drop("_row")


def middle_scores(scored: DataFrame) -> dict[bool, float]:
    """The median ``score`` of accepted and of rejected URLs, to four decimals, from counts per rounded score."""
    bins = scored.groupBy("accepted", F.round("score", 4).alias("score")).agg(F.count(F.lit(1)).alias("n"))
    return {r["accepted"]: r["m"] for r in bins.groupBy("accepted").agg(F.percentile("score", 0.5, F.col("n")).alias("m")).collect()}


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every URL of ``pages`` (page_id, url): page_id, host, path, rule, verdict, score.

    The longest fitting rule decides; otherwise the models do, and ``score`` says
    how clearly. A URL without a host is blocked. If the rules leave one side
    without examples there is nothing to compare, and the rest is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowing = [str(r) for r in rules if r.verdict == "allow"]
    accepted = F.col("rule").isin(allowing)
    address = F.concat("host", "path")

    half = F.pmod(F.xxhash64("address"), F.lit(2))  # equal addresses share a half
    judged = ruled.where("rule is not null").select(accepted.alias("accepted"), address.alias("address")).withColumn("half", half)
    sides = judged.select("accepted").distinct().count()
    out = ["page_id", "host", "path", "rule"]
    by_rule = F.when(accepted, "allow").when(F.col("rule").isNotNull(), "block")
    if sides < 2:
        verdict = F.coalesce(by_rule, F.when(F.col("host") == "", "block").otherwise("allow"))
        return ruled.select(*out, verdict.alias("verdict"), F.lit(None).cast("double").alias("score"))

    counted = count_url_grams(judged)
    unseen = [with_score(judged.where(F.col("half") == h), fit_url_models(counted.where(F.col("half") != h)), F.col("address")) for h in (0, 1)]
    middle = middle_scores(unseen[0].unionByName(unseen[1]))
    cut = (middle[True] + middle[False]) / 2
    models = fit_url_models(counted)

    scored = with_score(ruled, models, F.when(F.col("rule").isNull() & (F.col("host") != ""), address))
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return scored.select(*out, verdict.alias("verdict"), "score")
