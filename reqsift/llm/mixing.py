"""Mixing a corpus to target weights over a tree of its parts.

A budget of tokens flows down the tree, at each node in proportion to its
children's weights. A child that cannot use its part, since its documents may
only be repeated so often, leaves the shortage to its siblings; only what all of
them cannot take goes to their parent's siblings. Where every document has to be
used, the weights only decide which parts repeat. Each leaf then gives whole
epochs of its documents and the token prefix of one more, in an order drawn anew
for every epoch.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.llm.ranks import with_rank

Path = tuple[str, ...]
OTHER = None  # stands in a level's weights for all names that are not listed


def share_out(budget: float, weights: list[float], limits: list[float], least: list[float] | None = None) -> list[float]:
    """Split ``budget`` by ``weights`` with every part between its ``least`` and its limit; the others share what that leaves or takes."""
    least = least or [0.0] * len(weights)

    def parts(unit: float) -> list[float]:
        return [min(most, max(low, unit * w)) for w, low, most in zip(weights, least, limits)]

    # Between two marks, the same parts grow, each with its weight.
    marks = sorted({0.0} | {bound / w for w, *bounds in zip(weights, least, limits) if w > 0 for bound in bounds})
    unit = marks[max(0, bisect_right(marks, budget, key=lambda m: sum(parts(m))) - 1)]
    growing = sum(w for w, low, most in zip(weights, least, limits) if w > 0 and low / w <= unit < most / w)
    return parts(unit + max(0.0, budget - sum(parts(unit))) / growing if growing else unit)


def leaf_budgets(
    limits: dict[Path, float], weights: list[dict[str | None, float]], budget: float, least: dict[Path, float] | None = None
) -> dict[Path, float]:
    """The tokens that each leaf gives, for a tree whose leaves can give at most ``limits``.

    Every leaf gives its ``least`` before weights count, even if the budget is smaller than their sum.

    ``weights[k]`` weighs the names at level k; each counts 1 if the level has
    no weights at all. The names without a weight share that of ``OTHER`` by their
    limits, or count 0 without one. What a weight of 0 shuts out gives no more than its
    ``least``, and its parents' limits do not count on more.
    """
    below: dict[Path, dict[Path, None]] = defaultdict(dict)
    most: dict[Path, float] = defaultdict(float)
    floor: dict[Path, float] = defaultdict(float)
    for leaf, limit in limits.items():
        if any(table and not table.get(name, table.get(OTHER, 0.0)) for name, table in zip(leaf, weights)):
            limit = least[leaf] if least else 0.0
        for k in range(len(leaf) + 1):
            most[leaf[:k]] += limit
            floor[leaf[:k]] += least[leaf] if least else 0.0
            if k:
                below[leaf[: k - 1]][leaf[:k]] = None
    given = {(): min(budget, most[()])}
    for level in range(len(weights)):
        table = weights[level]
        for node in [n for n in given if len(n) == level]:
            children = list(below[node])
            others = sum(most[c] for c in children if c[-1] not in table) or 1.0
            rest = table.get(OTHER, 0.0) / others
            shares = [table.get(c[-1], rest * most[c]) if table else 1.0 for c in children]
            parts = share_out(given[node], shares, [most[c] for c in children], [floor[c] for c in children])
            given.update(zip(children, parts))
    return {leaf: given.get(leaf, 0.0) for leaf in limits}


def word_count(text: Column) -> Column:
    """Words between spaces, at least 1: a token measure that needs no tokenizer."""
    return F.greatest(F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")), F.lit(1)).cast("long")


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str | None, float]],
    share: float,
    most_epochs: int = 4,
    least_epochs: int = 0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Select from ``docs`` (doc_id, text, the ``levels``) a mix with ``share`` times the tokens of the corpus.

    ``weights`` gives target weights by level and name; names of a level that is
    not in it weigh the same. Every document is used ``least_epochs`` times before
    the weights decide, and ``most_epochs`` times at most. Adds ``n_tokens`` and ``epoch`` (0 for a document's
    first use); a document that is used k times has k rows. A null name is a part
    of its own, called "none". The document on which a budget ends is still taken.
    Rows that share doc_id and text are taken or left together. The parts are held
    on the driver, so a level must name categories, not single documents.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in levels]
    counted = docs.withColumn("n_tokens", tokens if tokens is not None else word_count(F.col("text")))
    keyed = counted.withColumns({f"_part{k}": p for k, p in enumerate(parts)})
    names = [f"_part{k}" for k in range(len(parts))]
    text_id = F.xxhash64("doc_id", "text")
    sizes = keyed.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).collect()
    supply = {tuple(r[:-2]): r["tokens"] for r in sizes}
    budget = share * sum(supply.values())
    most, least = ({p: n * epochs for p, n in supply.items()} for epochs in (most_epochs, least_epochs))
    given = leaf_budgets(most, [weights.get(c, {}) for c in levels], budget, least)

    plan = [(*p, int(given[p] // n), float(given[p] % n)) for p, n in supply.items()]
    schema = ", ".join([*[f"{n} string" for n in names], "_whole int", "_rest double"])
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))  # one row per part

    # Where in its order a part's last epoch ends, from ids and token counts alone.
    planned = keyed.join(plan, names).withColumn("_order", F.xxhash64(text_id, F.lit(seed), "_whole"))
    light = planned.where("_rest >= 1").select(*names, "n_tokens", "_rest", "_order")
    ranked = with_rank(light, names, "_order", sum(r["n"] for r in sizes), "_before", sums="n_tokens")
    ends = ranked.where("_before < _rest").groupBy(*names).agg(F.max("_order").alias("_end"))
    chosen = planned.join(F.broadcast(ends), names, "left")
    times = F.col("_whole") + F.coalesce((F.col("_order") <= F.col("_end")).cast("int"), F.lit(0))
    used = chosen.withColumn("_times", times).where("_times > 0")
    epochs = F.explode(F.sequence(F.lit(0), F.col("_times") - 1))
    return used.withColumn("epoch", epochs).select(*[c for c in docs.columns if c not in ("n_tokens", "epoch")], "n_tokens", "epoch")
