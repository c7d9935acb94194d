"""Dealing documents out to shards of equal size with equal texts together.

Groups of equal texts are placed from the largest size to the smallest, each into
the shard with the most room, so that the single documents at the end fill every
shard up to its exact quota. Only how many groups have a size matters for that,
so the plan is made from those counts, however many groups there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.llm.ranks import with_rank
from reqsift.llm.tables import written

ROW_BYTES = 16

Place = tuple[int, int, int, int]


def _quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _whole_groups(size: int, groups: int, room: list[int]) -> list[int]:
    """How many of ``groups`` groups of ``size`` rows go whole to each shard, so that the room left is as even as can be."""
    low, high = 0, max(room)  # the room that is left: at ``low`` all groups fit, or nothing more is to be had
    while low < high:
        level = (low + high + 1) // 2
        if sum(max(0, r - level) // size for r in room) >= groups:
            low = level
        else:
            high = level - 1
    taken = [max(0, r - low - 1) // size for r in room]
    heap = [(taken[s] * size - r, s) for s, r in enumerate(room)]
    heapq.heapify(heap)
    for _ in range(groups - sum(taken)):
        left, s = heap[0]
        if -left < size:
            break
        taken[s] += 1
        heapq.heapreplace(heap, (left + size, s))
    return taken


def place_groups(sizes: dict[int, int], quotas: list[int]) -> dict[int, list[Place]]:
    """Where the rows of all groups of a size go, for ``sizes`` (size: number of groups) that fill the ``quotas``.

    With the rows of one size numbered group by group, a place (end, start, shard, slot)
    takes those from ``start`` to before ``end`` to the slots of ``shard`` from ``slot``
    on. A group is split only if no shard has room for it when its turn comes; it then
    takes the shards with the most room, as few as will do.
    """
    room = list(quotas)
    places: dict[int, list[Place]] = {}
    for size in sorted(sizes, reverse=True):
        at, end = 0, size * sizes[size]
        places[size] = []

        def put(shard: int, rows: int) -> None:
            nonlocal at
            places[size].append((at + rows, at, shard, quotas[shard] - room[shard]))
            room[shard] -= rows
            at += rows

        for shard, groups in enumerate(_whole_groups(size, sizes[size], room)):
            if groups:
                put(shard, groups * size)
        while at < end:
            group_end = at + size
            while at < group_end:
                shard = max(range(len(room)), key=room.__getitem__)
                put(shard, min(room[shard], group_end - at))
    return places


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) a shard: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's bytes plus 16; a null text counts as an empty one, and
    all empty texts are equal. ``slot`` numbers a shard's rows from 0 without gaps,
    and numbers of rows differ by one at most.
    """
    text = F.coalesce("text", F.lit(""))
    light = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("team"),
        F.xxhash64(F.lit(1), "doc_id", text).alias("draw"),
    )
    light = written(light, "shard-rows")
    teams = written(light.groupBy("team").agg(F.count(F.lit(1)).alias("members")), "shard-teams")
    sizes = {r["members"]: r["n"] for r in teams.groupBy("members").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(size * n for size, n in sizes.items())
    plan = [(size, places) for size, places in place_groups(sizes, _quotas(total, shards)).items()]
    schema = "members long, places array<struct<end: long, start: long, shard: int, slot: long>>"
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))  # one row per size of group

    # Rows of one size of group, numbered group by group.
    linked = with_rank(light.join(teams.where("members > 1"), "team"), ["team"], "draw", total, "member")
    turns = with_rank(teams.where("members > 1"), ["members"], "team", total, "turn").select("team", "turn")
    columns = ["doc_id", "size", "text_crc32", "members", "row"]
    grouped = linked.join(turns, "team").withColumn("row", F.col("turn") * F.col("members") + F.col("member"))
    single = light.join(teams.where("members > 1"), "team", "left_anti").withColumn("members", F.lit(1).cast("long"))
    single = with_rank(single, ["members"], "draw", total, "row")
    numbered = grouped.select(*columns).union(single.select(*columns)).join(plan, "members")
    place = F.get(F.filter("places", lambda p: F.col("row") < p["end"]), F.lit(0))
    found = numbered.withColumn("place", place)
    slot = F.col("place.slot") + F.col("row") - F.col("place.start")
    return found.select("doc_id", "size", "text_crc32", F.col("place.shard").alias("shard"), slot.alias("slot"))
