import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reqsift.operators import selection
from reqsift.operators.sampling import deal_twins, groups_to_take


@pytest.mark.parametrize("few", [1_024, 2])  # 2: keys share prefixes for several rounds
def test_cuts_take_exactly_the_wanted_rows(spark, monkeypatch, few):
    monkeypatch.setattr(selection, "FEW_KEYS", few)
    monkeypatch.setattr(selection, "PREFIX_BITS", 5)
    rng = random.Random(1)
    keys = {"a": list({rng.getrandbits(64) - (1 << 63) for _ in range(700)}), "b": [*range(-40, 40)], "c": [5]}
    df = spark.createDataFrame([(g, k) for g, ks in keys.items() for k in ks], "group string, key long")
    wanted = {"a": [0, 1, 350, 699, 700], "b": [0, 39, 40, 41], "c": [0, 1]}
    cuts = selection.key_cuts(df, wanted)
    for g, ns in wanted.items():
        assert [sum(c is None or k < c for k in keys[g]) for c in cuts[g]] == ns
    parts = Counter((r["group"], r["part"]) for r in selection.with_part(df, "group", "key", cuts).collect())
    assert parts["a", 1] == 1 and parts["a", 2] == 349 and parts["a", 3] == 349 and parts["a", 4] == 1 and ("a", 0) not in parts


def test_group_shares_even_out():
    kinds = {(3, 1): 7, (1, 2): 11, (40, 0): 3, (1, 0): 500, (0, 1): 300, (0, 5): 9}
    taken = groups_to_take(kinds, 0.2)
    for c in (0, 1):
        assert abs(sum(k[c] * n for k, n in taken.items()) - 0.2 * sum(k[c] * n for k, n in kinds.items())) <= 1
    assert groups_to_take({(4, 4): 1}, 0.2) == {(4, 4): 0}


def test_twins_share_a_part_and_labels_keep_their_shares(spark):
    rng = random.Random(4)
    rows = [(i, "GET", f"/item/{int(rng.paretovariate(0.7)) % 900}", int(rng.random() < 0.3)) for i in range(4_000)]
    df = spark.createDataFrame(rows, "request_id long, method string, raw_request string, y int")
    got = deal_twins(df, [0.2, *[0.16] * 5]).collect()
    again = {r["request_id"]: r["part"] for r in deal_twins(df.repartition(5), [0.2, *[0.16] * 5]).collect()}
    assert again == {r["request_id"]: r["part"] for r in got} and len(got) == 4_000
    parts = defaultdict(set)
    for r in got:
        parts[r["raw_request"]].add(r["part"])
    assert all(len(p) == 1 for p in parts.values())
    largest = max(Counter(r[2] for r in rows).values())
    labels, held_out = Counter(r[3] for r in rows), Counter(r["y"] for r in got if r["part"] == 0)
    assert all(abs(held_out[y] - 0.2 * n) <= 2 * largest for y, n in labels.items())
    assert deal_twins(df.filter(F.lit(False)), [0.5, 0.5]).count() == 0
