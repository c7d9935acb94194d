"""The training-data operators on small made-up rows, against brute force, round trips and held-out texts."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reqsift.llm import url_filter
from reqsift.llm.fingerprints import fingerprint, likeness
from reqsift.llm.language import fit_languages, language_of
from reqsift.llm.mixing import OTHER, leaf_budgets, mix_sources
from reqsift.llm.near_duplicates import near_duplicates
from reqsift.llm.near_vectors import near_vectors
from reqsift.llm.neighbours import with_next
from reqsift.llm.packing import pack_documents
from reqsift.llm.personal_data import fit_field, pattern_spans, personal_spans
from reqsift.llm.sharding import place_groups, shard_documents
from reqsift.llm.token_files import read_token_files, write_token_files
from reqsift.llm.token_ids import encoder, tokenizer_path
from reqsift.llm.url_filter import Rule, judge_urls

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def texts(n=60, seed=1):
    """Made-up texts with near copies, exact copies and odd rows."""
    rng = random.Random(seed)
    out = [None, "", "  \n", "one", "one", "One two three", "x" * 5000, "a b c d e", "A b C d e\tf"]
    for _ in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        out.append(" ".join(words))
        for _ in range(rng.randint(0, 2)):
            near = list(words)
            near[rng.randrange(len(near))] = "other"
            out.append(" ".join(near) + rng.choice(["", " end", "\n"]))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, n_tokens long").repartition(5)


def shingles(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split() if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base[:8] + 0.05 * rng.standard_normal((8, 16)), base[:3]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [])]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [got[i]["n_links"] for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(vectors))] == near.argmax(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(100, 105))


def test_fingerprint_likeness_follows_similarity(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
    half = words[:1000] + [f"v{i}" for i in range(1000)]
    rows = [(" ".join(words), " ".join(half)), (" ".join(words), " ".join(words)), (None, ""), ("one", "two")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert abs(got[0] - 1 / 3) < 0.17 and got[1:] == [1.0, 1.0, 0.0]


def test_repeated_lines_count_by_their_weight(spark):
    rng = random.Random(6)

    def weights(text):
        words = text.split()
        return {t: 1 + math.log(n) for t, n in Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)).items()}

    rows, exact = [], []
    for _ in range(20):
        line = [f"w{rng.randrange(10**6)}" for _ in range(12)] * 500
        a, b = (" ".join(line + [f"v{rng.randrange(10**9)}" for _ in range(50)]) for _ in range(2))
        rows.append((a, b))
        x, y = weights(a), weights(b)
        exact.append(sum(min(x.get(t, 0), y.get(t, 0)) for t in x | y) / sum(max(x.get(t, 0), y.get(t, 0)) for t in x | y))
    pairs = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert abs(np.mean(got) - np.mean(exact)) < 0.05


def test_next_row_wraps_around(spark):
    ids = [5, 9, 2, 7, -4]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, text string")
    got = {r["id"]: r["after"] for r in with_next(rows, "id", {"after": "text"}, tie="text").collect()}
    assert got == {9: "7", 7: "5", 5: "2", 2: "-4", -4: "9"}


def test_token_files_round_trip(spark, docs, scratch):
    path, tokenizer = os.path.join(scratch, "ids"), tokenizer_path("byte_bpe_50k.json")
    write_token_files(docs, path, tokenizer, 2)
    whole = encoder(tokenizer).tokenizer
    at = 0
    got = {r["doc_id"]: r for r in read_token_files(spark, path).collect()}
    for row in sorted(docs.collect()):
        ids = whole.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        found = got[row["doc_id"]]
        assert (found["start"], found["n_tokens"], np.frombuffer(found["ids"], "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


def test_packed_pieces_rebuild_every_document(docs):
    tokenizer = tokenizer_path("word_bpe_49k.json")
    pieces = pack_documents(docs, tokenizer, 2, size=64, open_windows=4).collect()
    for row in docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == encoder(tokenizer).encode(row["text"], 2)
    lengths = []
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"]):
        end = 0
        for p in group:
            assert p["offset"] == end
            end += p["length"]
        lengths.append(end)
    assert max(lengths) == 64 and sum(n < 64 for n in lengths) == 1


def test_shards_have_equal_rows_and_whole_groups(docs):
    rows = shard_documents(docs, 7).collect()
    sizes = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert len(rows) == docs.count()


def test_equal_texts_share_a_shard_if_they_fit(spark):
    def spread(texts, shards):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = shard_documents(rows, shards).collect()
        slots = sorted((r["shard"], r["slot"]) for r in found)
        assert slots == [(s, i) for s in range(shards) for i in range(len(texts) // shards + (s < len(texts) % shards))]
        where = {}
        for r in found:
            where.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        return {t: len(s) for t, s in where.items()}

    assert set(spread([f"t{i // 2}" for i in range(400)], 10).values()) == {1}
    third = spread(["same"] * 400 + [f"t{i // 2}" for i in range(600)] + [f"s{i}" for i in range(200)], 40)
    assert third.pop("same") == 14 and set(third.values()) == {1}


def test_places_fill_every_quota():
    rng = random.Random(5)
    for _ in range(200):
        sizes = {rng.randint(1, 60): rng.randint(1, 30) for _ in range(rng.randint(1, 8))}
        total, shards = sum(n * k for n, k in sizes.items()), rng.randint(1, 12)
        quotas = [total // shards + (s < total % shards) for s in range(shards)]
        filled = [[] for _ in quotas]
        for size, places in place_groups(sizes, quotas).items():
            assert [p[1] for p in places] + [size * sizes[size]] == [0] + [p[0] for p in places]
            for end, start, shard, slot in places:
                filled[shard] += range(slot, slot + end - start)
        assert [sorted(f) for f in filled] == [list(range(q)) for q in quotas]


def test_shortage_goes_to_siblings_first():
    limits = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    assert leaf_budgets(limits, [{}, {}], 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    assert leaf_budgets({("a", "x"): 10, ("b", "x"): 100}, [{}, {}], 100) == {("a", "x"): 10, ("b", "x"): 90}


def test_parts_without_weight_take_no_budget():
    limits = {("a", "en"): 10, ("a", "none"): 90, ("b", "en"): 100}
    assert leaf_budgets(limits, [{}, {"en": 1.0}], 100) == {("a", "en"): 10, ("a", "none"): 0, ("b", "en"): 90}
    limits = {("en",): 100, ("none",): 30, ("it",): 10}
    assert leaf_budgets(limits, [{"en": 0.8, OTHER: 0.2}], 100) == pytest.approx({("en",): 80, ("none",): 15, ("it",): 5})


def test_mix_reaches_weights_and_repeats(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, ["source"], {}, share=0.5, most_epochs=3).groupBy("source").agg(F.sum("n_tokens").alias("n"))
    assert {r["source"]: r["n"] for r in mixed.collect()} == {"big": 1000, "small": 1000}


def test_pipeline_mix_keeps_every_document(spark):
    rows = [(i, "w " * 10, "en", f"src{i % 20 if i < 200 else 1}", 20) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").groupBy("doc_id", "source").count().collect()
    assert {r["doc_id"] for r in mixed} == set(range(400))
    assert sum(r["count"] for r in mixed) in range(500, 520) and all(r["count"] == 1 for r in mixed if r["source"] == "src1")


def test_language_of_held_out_texts(spark):
    made = {"aa": "lorem ipsum dolor", "bb": "quick brown foxes", "cc": "ждали белый снег"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(made[k].split(), k=12)), k) for i, k in enumerate(list(made) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = fit_languages(docs.where("doc_id < 30"))
    got = docs.where("doc_id >= 30").select("lang", language_of(F.col("text"), trees)["lang"].alias("found")).collect()
    assert all(r["lang"] == r["found"] for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r[0] for r in odd.select(language_of(F.col("text"), trees)["lang"]).collect()} == {"und"}


def test_personal_data_keeps_patterns_and_adds_by_form(spark):
    # Addresses and numbers are made up for this test.
    rows = [(i, f"write to user{i}@mail.example.com or call +1 (555) 010-{1000 + i} today") for i in range(40)]
    rows += [(50 + i, f"paid with 4111 1111 1111 1111 in room {i}") for i in range(20)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", "text", personal_spans(F.col("text"), fit_field(docs)).alias("spans")).collect()
    for r in found:
        assert {(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["by_pattern"]} == set(pattern_spans(r["text"] or "")[0])


def test_longest_rule_decides_and_hosts_are_cut_out(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]
    urls = ["http://A.Example.NET/en/x?q", "http://example.net/de", "ftp://other.net/#a", "nothing", None, "http://x.org?u=/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de", "net/", "block") and got[2] == ("other.net", "/", "net/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None) and got[5][:3] == ("x.org", "", None)


def test_url_models_learn_from_every_ruled_url(spark, monkeypatch):
    """Addresses made up for the test."""
    rules = [Rule("block", "net", "/"), Rule("allow", "org", "/")]
    urls = [f"http://s{i}.net/x" for i in range(40)] + [f"http://s{i}.org/x" for i in range(40)]
    learned = []
    fit = url_filter.fit_url_models
    monkeypatch.setattr(url_filter, "fit_url_models", lambda counted: learned.append(counted) or fit(counted))
    pages = spark.createDataFrame(list(enumerate([*urls, "http://s1.com/x"])), "page_id long, url string")
    judge_urls(pages, rules).collect()
    ends = [c.where("gram like '%$'").agg(F.sum("yes"), F.sum("no")).first() for c in learned]
    assert tuple(ends[-1]) == (40, 40)  # every URL has one end
    assert tuple(map(sum, zip(*ends[:-1]))) == (40, 40)  # each half is scored by the other


def test_middle_scores_weigh_every_url(spark):
    rows = [(True, 0.5)] * 3 + [(True, 2.0)] * 2 + [(False, -1.0), (False, -3.0)]
    assert url_filter.middle_scores(spark.createDataFrame(rows, "accepted boolean, score double")) == {True: 0.5, False: -2.0}
