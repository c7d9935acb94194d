"""Phrases, ranked search and prefix token counts on small made-up texts, against plain recounts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reqsift.llm.collocations import CUT_SCORE, collocations
from reqsift.llm.prefix_tokens import chars_within, prefix_counts, tokens_of_prefix
from reqsift.llm.queries import benchmark_matches, phrase_collocations, token_counts
from reqsift.llm.search import search
from reqsift.llm.token_ids import tokenizer_path

PIECES = ["New", "york", "new", "the", "of", "Ünion", "a\tb", "x.", "end,", "!", "\n", "time", "1999", "états", "—", " ", "  ", "漢字", "\r\n"]


def made_up(n, seed, longest=60):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(PIECES, weights=range(len(PIECES), 0, -1), k=rng.randint(0, longest))) for _ in range(n)]
    return [None, "", " ", "...", *texts, *texts[:5]]


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_collocations(rows, least, top):
    found = []
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least}
        scored = []
        for p, a in often.items():
            inside = (b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if len(p) == 1 or any(100 * b >= 80 * a for b in inside):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("heavy", [1 << 24, 20])
def test_collocations_equal_a_plain_recount(spark, heavy):
    rng = random.Random(7)
    rows = [(rng.choice(["en", "fr", None]), t, "clash") for t in made_up(150, 8)]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, least=6, top=40, heavy=heavy).collect())
    assert got == plain_collocations([r[:2] for r in rows], 6, 40) and len(got) > 60


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    counts = [(3 * 10**18 + 1, 4 * 10**18, 3 * 10**18 + 7), (30, 31, 32)]
    got = [r[0] for r in spark.createDataFrame(counts, "a long, l long, r long").selectExpr(CUT_SCORE).collect()]
    assert got == [2_000_000 * a // (left + right) for a, left, right in counts]


def plain_terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower(text))


def plain_search(docs, queries, top=20):
    terms = {i: plain_terms(t) for i, t in docs}
    n, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    df = Counter(t for own in terms.values() for t in set(own))
    found = []
    for q, text in queries:
        scores = []
        for i, own in terms.items():
            tf, m = Counter(own), 75 + 25 * len(own) * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in plain_terms(text)}
            scores.append((-sum(weight[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in plain_terms(text)), i))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return sorted(found)


@pytest.mark.parametrize("per_pass", [2000, 3])
def test_search_equals_a_plain_ranking(spark, per_pass):
    docs = [(i, t, -i) for i, t in enumerate(made_up(200, 9))]
    queries = [(i, t, "clash") for i, t in enumerate(made_up(12, 10, 12))] + [(100, "the the the absent", ""), (101, "absent", "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, rank int").repartition(5)
    asked = spark.createDataFrame(queries + queries[5:7], "item_id long, text string, doc_id string")
    got = sorted(tuple(r) for r in search(frame, asked, "item_id", per_pass=per_pass).collect())
    assert got == plain_search([r[:2] for r in docs], [r[:2] for r in queries]) and len(got) > 150


def test_counts_of_all_prefixes_are_the_tokenizers_own(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = [*made_up(60, 11, 15), "x" * 300, "ab" * 200, "=====-----", "▁ ▁▁a", "<s> </s> <unk><0x0A>", "\x00\t", "😀 日本語テキスト"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    counted = prefix_counts(docs, path).cache()
    for r in counted.collect():
        text = texts[r["doc_id"]] or ""
        expected = [len(e) for e in model.encode([text[:n] for n in range(1, len(text) + 1)])]
        assert (r["counts"], r["n_bytes"], r["n_tokens"]) == (expected, len(text.encode()), len(model.encode(text)))
    asked = counted.select("counts", tokens_of_prefix(counted["counts"], 7).alias("cut"), chars_within(counted["counts"], 9).alias("fit"))
    for counts, cut, fit in asked.collect():
        assert cut == (counts[: 7] or [0])[-1]
        assert fit == max((n for n, c in enumerate(counts, 1) if c <= 9), default=0)


def test_queries_on_written_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(i, "the end of time " * 900, "en") for i in range(3)] + [(9, None, None)], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "end of the line")], "item_id long, text string")
    for name, rows in (("full", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        items.write.parquet(f"{scratch}/{name}/benchmark.parquet")
    counts = {r["doc_id"]: r for r in token_counts(spark, f"{scratch}/full").collect()}
    assert counts[9][1:] == (0, 0, False, 0)
    assert counts[0]["over_limit"] == (counts[0]["n_tokens"] > 4096) and counts[0]["n_bytes"] == 14400
    assert [r["rank"] for r in phrase_collocations(spark, f"{scratch}/full").collect()] == [1, 2, 3, 4]
    assert [(r["rank"], r["doc_id"]) for r in benchmark_matches(spark, f"{scratch}/full").orderBy("rank").collect()] == [(1, 0), (2, 1), (3, 2)]
    for query in (token_counts, phrase_collocations, benchmark_matches):
        assert query(spark, f"{scratch}/empty").collect() == []
