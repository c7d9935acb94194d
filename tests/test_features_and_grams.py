import random
from collections import Counter

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqsift.functions.lexical import FEATURE_NAMES
from reqsift.operators.features import request_features, with_features
from reqsift.operators.profiling import feature_drift
from reqsift.operators.vectorize import gram_counts, grams_column

# Small cases with hand-checked values: url, body, and the expected features.
CASES = [
    ("", "", dict(url_length=0, body_length=0, request_length=0, special_char_count=0, parameter_count=0,
                  unique_special_char_count=0, digit_count=0, suspicious_keyword_count=0, entropy=0.0)),
    ("/a?x=1&y=2", "", dict(url_length=10, request_length=10, special_char_count=2, parameter_count=3,
                            unique_special_char_count=1, digit_count=2, entropy=3.121928)),
    ("/Q", "id=1' UNION select", dict(request_length=21, special_char_count=2, parameter_count=1,
                                      unique_special_char_count=2, digit_count=1, suspicious_keyword_count=2,
                                      entropy=3.975418)),
    ("/d", "description <IMG onerror=(1)>", dict(request_length=32, special_char_count=5,
                                                 unique_special_char_count=5, suspicious_keyword_count=3,
                                                 entropy=4.202820)),
    ("/p%27", "É9", dict(request_length=8, special_char_count=1, parameter_count=0, digit_count=3,
                         suspicious_keyword_count=0, entropy=3.0)),
]


def _frame(spark, pairs):
    rows = [(i, u, b) for i, (u, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "request_id long, url string, body string")


def test_hand_checked_features(spark):
    out = {r["request_id"]: r for r in request_features(_frame(spark, [(u, b) for u, b, _ in CASES])).collect()}
    for i, (_, _, expected) in enumerate(CASES):
        for name, value in expected.items():
            assert out[i][name] == pytest.approx(value, abs=1e-6), (i, name)


def test_entropy_cases(spark):
    texts = ["aaaa", "aab", "a\U0001F600a\U0001F600", "a" * 2048 + "b"]
    out = request_features(_frame(spark, [(t, "") for t in texts])).orderBy("request_id").collect()
    assert [round(r["entropy"], 6) for r in out] == [0.0, 0.918296, 1.0, 0.0]


def test_features_schema_and_empty_input(spark):
    empty = request_features(_frame(spark, []))
    assert empty.columns == ["request_id", *FEATURE_NAMES]
    assert empty.count() == 0
    assert dict(empty.dtypes)["entropy"] == "double" and dict(empty.dtypes)["digit_count"] == "bigint"


def test_missing_columns_are_rejected(spark):
    with pytest.raises(ValueError):
        with_features(spark.createDataFrame([(1, "x")], "request_id long, url string"))


PIECES = list("aAbZ09=&'\"<>;()% \t\n\u00a0\u3000\u00b2\u2460\u216b\u01c5\u00c9\u00e9\U0001F600\u03c3\u03a3_")
# Multi-character pieces make keyword hits and white-space runs likely.
PIECES += ["select", "<IMG", "onload", "DropDown", "  "]
TEXT = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)


def test_char_wb_small_words(spark):
    df = spark.createDataFrame([(1, "a"), (2, "Ab"), (3, "")], "request_id long, raw_request string")
    out = {r["request_id"]: r["g"] for r in df.select("request_id", grams_column("char_wb").alias("g")).collect()}
    assert out[1] == [" a "]
    assert Counter(out[2]) == Counter([" ab", "ab ", " ab "])
    assert out[3] == []


# Made-up requests: odd spaces and characters, and one with more different characters than fit the number of a gram.
GRAM_TEXTS = ["", "a", "Ab", "  x\t\ty  İé\U0001F600 ", "/q?a=%27" * 40, "one two THREE two one two three x four_5", "".join(map(chr, range(0x3400, 0x9FFF))) * 2]


def check_gram_rows(spark, analyzer, reference, texts=GRAM_TEXTS):
    df = spark.createDataFrame(list(enumerate(texts)), "request_id long, raw_request string")
    out = gram_counts(df, analyzer)
    assert "Aggregate" not in out._jdf.queryExecution().toString()  # a request's grams are counted in place
    lowered = {r["request_id"]: r["t"] for r in df.select("request_id", F.lower("raw_request").alias("t")).collect()}
    expected = {(i, g): n for i, t in lowered.items() for g, n in Counter(reference(t)).items()}
    rows = out.collect()
    assert len(rows) == len(expected) and {(r["request_id"], r["gram"]): r["count"] for r in rows} == expected
