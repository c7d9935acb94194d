"""Texts that are long, numeric or hold a tokenizer's own tokens, and the corpus pipeline as a whole."""

import os
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from reqsift.llm.language import has_letter
from reqsift.llm.packing import first_id
from reqsift.llm.personal_data import Field, pattern_spans, windows
from reqsift.llm.token_ids import TokenEncoder, tokenizer_path


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_texts_with_added_tokens(name):
    encoder = TokenEncoder(tokenizer_path(name))
    rng = random.Random(3)
    parts = ["a", "\n\n", "<|endoftext|>", " ", "  ", "b c", "\t", "<|", "é."]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_signs_are_no_letters():
    assert [has_letter(t) for t in ("½ ² Ⅻ ①", "12 _", "½a", "ß", "字")] == [False, False, True, True, True]


def test_sequence_ids_fit_for_a_million_partitions():
    assert first_id(1_000_000 // 64) + (1 << 31) < 1 << 63 and first_id(0) == 1 << 31


def test_long_texts_are_searched_in_linear_time():
    # Numbers and addresses are made up for this test.
    texts = ["1" * 1_000_000, "a" * 1_000_000 + "@" + "b" * 1_000_000, " ".join(map(str, range(50_000)))]
    began = time.monotonic()
    for text in texts:
        assert pattern_spans(text)[0] == []
        assert all(not Field().decode(text, lo, hi) for lo, hi in windows(text))
    assert pattern_spans("0" * 5000 + "1.1.1.1 _x@y.zz%@b.cc")[0] == [("email", 5008, 5015), ("email", 5015, 5021), ("ip", 0, 5007)]
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_packs_every_clean_document(spark, scratch, labelled):
    rng = random.Random(5)
    words = {"en": "the quick brown fox jumps over lazy dogs again".split(), "de": "der schnelle braune Fuchs springt über faule Hunde".split()}
    rows = []
    for i in range(60):
        lang = ["en", "de"][i % 2]
        rows.append((i, " ".join(rng.choices(words[lang], k=40)), lang if labelled else None, f"s{i % 3}", 0))
    rows += [(60, rows[0][1], None, "s1", 0), (61, f"mail a{7}@example.com " + rows[1][1], None, "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet")
    )
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == set(range(60))
    assert all(r["offset"] + r["length"] <= 4096 for r in packed)
