import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from reqsift.operators.evaluation import evaluation_history, hourly_points
from reqsift.operators.explain import coefficient_table, top_coefficients, top_coefficients_by_direction
from reqsift.operators.vectorize import idf_value
from reqsift.plans.ingest import ingest_request_csv
from reqsift.sources.csv import clean_header, header_table, read_csv, read_request_csv, write_csv
from reqsift.sources.reports import read_json_document, write_json_document

TRICKY = [
    (1, " a ", 'say ""hi"", then, go', "line1\r\nline2", "", 0),
    (2, "NA", "null", "é😀 東京", "\t", 1),
]
SCHEMA = "request_id bigint, method string, url string, body string, raw_request string, y int"


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    path = os.path.join(scratch, "out.csv")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_csv_tokens_become_null_and_header_is_cleaned(spark, scratch):
    path = os.path.join(scratch, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", newline="") as fh:
        fh.write('"", method ,\tcontent \n')
        fh.write('Normal,NA,"x ""q""\nnext"\n')
        fh.write('Anomalous,null,\n')
    df = read_request_csv(spark, path)
    assert df.columns == ["label", "method", "content"]
    rows = df.collect()
    assert rows[0]["method"] is None and rows[0]["content"] == 'x "q"\nnext'
    assert rows[1]["content"] is None
    assert [r["name"] for r in header_table(spark, path).orderBy("position").collect()] == ["label", "method", "content"]
    assert clean_header(["x", "　y "]) == ["label", "y"]


def test_json_document_keeps_nulls_and_empty_keys(spark, scratch):
    schema = "total_requests bigint, average_request_length double, method_distribution map<string,double>"
    df = spark.createDataFrame([(0, None, {"": 0.5, " get": 0.5})], schema)
    path = os.path.join(scratch, "stats.json")
    write_json_document(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"average_request_length":null' in text
    assert read_json_document(spark, path, schema).collect() == df.collect()


def test_idf_values(spark):
    df = spark.createDataFrame([(2,), (1,)], "df long")
    got = [r[0] for r in df.select(idf_value(2, F.col("df"))).collect()]
    assert round(got[0], 6) == 1.0 and round(got[1], 6) == 1.405465


def test_top_coefficients_directions(spark, scratch):
    coefs = coefficient_table(spark, ["a", "b", "c"], [1.0, 0.0, -1.0])
    top = top_coefficients(coefs, 2)
    rows = {(r["feature"], r["direction"]) for r in top.collect()}
    assert rows == {("a", "attack"), ("b", "attack"), ("c", "benign"), ("b", "benign")}
    chart = top_coefficients_by_direction(top, 1).orderBy("position").collect()
    assert [(r["feature"], r["direction_label"], r["position"]) for r in chart] == [("c", "Benign", 1), ("a", "Attack", 2)]


def test_ingest_without_ids_numbers_records_over_all_files(spark, scratch):
    # Made-up records; one cell holds a line break, one record repeats an earlier one, one label is unknown.
    records = ["Normal,get,/a,normal,\n", 'Anomalous,POST,/b,attack,"x\ny=1"\n', "Normal,GET,/a,normal,\n", "Normal,GET,/c,maybe,\n", "Normal,GET,/d,0,\n"]
    expected = [(0, "GET", "/a", "", "/a", 0), (1, "POST", "/b", "x\ny=1", "/b x\ny=1", 1), (4, "GET", "/d", "", "/d", 0)]
    for files in ([records], [records[:1], [], records[1:4], records[4:]]):
        path = os.path.join(scratch, f"in-{len(files)}")
        os.makedirs(path)
        for i, part in enumerate(files):
            with open(os.path.join(path, f"part-{i}.csv"), "w", newline="") as fh:
                fh.write(",Method,URL,classification,content\n" + "".join(part))
        out = os.path.join(scratch, f"out-{len(files)}")
        assert sorted(tuple(r) for r in ingest_request_csv(spark, path, out).collect()) == expected
        assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == [(3, "maybe", "unparsed")]


def test_ingest_splits_files_without_line_breaks(spark, scratch):
    path = os.path.join(scratch, "plain")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(",METHOD,Url,Content,classification\n" + "".join(f"Normal,GET,/{i},,{i % 2}\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = ingest_request_csv(spark, path, os.path.join(scratch, "plain-out"), line_breaks=False).select("row_id", "url", "y").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in got) == [(i, f"/{i}", i % 2) for i in range(5000)]
