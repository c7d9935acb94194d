"""Plan checks: scans read only the columns a job needs, and hot paths stay in the JVM."""

import contextlib
import io
import os

import pytest

from reqsift.operators import evaluation as ev
from reqsift.operators.features import request_features
from reqsift.operators.prepare import prepare_requests
from reqsift.sources.tables import read_requests, read_table


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_prepare_scan_is_pruned(spark, folder):
    plan = _plan(prepare_requests(read_requests(spark, folder)))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("user_agent" not in s and "cookie" not in s for s in schemas)


def test_features_and_metrics_have_no_python_udf(spark, folder):
    prepared = prepare_requests(read_requests(spark, folder))
    scored = ev.scored_set(read_table(spark, folder, "request_scores"), read_requests(spark, folder))
    for df in (request_features(prepared), ev.binary_metrics(scored, ["model_version"])):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_score_join_shuffles_the_score_log_once(spark, folder):
    scored = ev.scored_set(read_table(spark, folder, "request_scores"), read_requests(spark, folder))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(scored)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange per side on request_id: the score log's dedup and the join reuse it.
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(request_id")]
    assert len(exchanges) == 2
