"""Plan checks and properties on the smallest table set."""

import os

from pyspark.sql import functions as F

from linenkit.plans import logs, stored

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _site(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_no_python_or_cartesian_outside_the_limiter(spark, data_dir):
    site = _site(data_dir)
    for job in (stored.review_summary, stored.review_feed, stored.order_listing, logs.access_audit,
                logs.public_order_clean, logs.top_clients_daily):
        plan = _plan(job(spark, site))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__
        assert not any(node in plan for node in CARTESIAN), job.__name__


def test_limiter_is_the_python_step(spark, data_dir):
    plan = _plan(logs.request_rate_limit(spark, _site(data_dir)))
    assert "MapInPandas" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(logs.access_audit(spark, _site(data_dir)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("body" not in line.split("ReadSchema:")[-1] for line in scans)


def test_summary_does_not_depend_on_partitioning(spark, data_dir):
    site = _site(data_dir)
    before = stored.review_summary(spark, site).first()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = stored.review_summary(spark, site).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_every_request_gets_one_parse_row(spark, data_dir):
    site = _site(data_dir)
    parsed = logs.payload_parse(spark, site)
    assert parsed.count() == parsed.select("seq").distinct().count()
    accepted = parsed.filter(F.col("reject_reason").isNull()).count()
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).count()
    assert accepted + rejected == parsed.count()


def test_limiter_labels_every_request_once(spark, data_dir):
    site = _site(data_dir)
    labels = logs.request_rate_limit(spark, site)
    distinct = spark.read.parquet(os.path.join(site, "http_requests.parquet")).select("seq").distinct().count()
    assert labels.count() == distinct == labels.select("seq").distinct().count()
