"""Queries compared with reference SQL run by DuckDB over the same tables."""

import os

import duckdb

from linenkit.operators.audit import CLIENT_KEYS_SQL, TOP_CLIENTS_DAILY_SQL
from linenkit.operators.documents import ORDER_STATUS_COUNTS_SQL
from linenkit.plans import logs, stored


def _duck(site, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("http_requests", "rental_orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(site, name + '.parquet')}')")
    return con.sql(sql).fetchall()


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_top_clients_daily_matches_sql(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        site = os.path.join(data_dir, sf)
        assert _norm(logs.top_clients_daily(spark, site).collect()) == _norm(_duck(site, TOP_CLIENTS_DAILY_SQL))


def test_order_status_counts_matches_sql(spark, data_dir):
    site = os.path.join(data_dir, "sf0.01")
    assert _norm(stored.order_status_counts(spark, site).collect()) == _norm(_duck(site, ORDER_STATUS_COUNTS_SQL))


def test_log_quality_report_matches_sql(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        site = os.path.join(data_dir, sf)
        got = _norm(logs.log_quality_report(spark, site).collect())
        assert got == _norm(_duck(site, logs.LOG_QUALITY_REPORT_SQL))


def test_client_keys_match_sql(spark, data_dir):
    site = os.path.join(data_dir, "sf0.01")
    assert _norm(logs.client_keys(spark, site).collect()) == _norm(_duck(site, CLIENT_KEYS_SQL))
