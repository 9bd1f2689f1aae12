"""Continuous access audit over the request log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linenkit.operators.audit import AccessPolicy, with_access
from linenkit.streaming.limiter import _scratch, read_log_stream, run_to_table


def access_audit_stream(log: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Read and write decisions per request as the log arrives.

    The numbers of all requests seen are kept, so each ``seq`` is decided once
    however late a row or its copy comes; token expiry is judged at the request's own time.
    The session secret enters through a joined one-row frame, never as a
    literal of the plan.
    """
    distinct = log.dropDuplicates(["seq"])
    return with_access(distinct, policy).select("seq", "read", "write", "reason")


def access_audit_stream_job(spark: SparkSession, location: str, policy: AccessPolicy | None = None) -> DataFrame:
    """Stream the whole request log through the audit and return the emitted decisions."""
    from linenkit.plans.logs import SITE_POLICY
    sink, ckpt = _scratch(spark, "access-audit-stream")
    run_to_table(access_audit_stream(read_log_stream(spark, location, "http_requests"), policy or SITE_POLICY),
                 sink, ckpt)
    return spark.read.parquet(sink)
