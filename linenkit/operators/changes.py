"""Keyed table changes applied as joins: insert-if-absent, upsert and delete.

A batch of incoming rows carries an arrival order. Repeated keys inside the
batch resolve by that order through grouped ``min_by``/``max_by`` (partial
aggregation, so a hot key is combined map-side), never by a window over a
whole key. The table itself is joined once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def insert_if_absent(table: DataFrame, rows: DataFrame, key: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """First write wins. Returns ``(new_table, outcomes)``.

    ``outcomes`` has every incoming row with ``outcome`` 'created' for the
    first copy of a key not yet in the table, else 'duplicate id'. Of rows that tie in
    ``order``, one is created.
    """
    first = rows.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    present = table.select(key).distinct().withColumn("_present", F.lit(True))
    flagged = rows.join(first, key).join(present, key, "left")
    tied = F.struct(*order) == F.col("_first")
    # Rows that come first are one for each key, but for ties.
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    outcome = F.when((F.col("_place") == 1) & F.col("_present").isNull(), F.lit("created")).otherwise(F.lit("duplicate id"))
    outcomes = (flagged.filter(tied).withColumn("_place", place).withColumn("outcome", outcome)
                .unionByName(flagged.filter(~tied).withColumns({"_place": F.lit(0), "outcome": F.lit("duplicate id")}))
                .drop("_first", "_present", "_place"))
    created = outcomes.filter(F.col("outcome") == "created").select(*table.columns)
    return table.unionByName(created), outcomes


def upsert(table: DataFrame, rows: DataFrame, key: str, order: list[str], keep: list[str] | None = None) -> DataFrame:
    """Last write wins: each incoming key replaces the whole row, ``keep`` columns excepted.

    ``keep`` columns (such as a creation time) stay from the existing row when
    there is one, else come from the key's first incoming copy.
    """
    keep = keep or []
    values = [c for c in table.columns if c != key]
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in values if c not in keep]), F.struct(*order)).alias("_last"),
        *([F.min_by(F.struct(*keep), F.struct(*order)).alias("_first")] if keep else []))
    old = table.select(key, F.struct(*values).alias("_old"), F.lit(True).alias("_had"))
    merged = old.join(latest, key, "full_outer")
    cols = []
    for c in values:
        if c in keep:
            incoming = F.col(f"_first.{c}")
            cols.append(F.when(F.col("_had").isNotNull(), F.col(f"_old.{c}")).otherwise(incoming).alias(c))
        else:
            cols.append(F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(f"_old.{c}")).alias(c))
    return merged.select(key, *cols)


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key is listed; unknown keys change nothing."""
    return table.join(keys.select(key).distinct(), key, "left_anti")
