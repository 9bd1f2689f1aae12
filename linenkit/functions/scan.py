"""Ordered numbering and evaluation fences that keep work distributed.

A window without ``partitionBy`` makes Spark move every row into a single
task; ``global_positions`` numbers rows in a total order from a
range-partitioned sort instead. ``fence`` keeps Spark from evaluating a
costly computed column twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fence(df: DataFrame, names: list[str]) -> DataFrame:
    """Evaluate the named computed columns once, below any later filter.

    Spark pushes a filter on a computed column below the projection that
    computes it and then evaluates the expression twice: once to filter and
    once to project. Passing the columns through a one-element ``inline``
    (a generator) stops that pushdown, so costly values such as parsed JSON
    are produced once per row.
    """
    renamed = {n: f"_fence_{n}" for n in names}
    tmp = df.withColumnsRenamed(renamed)
    rest = [c for c in tmp.columns if c not in renamed.values()]
    packed = F.struct(*[F.col(f"_fence_{n}").alias(n) for n in names])
    return tmp.select(*rest, F.inline(F.array(packed)))


def global_positions(df: DataFrame, order, group_col: str | None = None, name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order (restarting per ``group_col``) without a one-task window.

    The rows are range-partitioned on the order (Spark samples the keys, so a
    large run of equal leading keys is still split by the later ones), sorted
    within each partition and tagged with their partition and row index. The
    tagged rows are checkpointed so that the per-partition counts and the
    numbering see the same partitioning; the counts are a table with one row
    per partition.
    """
    spark = df.sparkSession
    from linenkit.session import checkpoint_dir
    checkpoint_dir(spark)
    order = ([F.col(group_col).asc()] if group_col else []) + list(order)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "_global", F.col("_offset") + F.col("_row") + 1)
    if group_col:
        starts = numbered.groupBy(group_col).agg(F.min("_global").alias("_start"))
        numbered = numbered.join(F.broadcast(starts), group_col).withColumn(
            name, (F.col("_global") - F.col("_start") + 1).cast("long")).drop("_start")
    else:
        numbered = numbered.withColumn(name, F.col("_global").cast("long"))
    return numbered.drop("_pid", "_row", "_offset", "_global")
