"""Per-key rate limiting with windows anchored at the first hit.

A key's first hit, or a hit later than the current window's ``reset``, opens a
window ``[t, t + window]``; every hit inside it counts, denied ones included,
and hits beyond the limit are denied. This is a recurrence (each window starts
at the first hit after the previous one ends), so neither tumbling nor session
windows reproduce it.

The job splits every key's hits into independent segments first: a hit more
than one window after every earlier hit of its key always opens a fresh
window, whatever came before. Those break points come from an exact prefix
maximum computed in two levels (per slice of the arrival order, then across
slices), so a key holding a large share of all hits is never pulled into one
task for that step. Each segment is then scanned in arrival order by
``mapInPandas`` over Arrow batches with constant state.

A client with unbroken traffic has one endless segment. Long segments are cut
into parts of the arrival order. Each part is first summed up as a function:
the limiter's state after it for every state that it could begin with. One pass over these
summaries, which hold one window of hits each, gives the state that every part does begin
with, and then all parts are scanned side by side.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from linenkit.session import checkpoint_dir

# Site limits: (hits, window in milliseconds).
ORDER_LIMIT = (20, 600_000)
FEEDBACK_LIMIT = (30, 600_000)
LOGIN_LIMIT = (10, 600_000)
REQUEST_LIMIT = (20, 600_000)
ROWS_PER_SLICE = 200_000


class Slices(NamedTuple):
    """Equal slices of the arrival order: the first order value, their width and their number."""
    lo: int
    width: int
    number: int


def slice_bounds(df: DataFrame, order_col: str) -> Slices:
    """Slices of the arrival order that hold about ROWS_PER_SLICE hits each."""
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] == 0 or bounds["lo"] is None:
        return Slices(0, 1, 1)
    slices = max(1, bounds["n"] // ROWS_PER_SLICE)
    width = max(1, (int(bounds["hi"]) - int(bounds["lo"])) // slices + 1)
    return Slices(int(bounds["lo"]), width, slices)


def key_text(key: Column) -> Column:
    """A NULL key is a key of its own; the marker keeps it joinable."""
    return F.coalesce(key.cast("string"), F.lit("\u0000"))


def slice_of(order_col: str, slices: Slices) -> Column:
    return F.floor((F.col(order_col) - F.lit(slices.lo)) / F.lit(slices.width)).cast("long")


def prefix_max_before(df: DataFrame, keys: list[str], order_cols: list[str], value: str, out: str,
                      slices: Slices, inclusive: bool = False) -> DataFrame:
    """Exact running maximum of ``value`` over earlier rows of the same key.

    Rows are cut into slices of the first order column; the maximum of every
    earlier slice (a small per-key table) is combined with a window inside the
    row's own slice, so no window spans a whole key.
    """
    df = df.withColumn("_slice", slice_of(order_cols[0], slices))
    per_slice = df.groupBy(*keys, "_slice").agg(F.max(value).alias("_smax"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.withColumn("_carry", F.max("_smax").over(earlier)).drop("_smax")
    df = df.join(carry, [*keys, "_slice"], "left")
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    return df.withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inside))).drop("_slice", "_carry")


LABELS = [StructField("ok", BooleanType()), StructField("remaining", IntegerType()),
          StructField("retry_after", IntegerType())]
AFTER = [StructField("_after_count", LongType()), StructField("_after_reset", LongType()),
         StructField("_after_t", LongType())]
STATE_SCHEMA = "key STRING, count LONG, reset LONG, latest LONG"
# Segment marker of hits that continue a window carried in from earlier state.
CARRIED = -(2 ** 63)
INTERNAL = ("_key", "_seg", "_part", "_t", "_clear", "_s_count", "_s_reset")
# Parts of one segment, by what limiter states they lead to (see ``summarise``).
SUMMARY_SCHEMA = ("_key STRING, _seg LONG, _part LONG, n LONG, success LONG, times ARRAY<LONG>, counts ARRAY<LONG>, "
                  "resets ARRAY<LONG>, s_count LONG, s_reset LONG")
PART_STATE_SCHEMA = "_key STRING, _seg LONG, _part LONG, _p_count LONG, _p_reset LONG"


def end_states(times: np.ndarray, clears: np.ndarray, limit: int, window_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """Count and reset after the last hit, if a window opens at hit i, for every i. Times don't fall.

    A window that opens at i ends before the first hit later than its reset, or after a successful hit
    among its first ``limit``. The next one opens there, so all states follow from the last hit backwards.
    """
    n = len(times)
    place = np.arange(n)
    later = np.searchsorted(times, times + window_ms, side="right")
    success = np.minimum.accumulate(np.where(clears, place, n)[::-1])[::-1]
    cleared = success < np.minimum(later, place + limit)
    follows = np.where(cleared, success + 1, later).tolist()
    last = place.tolist()  # where the window opens that the last hit is in
    for i in range(n - 1, -1, -1):
        if follows[i] < n:
            last[i] = last[follows[i]]
    last = np.array(last, np.int64)
    return np.where(cleared[last], 0, n - last), times[last] + window_ms


def state_after(count: int, reset: int, n: int, success: int | None, times: list[int], counts: list[int], resets: list[int],
                limit: int) -> tuple[int, int]:
    """The state after a part of ``n`` hits that begins with the state (count, reset)."""
    opens = bisect_right(times, reset) if count else 0
    if count and success is not None and success < opens and count + success < limit:
        opens = success + 1
        if opens == n:
            return 0, reset
    return (int(counts[opens]), int(resets[opens])) if opens < n else (count + n, reset)


def _part_states(df: DataFrame, order_cols: list[str], limit: int, window_ms: int) -> DataFrame:
    """The limiter state that each part of a long segment begins with, the first one's excepted."""
    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_cols, kind="stable")
        times, clears = pdf["_t"].to_numpy(), pdf["_clear"].to_numpy()
        counts, resets = end_states(times, clears, limit, window_ms)
        # The window that is open before the part ends within one window of its first hit, or at a success among the first hits.
        kept = max(int(np.searchsorted(times, times[0] + window_ms, side="right")), limit) + 1
        head = pdf.iloc[0]
        return pd.DataFrame([{"_key": head["_key"], "_seg": head["_seg"], "_part": head["_part"], "n": len(pdf),
                              "success": int(clears.argmax()) if clears.any() else None, "times": times[:kept],
                              "counts": counts[:kept], "resets": resets[:kept], "s_count": head["_s_count"], "s_reset": head["_s_reset"]}])

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment, count, reset = None, 0, 0
        for pdf in batches:
            begins = []
            for part in pdf.itertuples(index=False, name=None):
                key, seg, number, n, success, times, counts, resets, s_count, s_reset = part
                if (key, seg) != segment:
                    segment = key, seg
                    count, reset = (0, 0) if pd.isna(s_count) else (int(s_count), int(s_reset))
                begins.append((key, seg, number, count, reset))
                count, reset = state_after(count, reset, n, None if pd.isna(success) else int(success), times, counts, resets, limit)
            yield pd.DataFrame(begins, columns=["_key", "_seg", "_part", "_p_count", "_p_reset"])

    hits = df.filter(F.col("_part") >= 0).select("_key", "_seg", "_part", "_t", "_clear", "_s_count", "_s_reset", *order_cols)
    parts = hits.groupBy("_key", "_seg", "_part").applyInPandas(summarise, SUMMARY_SCHEMA)
    return parts.repartition("_key", "_seg").sortWithinPartitions("_key", "_seg", "_part").mapInPandas(chain, PART_STATE_SCHEMA)


def _in_parts(df: DataFrame, order_cols: list[str], slices: Slices, limit: int, window_ms: int) -> DataFrame:
    """Cut segments with more than ROWS_PER_SLICE hits at slice borders and give each part the state it begins with."""
    checkpoint_dir(df.sparkSession)
    df = df.withColumn("_slice", slice_of(order_cols[0], slices)).checkpoint(eager=True)
    # Numbers per segment and slice are few, and joining by slice keeps a long segment's hits apart.
    sizes = df.groupBy("_key", "_seg", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    whole = F.sum("_n").over(Window.partitionBy("_key", "_seg"))
    long = sizes.withColumn("_long", whole > ROWS_PER_SLICE).filter("_long").drop("_n")
    df = df.join(long, ["_key", "_seg", "_slice"], "left").withColumn("_part", F.when(F.col("_long"), F.col("_slice")).otherwise(F.lit(-1)))
    df = df.drop("_slice", "_long")
    states = _part_states(df, order_cols, limit, window_ms)
    df = df.join(states, ["_key", "_seg", "_part"], "left")
    return df.withColumn("_s_count", F.coalesce("_p_count", "_s_count")).withColumn(
        "_s_reset", F.coalesce("_p_reset", "_s_reset")).drop("_p_count", "_p_reset")


def _scan(limit: int, window_ms: int):
    """Build the per-partition scan: rows arrive sorted by (key, segment, part, order)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None
        count = 0
        reset = 0
        for pdf in batches:
            keys = pdf["_key"].tolist()
            segs = pdf["_seg"].tolist()
            parts = pdf["_part"].tolist()
            times = pdf["_t"].tolist()
            clears = pdf["_clear"].tolist()
            s_counts = pdf["_s_count"].tolist()
            s_resets = pdf["_s_reset"].tolist()
            n = len(keys)
            ok_out = [False] * n
            rem_out = [0] * n
            retry_out = [0] * n
            after_count = [0] * n
            after_reset = [0] * n
            for i in range(n):
                group = (keys[i], segs[i], parts[i])
                t = times[i]
                if group != cur:
                    cur = group
                    count, reset = (0, 0) if pd.isna(s_counts[i]) else (int(s_counts[i]), int(s_resets[i]))
                if count == 0 or t > reset:
                    count = 1
                    reset = t + window_ms
                else:
                    count += 1
                ok = count <= limit
                ok_out[i] = ok
                if ok:
                    rem_out[i] = limit - count
                else:
                    retry_out[i] = max(1, -(-(reset - t) // 1000))
                if ok and clears[i]:
                    count = 0
                after_count[i] = count
                after_reset[i] = reset
            out = pdf.drop(columns=list(INTERNAL))
            out["ok"] = ok_out
            out["remaining"] = pd.array(rem_out, dtype="int32")
            out["retry_after"] = pd.array(retry_out, dtype="int32")
            out["_after_count"] = after_count
            out["_after_reset"] = after_reset
            out["_after_t"] = times
            yield out

    return scan


def rate_limit_with_state(hits: DataFrame, key: Column, order_cols: list[str], time_ms: Column, limit: int,
                          window_ms: int, clear: Column | None = None, bounds: Slices | None = None,
                          state: DataFrame | None = None) -> DataFrame:
    """Label hits with ``ok``, ``remaining`` and ``retry_after``, keeping each hit's state after it.

    ``order_cols`` give the arrival order (the first one numeric); ``time_ms``
    is the hit time in milliseconds. A late hit counts at its key's latest
    time so far. With ``clear``, an allowed hit whose flag is true deletes the
    key's window, so its next hit opens a new one. ``bounds`` (see
    ``slice_bounds``) may come from a cheaper superset such as the raw log.
    ``state`` (``key, count, reset, latest``) continues windows from an
    earlier run, as a stream's micro-batches do; ``limiter_state`` turns the
    result into the state for the next run.
    """
    df = hits.withColumn("_key", key_text(key)).withColumn(
        "_raw_t", time_ms.cast("long")).withColumn(
        "_clear", F.coalesce(clear, F.lit(False)) if clear is not None else F.lit(False))
    if state is not None:
        carried = state.select(F.col("key").alias("_key"), F.col("count").alias("_s_count"),
                               F.col("reset").alias("_s_reset"), F.col("latest").alias("_s_latest"))
        df = df.join(carried, "_key", "left")
    else:
        df = (df.withColumn("_s_count", F.lit(None).cast("long")).withColumn("_s_reset", F.lit(None).cast("long"))
              .withColumn("_s_latest", F.lit(None).cast("long")))
    slices = bounds if bounds is not None else slice_bounds(df, order_cols[0])
    df = prefix_max_before(df, ["_key"], order_cols, "_raw_t", "_prev_t", slices)
    df = df.withColumn("_prev_t", F.greatest("_prev_t", "_s_latest"))
    df = df.withColumn("_t", F.greatest("_raw_t", "_prev_t"))
    # A hit more than one window after every earlier hit of its key starts a segment.
    df = df.withColumn("_starts", F.when(
        F.col("_prev_t").isNull() | (F.col("_raw_t") > F.col("_prev_t") + F.lit(window_ms)), F.col(order_cols[0])))
    df = prefix_max_before(df, ["_key"], order_cols, "_starts", "_seg", slices, inclusive=True)
    df = df.withColumn("_seg", F.coalesce(F.col("_seg").cast("long"), F.lit(CARRIED)))
    for name in ("_s_count", "_s_reset"):  # only a segment that goes on from earlier state begins with it
        df = df.withColumn(name, F.when(F.col("_seg") == CARRIED, F.col(name)))
    df = df.drop("_raw_t", "_prev_t", "_starts", "_s_latest")
    # With one slice, no segment is long enough to be cut.
    df = _in_parts(df, order_cols, slices, limit, window_ms) if slices.number > 1 else df.withColumn("_part", F.lit(-1).cast("long"))
    schema = StructType([f for f in df.schema.fields if f.name not in INTERNAL] + LABELS + AFTER)
    ordered = df.repartition("_key", "_seg", "_part").sortWithinPartitions("_key", "_seg", "_part", *order_cols)
    return ordered.mapInPandas(_scan(limit, window_ms), schema)


def limiter_state(labelled: DataFrame, key: Column, order_cols: list[str], state: DataFrame | None) -> DataFrame:
    """Per-key limiter state after a labelled run, merged with keys the run did not touch."""
    after = labelled.select(key_text(key).alias("key"), F.struct(*order_cols).alias("_o"),
                            F.struct(F.col("_after_count").alias("count"), F.col("_after_reset").alias("reset"),
                                     F.col("_after_t").alias("latest")).alias("_s"))
    new_state = after.groupBy("key").agg(F.max_by("_s", "_o").alias("_s")).select("key", "_s.*")
    if state is not None:
        new_state = new_state.unionByName(state.select("key", "count", "reset", "latest").join(
            new_state.select("key"), "key", "left_anti"))
    return new_state


def rate_limit(hits: DataFrame, key: Column, order_cols: list[str], time_ms: Column, limit: int, window_ms: int,
               clear: Column | None = None, bounds: Slices | None = None) -> DataFrame:
    """Label hits with ``ok``, ``remaining`` and ``retry_after`` (see ``rate_limit_with_state``)."""
    labelled = rate_limit_with_state(hits, key, order_cols, time_ms, limit, window_ms, clear, bounds)
    return labelled.drop("_after_count", "_after_reset", "_after_t")
