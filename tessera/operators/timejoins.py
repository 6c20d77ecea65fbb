"""Joins on time: rows close to each other, the latest row before each row, and periods that overlap.

An equality join cannot say these, and a plain range condition would compare all
rows of a key.  Here time is cut into slices, which join the key: rows meet only
in a slice they share, and a key with very many rows is spread over as many tasks
as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_within(left: DataFrame, right: DataFrame, key: str, time: str, span: int) -> DataFrame:
    """Pairs of rows with equal ``key`` whose ``time`` (a long in both) differs by at most ``span``.

    Returns the structs ``left`` and ``right``.  Each right row stands in its own
    slice of length ``span`` and the two beside it, so give the smaller table as
    ``right``.  Rows without a key or time are in no pair.
    """
    slot = lambda t: F.floor(F.col(t) / span)
    near = F.explode(F.array(*[slot(time) + shift for shift in (-1, 0, 1)]))
    a = left.select(F.struct(*left.columns).alias("left"), F.col(key).alias("_key"), slot(time).alias("_slot"))
    b = right.select(F.struct(*right.columns).alias("right"), F.col(key).alias("_key"), near.alias("_slot"))
    apart = F.abs(F.col(f"left.{time}") - F.col(f"right.{time}"))
    return a.join(b, ["_key", "_slot"]).where(apart <= span).select("left", "right")


def join_latest(left: DataFrame, right: DataFrame, key: str, time: str, slice_seconds: int = 86_400) -> DataFrame:
    """Each left row with the right row of its key that has the latest ``time`` not after its own.

    ``time`` is a timestamp in both; a key has one right row per time.  Returns
    the left columns and ``latest``, a struct of the right row, NULL if there is
    none.  Both tables are merged in order of time within a slice.  What was
    latest when a slice ended is one row per key and slice, and is handed on to
    the following slices.
    """
    slot = F.floor(F.unix_micros(F.col(time).cast("timestamp")) / (slice_seconds * 1_000_000))
    reading = F.struct(F.col(time).alias("at"), F.struct(*right.columns).alias("row"))
    rows = left.select(F.col(key).alias("_key"), F.col(time).alias("_time"), slot.alias("_slot"), F.struct(*left.columns).alias("_left"))
    readings = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), slot.alias("_slot"), reading.alias("_reading"))
    merged = rows.unionByName(readings, allowMissingColumns=True)
    order = Window.partitionBy("_key", "_slot").orderBy("_time", F.col("_left").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    handed = merged.groupBy("_key", "_slot").agg(F.max("_reading").alias("_last")).select(
        "_key", "_slot", F.last("_last", ignorenulls=True).over(earlier).alias("_handed")).where("_handed is not null")
    inside = merged.withColumn("_inside", F.last("_reading", ignorenulls=True).over(order)).where("_left is not null")
    latest = F.coalesce("_inside", "_handed").getField("row").alias("latest")
    return inside.join(handed, ["_key", "_slot"], "left").select("_left.*", latest)


def join_overlapping(periods: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """Pairs of rows with equal ``key`` whose periods of whole days, ``first`` to ``last``, share a day.

    Returns the structs ``left`` and ``right`` and the first and last shared day,
    ``overlap_start`` and ``overlap_end``.  Every pair comes once and in one
    order; equal rows count as one, which does not pair with itself.  Rows
    without a key or a day, or that end before they start, are in no pair.

    Slices come in lengths of 1, 8, 64 ... days.  A period lives in slices at
    least as long as itself, two at most, and looks for others there and in the
    longer ones in use.  So a period of a year is not copied to each of its days,
    and short periods of one key are compared only with those near them.
    """
    level = F.ceil(F.log2((F.datediff(last, first) + 1).cast("double")) / 3).cast("int")
    rows = periods.distinct().where(F.col(key).isNotNull() & (F.col(last) >= F.col(first))).select(
        F.col(key).alias("_key"), F.unix_date(first).alias("_first"), F.unix_date(last).alias("_last"), level.alias("_level"),
        F.struct(*periods.columns).alias("_row"))
    used = [r["_level"] for r in rows.select("_level").distinct().collect()]
    slices = F.explode(F.expr("sequence(shiftright(_first, 3 * _slice), shiftright(_last, 3 * _slice))"))
    homes = rows.withColumn("_slice", F.col("_level")).withColumn("_slot", slices)
    seekers = rows.withColumn("_slice", F.explode(F.array(*map(F.lit, used)))).where("_slice >= _level").withColumn("_slot", slices)
    a, b = homes.alias("a"), seekers.alias("b")
    start, end = F.greatest("a._first", "b._first"), F.least("a._last", "b._last")
    once = (F.expr("shiftright(greatest(a._first, b._first), 3 * a._slice)") == F.col("a._slot")) & (
        (F.col("b._level") < F.col("a._level")) | (F.col("a._row") < F.col("b._row")))
    met = a.join(b, (F.col("a._key") == F.col("b._key")) & (F.col("a._slice") == F.col("b._slice")) & (
        F.col("a._slot") == F.col("b._slot")) & (start <= end) & once)
    return met.select(F.col("a._row").alias("left"), F.col("b._row").alias("right"),
                      F.date_from_unix_date(start).alias("overlap_start"), F.date_from_unix_date(end).alias("overlap_end"))
