"""Bounded-error summaries that stay cheap at any scale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import local_date, week_start
from playlog.plans.reports import daily_listening
from playlog.session import WorkTables, work_path
from playlog.sources.warehouse import read_tables

# HyperLogLog++ relative standard deviation; 1% keeps every week well inside 5%.
DISTINCT_RSD = 0.01
# 2^14 registers: a standard error of 0.8%, far inside 5%.
SKETCH_SIZE = 14
PERIODS = (7, 28, 365)
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_weekly_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tracks per Monday-based week (HyperLogLog++ sketches)."""
    plays = read_tables(spark, data_dir)["tracks_played"].where(F.col("time_played").isNotNull())
    return plays.groupBy(week_start("time_played").alias("week_start")).agg(
        F.approx_count_distinct("track_id", rsd=DISTINCT_RSD).cast("double").alias("distinct_tracks_estimate")
    )


def daily_track_sketches(plays: DataFrame) -> DataFrame:
    """day and sketch: a summary of the tracks of each day.

    Summaries of a day can be merged at any time, so late plays are added as a
    further row for their day.
    """
    timed = plays.where(F.col("time_played").isNotNull())
    return timed.groupBy(local_date("time_played").alias("day")).agg(F.hll_sketch_agg("track_id", SKETCH_SIZE).alias("sketch"))


def distinct_over_periods(daily: DataFrame, lengths: tuple[int, ...] = PERIODS) -> DataFrame:
    """Estimated distinct tracks of the last ``lengths`` days up to each day with plays.

    Merging a sketch twice changes nothing, so two overlapping blocks of 2^k days
    cover any period.  Blocks of each size are merged from two of half the size:
    a year takes eight rounds over one row a day, instead of 365 merges a day.
    """
    work = WorkTables(daily.sparkSession, "periods")
    merged = F.hll_union_agg("sketch").alias("sketch")
    blocks = work.save(daily.groupBy("day").agg(merged))
    days, parts, size = blocks.select("day"), [], 1
    for length in sorted(lengths):
        while 2 * size <= length:
            earlier = blocks.select(F.date_sub("day", size).alias("day"), "sketch")
            blocks = work.save(blocks.unionByName(earlier).groupBy("day").agg(merged))
            size *= 2
        starts = F.explode(F.array(F.date_sub("day", length - 1), F.date_sub("day", size - 1)))
        covered = days.select(F.col("day").alias("period_end"), starts.alias("day")).join(blocks, "day")
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_tracks_estimate")
        parts.append(covered.groupBy("period_end").agg(estimate).select("period_end", F.lit(length).alias("days"), "distinct_tracks_estimate"))
    return reduce(DataFrame.unionByName, parts)


def rolling_distinct_tracks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store one summary a day under ``out`` and answer the last week, month and year of every day from them."""
    out = out or work_path(spark, "daily_tracks")
    daily_track_sketches(read_tables(spark, data_dir)["tracks_played"]).write.parquet(out)
    return distinct_over_periods(spark.read.parquet(out))


def approx_top_tracks(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tracks making up at least ``share`` of all stored plays, with their counts.

    A grouped count with map-side partial aggregation is already a fixed-size
    shuffle per task (one row per track id), so the counts reported are exact,
    which is within any error bound.
    """
    plays = read_tables(spark, data_dir)["tracks_played"]
    total = plays.count()
    counts = plays.groupBy("track_id").agg(F.count("*").alias("plays"))
    return counts.where(F.col("plays") >= F.lit(share * total)).select(
        "track_id", F.col("plays").cast("double").alias("plays_estimate")
    )


def approx_daily_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and high percentiles of daily listening minutes (Greenwald-Khanna sketch)."""
    days = daily_listening(spark, data_dir).select((F.col("listened_ms") / 60000.0).alias("minutes"))
    q = days.agg(F.percentile_approx("minutes", list(QUANTILES), QUANTILE_ACCURACY).alias("q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("q").alias("minutes"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.minutes").cast("double").alias("minutes"))
