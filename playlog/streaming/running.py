"""Running play totals and listening sessions over arriving pages, each play counted once.

Each micro-batch keeps the valid plays (first per key in page order) and looks
them up among those of earlier micro-batches, reading only the play dates it
carries.  Late plays are never dropped.  A play that arrives again from an
earlier page takes the place of the one counted so far, so in the end every play
has the details that a load of all pages at once would give it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.time import EASTERN, local_date
from playlog.operators.normalize import extract_plays, flatten_items
from playlog.operators.sequence import fill_forward, previous, slice_in_order
from playlog.operators.validate import kept_rows
from playlog.plans.sessions import after_gap, sessionize
from playlog.sources.warehouse import date_ranges, within
from playlog.streaming.ingest import page_stream
from playlog.streaming.state import StateRuns

PLAY = "unique_id string, track_id string, time_played timestamp_ntz, batch_id bigint, item_pos int, duration_ms bigint"
#: What a play adds to the totals: nothing but the difference in length when it takes the place of another.
COUNTED = f"{PLAY}, plays bigint, listened_ms bigint"
FRAGMENT = "play_date date, start timestamp_ntz, end timestamp_ntz, plays bigint, tracks array<string>"


def first_plays(plays: DataFrame) -> DataFrame:
    """The play of each key that comes first in page order."""
    others = [c for c in plays.columns if c not in ("unique_id", "batch_id", "item_pos")]
    first = F.min(F.struct("batch_id", "item_pos", *others)).alias("first")
    return plays.groupBy("unique_id").agg(first).select("unique_id", "first.*")


def _run_stream(
    pages: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, tz: str, available_now: bool
) -> StreamingQuery:
    """Calls ``update`` with the valid plays of every micro-batch that has any, which are computed once."""

    def each(batch: DataFrame, epoch: int) -> None:
        extracted = extract_plays(flatten_items(batch, distinct=False), tz, "duration_ms")
        plays = kept_rows("tracks_played", extracted, "track_id", "time_played", "duration_ms").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not plays.isEmpty():
                update(plays, epoch)
        finally:
            plays.unpersist()

    writer = pages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------- totals


def _deltas(spark: SparkSession, state: str, by: Callable[[DataFrame], DataFrame]) -> StateRuns:
    totals = by(spark.createDataFrame([], COUNTED))
    schema = ", ".join(f"{name} {kind}" for name, kind in totals.dtypes)
    return StateRuns(spark, f"{state}/deltas", schema, lambda rows: rows)


def start_play_totals(
    spark: SparkSession,
    pages_folder: str,
    state: str,
    by: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    tz: str = EASTERN,
    pattern: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the totals ``by(plays)`` under ``state``; read them with :func:`running_totals`.

    ``by`` maps plays (unique_id, track_id, time_played, plays, listened_ms) to
    a grouped frame of sums of the last two.
    """
    seen, deltas = StateRuns(spark, f"{state}/plays", COUNTED, first_plays), _deltas(spark, state, by)

    def update(plays: DataFrame, epoch: int) -> None:
        earlier = seen.read(epoch).where(within(F.col("time_played"), date_ranges(plays)))
        counted = first_plays(earlier).select("unique_id", F.struct("batch_id", "item_pos", "duration_ms").alias("old"))
        place = F.struct("batch_id", "item_pos") < F.struct("old.batch_id", "old.item_pos")
        better = plays.join(counted, "unique_id", "left").where(F.col("old").isNull() | place)
        length = lambda c: F.coalesce(c, F.lit(0))
        new = better.withColumn("plays", F.when(F.col("old").isNull(), 1).otherwise(0).cast("long")).withColumn(
            "listened_ms", length("duration_ms") - length("old.duration_ms")
        )
        # in order of time, so that a look-up by date skips most of a file
        seen.write(new.sortWithinPartitions("time_played"), epoch)
        deltas.write(by(seen.of(epoch)), epoch)
        seen.merge(epoch)
        deltas.merge(epoch)

    return _run_stream(page_stream(spark, pages_folder, pattern, max_files), update, checkpoint, tz, available_now)


def running_totals(
    spark: SparkSession, state: str, keys: list[str], by: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Current totals per group (empty before any play)."""
    deltas = _deltas(spark, state, by).read().drop("epoch")
    values = [c for c in deltas.columns if c not in keys]
    return deltas.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in values])


def plays_per_track(new: DataFrame) -> DataFrame:
    return new.groupBy("track_id").agg(F.sum("plays").alias("plays"))


def listening_per_day(new: DataFrame) -> DataFrame:
    return new.groupBy(local_date("time_played").alias("play_date")).agg(
        F.sum("plays").alias("plays"), F.sum("listened_ms").alias("listened_ms")
    )


# ---------------------------------------------------------------- sessions


def _latest(fragments: DataFrame) -> DataFrame:
    """The sessions of every date as its last micro-batch left them."""
    latest = fragments.groupBy("play_date").agg(F.max("epoch").alias("epoch"))
    return fragments.join(latest, ["play_date", "epoch"])


def _fragments(spark: SparkSession, state: str) -> StateRuns:
    return StateRuns(spark, f"{state}/fragments", FRAGMENT, _latest)


def start_sessions(
    spark: SparkSession,
    pages_folder: str,
    state: str,
    checkpoint: str,
    tz: str = EASTERN,
    pattern: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain listening sessions under ``state``; read them with :func:`running_sessions`.

    New plays can open sessions, lengthen them or close the pause between two.
    So the sessions of every date that a micro-batch adds plays to are found
    again, cut at midnight; other dates keep theirs.
    """
    seen, fragments = StateRuns(spark, f"{state}/plays", PLAY, first_plays), _fragments(spark, state)

    def update(plays: DataFrame, epoch: int) -> None:
        known = seen.read(epoch).where(within(F.col("time_played"), date_ranges(plays)))
        seen.write(plays.join(known, "unique_id", "left_anti").sortWithinPartitions("time_played"), epoch)
        new = seen.of(epoch)
        days = new.select(local_date("time_played").alias("play_date")).distinct()
        touched = seen.read(epoch + 1).where(within(F.col("time_played"), date_ranges(new)))
        touched = touched.withColumn("play_date", local_date("time_played")).join(days, "play_date", "left_semi")
        found = sessionize(touched).groupBy(local_date("time_played").alias("play_date"), "session_start").agg(
            F.min("time_played").alias("start"),
            F.max("time_played").alias("end"),
            F.count("*").alias("plays"),
            F.collect_set("track_id").alias("tracks"),
        )
        fragments.write(found, epoch)
        seen.merge(epoch)
        fragments.merge(epoch)

    return _run_stream(page_stream(spark, pages_folder, pattern, max_files), update, checkpoint, tz, available_now)


def running_sessions(spark: SparkSession, state: str) -> DataFrame:
    """Current sessions; those that go on past midnight are put together again."""
    order = ["start"]
    sliced = slice_in_order(_latest(_fragments(spark, state).read()).drop("epoch"), order)
    prev = previous(sliced, order, ["end"])
    opens = F.col("prev_end").isNull() | after_gap("start", "prev_end")
    whole = fill_forward(prev, order, F.when(opens, F.col("start")), "session_start")
    return whole.groupBy("session_start").agg(
        F.max("end").alias("session_end"),
        F.sum("plays").alias("plays"),
        F.size(F.array_distinct(F.flatten(F.collect_list("tracks")))).cast("long").alias("distinct_tracks"),
    )
