"""The warehouse: four insert-only Parquet tables in one folder.

``tracks_played`` is partitioned by ``play_date`` (the wall-clock date of
``time_played``) so that date-bounded reports and the incremental key lookup
read only the dates they need.  Staging and rejected tables live beside them.
Parquet enforces no keys, so integrity rests on the load (check, keep-first,
anti join) with one writer at a time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.time import local_date
from playlog.schemas import LOAD_ORDER, TABLES


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four warehouse tables stored as ``<folder>/<table>.parquet``."""
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}.parquet") for name, (schema, _) in TABLES.items()}


def within(when: Column, ranges: list[tuple]) -> Column:
    """Whether a date or zone-less time lies in one of the inclusive date ranges, or is null."""
    day = lambda d: F.lit(d).cast("date").cast("timestamp_ntz")
    inside = ((when >= day(a)) & (when < day(b + dt.timedelta(days=1))) for a, b in ranges)
    return reduce(Column.__or__, inside, when.isNull())


def date_ranges(plays: DataFrame, most: int = 60) -> list[tuple[dt.date, dt.date]]:
    """The dates of some plays as at most ``most`` inclusive ranges; the smallest gaps are bridged first."""
    days = sorted(r[0] for r in plays.select(F.to_date("time_played")).distinct().collect() if r[0] is not None)
    gaps = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[: most - 1]
    cuts = sorted(i for i in gaps if (days[i] - days[i - 1]).days > 1)
    return [(days[a], days[b - 1]) for a, b in zip([0, *cuts], [*cuts, len(days)]) if b > a]


#: A data file below this size is small; a rewritten table gets files of about three times as much.
SMALL_FILE = 64 << 20
#: Folder of the plays without a time.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
QUARANTINE = "tracks_played_quarantine"


class Warehouse:
    """Path-based Parquet warehouse rooted at ``root`` (a shared folder).

    ``base`` optionally names a read-only snapshot folder holding
    ``<table>.parquet`` files (an archive of earlier loads).  Each table is
    then the snapshot's rows plus the rows appended under ``root``; the
    snapshot is never copied or modified.
    """

    PARTITION = "play_date"

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def create(self) -> Warehouse:
        """Create the tables that do not exist yet, empty but readable by any reader; finish a rewrite that stopped."""
        for name in LOAD_ORDER:
            self._finish_rewrite(name)
            if not self._exists(self.path(name)):
                schema, _ = TABLES[name]
                # the partition of plays without a time stands for a partitioned table that has no rows yet
                empty = f"/{self.PARTITION}={NO_DATE}" if name == "tracks_played" else ""
                self._no_rows(schema).write.parquet(self.path(name) + empty)
        return self

    def _no_rows(self, schema: T.StructType) -> DataFrame:
        return self.spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))

    def _write(self, table: str, df: DataFrame, mode: str) -> int:
        by = []
        if table == "tracks_played":
            by = [self.PARTITION]
            # a date goes to one task, so it gets few files; Spark splits a date with many rows
            df = df.withColumn(self.PARTITION, local_date("time_played")).hint("rebalance", self.PARTITION)
        written = Observation()
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
        df.write.mode(mode).partitionBy(*by).parquet(self.path(table))
        return written.get["rows"]

    def _snapshot(self, name: str) -> DataFrame | None:
        if self.base is None:
            return None
        schema, _ = TABLES[name]
        return self.spark.read.schema(schema).parquet(f"{self.base}/{name}.parquet")

    def _own(self, name: str) -> DataFrame:
        schema, _ = TABLES[name]
        if name == "tracks_played":
            schema = T.StructType(schema.fields + [T.StructField(self.PARTITION, T.DateType())])
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """A table with exactly its warehouse columns, read afresh."""
        schema, _ = TABLES[name]
        df = self._own(name).select(*schema.fieldNames())
        snap = self._snapshot(name)
        return df if snap is None else snap.unionByName(df)

    def plays_on(self, ranges: list[tuple]) -> DataFrame:
        """Plays whose date lies in one of the ranges, plus those without a time; prunes partitions.

        Every key embeds its wall-clock time, so the key of a play can only sit
        in the partition of its date, or in that of the rows without a time.
        """
        df = self._own("tracks_played").where(within(F.col(self.PARTITION), ranges))
        df = df.select("unique_id", "track_id", "time_played")
        snap = self._snapshot("tracks_played")
        if snap is None:
            return df
        # the snapshot is not partitioned; the bounds still skip row groups by their statistics
        return snap.where(within(F.col("time_played"), ranges)).unionByName(df)

    def unseen(self, table: str, staging: DataFrame) -> DataFrame:
        """The staged rows whose key the table lacks; for plays only the dates of the staged ones are read.

        Plays in quarantine count as known, so no load brings them back.
        """
        _, key = TABLES[table]
        existing = self.plays_on(date_ranges(staging)) if table == "tracks_played" else self.table(table)
        keys = existing.select(key)
        if table == "tracks_played" and self._exists(self.path(QUARANTINE)):
            keys = keys.unionByName(self.quarantined().select(key))
        return staging.join(keys, key, "left_anti")

    def plays_since(self, day: dt.date) -> DataFrame:
        """Plays on or after a date; reads no earlier partition."""
        return self.plays_on([(day, dt.date.max - dt.timedelta(days=1))]).where(F.col("time_played").isNotNull())

    def tables(self, since: dt.date | None = None) -> dict[str, DataFrame]:
        """The four tables; ``since`` leaves out the plays before a date."""
        plays = {"tracks_played": self.plays_since(since)} if since else {}
        return {name: self.table(name) for name in LOAD_ORDER} | plays

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows to a table; returns how many."""
        return self._write(table, df, "append")

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table (used to seed or rebuild, never by the insert-only load)."""
        self._write(table, df, "overwrite")

    def files(self, table: str) -> DataFrame:
        """The data files of a table: folder (the date of a partition, else empty) and length in bytes."""
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listed = listed.option("pathGlobFilter", "*.parquet").load(self.path(table))
        return listed.select(F.regexp_extract("path", f"/{self.PARTITION}=([^/]+)/", 1).alias("folder"), "path", "length")

    def _folder(self, table: str) -> Column:
        """The folder in which a row is stored, as ``files`` names it."""
        if table != "tracks_played":
            return F.lit("")
        return F.coalesce(local_date("time_played").cast("string"), F.lit(NO_DATE))

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Replace a table, or of the plays only those dates that ``df`` has rows for, in few large files.

        ``df`` may read the table itself.  The new rows are first kept beside
        the table, so a run that stops while it is replaced loses nothing: the
        next ``create``, with which every load begins, finishes the job.
        """
        _, key = TABLES[table]
        held = self.files(table).groupBy("folder").agg(F.sum("length").alias("bytes"), F.count("*").alias("files"))
        pieces = F.greatest(F.lit(1), F.least(F.floor(F.col("bytes") / (3 * SMALL_FILE)), F.col("files") - 1))
        held = held.select("folder", pieces.alias("pieces"))
        rows = df.withColumn("folder", self._folder(table)).join(held, "folder", "left")
        piece = F.pmod(F.xxhash64(key), F.coalesce("pieces", F.lit(1)))
        self.replace_aux(f"{table}_rewrite", rows.withColumn("piece", piece).drop("pieces"))
        self._finish_rewrite(table)

    def _finish_rewrite(self, table: str) -> None:
        kept = f"{table}_rewrite"
        # without this mark the new rows are incomplete, and the table was not touched yet
        if not self._exists(self.path(f"{kept}/_SUCCESS")):
            return
        rows = self.spark.read.parquet(self.path(kept))
        if rows.isEmpty():
            return
        schema, _ = TABLES[table]
        by = [self.PARTITION] if table == "tracks_played" else []
        dates = [local_date("time_played").alias(self.PARTITION)] if by else []
        writer = rows.repartition("folder", "piece").select(*schema.fieldNames(), *dates).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(self.path(table))
        self.replace_aux(kept, self._no_rows(rows.schema))

    def compact(self, table: str) -> None:
        """Merge the small data files of a table, date by date for plays; a folder with at most one keeps its files."""
        small = self.files(table).where(F.col("length") < SMALL_FILE)
        due = small.groupBy("folder").count().where("count > 1").select("folder")
        if due.isEmpty():
            return
        rows = self._own(table)
        if table == "tracks_played":
            dated = due.where(F.col("folder") != NO_DATE)
            rows = self._own(table).where(within(F.col(self.PARTITION), date_ranges(dated.select(F.to_date("folder").alias("time_played")))))
        schema, _ = TABLES[table]
        rows = rows.withColumn("folder", self._folder(table)).join(due, "folder", "left_semi")
        self.rewrite(table, rows.select(*schema.fieldNames()))

    def require_own_rows(self) -> None:
        """Fails where the warehouse builds on a snapshot, whose rows cannot be changed."""
        if self.base is not None:
            raise ValueError("the rows of a read-only snapshot cannot be changed")

    def quarantined(self) -> DataFrame:
        """Plays taken out of the play table."""
        schema, _ = TABLES["tracks_played"]
        if not self._exists(self.path(QUARANTINE)):
            return self._no_rows(schema)
        return self.spark.read.schema(schema).parquet(self.path(QUARANTINE))

    def quarantine_since(self, day: dt.date) -> DataFrame:
        """Move all plays on or after a date out of the play table; returns everything in quarantine.

        They are stored in quarantine before their dates are emptied, so a run
        that stops in between is completed by the next one.
        """
        self.require_own_rows()
        schema, key = TABLES["tracks_played"]
        plays = self.plays_since(day)
        dates = [r[0] for r in plays.select(local_date("time_played")).distinct().collect()]
        if dates:
            fresh = plays.join(self.quarantined().select(key), key, "left_anti")
            fresh.write.mode("append").parquet(self.path(QUARANTINE))
        for date in dates:
            self._no_rows(schema).write.mode("overwrite").parquet(f"{self.path('tracks_played')}/{self.PARTITION}={date}")
        return self.quarantined()

    def replace_aux(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a staging table and return it read back."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def stored(self, name: str, schema: str) -> DataFrame | None:
        """A table kept beside the four, or None before its first write."""
        return self.spark.read.schema(schema).parquet(self.path(name)) if self._exists(self.path(name)) else None

    def replace_partitions(self, name: str, df: DataFrame, by: str) -> None:
        """Rewrite only those partitions of a table kept beside the four that ``df`` has rows for."""
        writer = df.repartition(by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(by).parquet(self.path(name))

    def keep_rejected(self, df: DataFrame, load_id: int) -> DataFrame:
        """Add a load's rejected rows to those of earlier loads and return them read back.

        A load repeated under the same id replaces its own rows.
        """
        return self.replace_aux(f"rejected/load_id={load_id}", df)

    def restore(self, tables: dict[str, DataFrame]) -> Warehouse:
        """Replace tables with the given rows (a snapshot restore)."""
        for name, rows in tables.items():
            schema, _ = TABLES[name]
            self.replace(name, rows.select(*[f.name for f in schema.fields]))
        return self
