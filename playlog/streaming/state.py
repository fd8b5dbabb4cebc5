"""State of a stream, kept as runs of rows that are merged while the stream runs.

Every micro-batch writes one run.  Once ``fan`` runs of a level are there they
are merged into one of the next level, so a state of many micro-batches still
has few files, and a row is rewritten only a logarithmic number of times.  A
run counts once it is complete, and a merged one hides the runs it was made
from.  A micro-batch repeated after a failure ignores what it wrote before and
writes it again, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN = 8


class Run(NamedTuple):
    level: int
    first: int
    last: int


class StateRuns:
    """Rows under one folder; ``combine`` reduces the rows of several runs to those still needed."""

    def __init__(self, spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame], fan: int = FAN):
        self.spark, self.root, self.combine, self.fan = spark, root, combine, fan
        self.schema = f"{schema}, epoch bigint"
        self.made: set[Run] = set()

    def _hadoop(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _path(self, run: Run) -> str:
        return f"{self.root}/{run.level}-{run.first}-{run.last}"

    def runs(self, before: int | None = None) -> list[Run]:
        """Complete runs of the micro-batches before one, without those hidden by a merged run."""
        folder, fs = self._hadoop(self.root)
        if not fs.exists(folder):
            return []
        done = []
        for entry in fs.listStatus(folder):
            run = Run(*map(int, entry.getPath().getName().split("-")))
            marker, _ = self._hadoop(f"{self._path(run)}/_SUCCESS")
            if (before is None or run.last < before) and fs.exists(marker):
                done.append(run)
        hides = lambda a, b: a.level > b.level and a.first <= b.first and b.last <= a.last
        return sorted((r for r in done if not any(hides(other, r) for other in done)), key=lambda r: r.first)

    def _read(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, runs))

    def read(self, before: int | None = None) -> DataFrame:
        return self._read(self.runs(before))

    def of(self, epoch: int) -> DataFrame:
        """What one micro-batch has just written."""
        return self._read([Run(0, epoch, epoch)])

    def _write(self, df: DataFrame, run: Run) -> None:
        df.select(*self._read([]).columns).write.mode("overwrite").parquet(self._path(run))
        self.made.add(run)

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write a micro-batch's run."""
        self._write(df.withColumn("epoch", F.lit(epoch).cast("long")), Run(0, epoch, epoch))

    def merge(self, epoch: int) -> None:
        """Merge full levels, at the end of a micro-batch.

        Runs merged by earlier micro-batches are deleted if this object wrote
        them; the current one's inputs stay, as it may have to be repeated.
        """
        live = self.runs(epoch)
        for run in [r for r in self.made if r.last < epoch and not any(r == x for x in live)]:
            path, fs = self._hadoop(self._path(run))
            fs.delete(path, True)
            self.made.discard(run)
        level = 0
        while len(full := [r for r in self.runs(epoch + 1) if r.level == level]) >= self.fan:
            self._write(self.combine(self._read(full)), Run(level + 1, full[0].first, full[-1].last))
            level += 1
