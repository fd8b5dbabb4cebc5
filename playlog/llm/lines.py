"""Removes lines that many documents repeat, remembering seen lines in levelled sorted runs.

A line is known by a 128-bit hash.  Batches of documents arrive one after the
other, those with the largest doc_id first.  Each batch is merge-anti-joined
with the runs written so far: hashes in no run are new, their lines stay, and
they become a run of their own.  Four runs of a level are merged into one run of
the next level, so a hash is rewritten only a logarithmic number of times and a
batch meets few runs.

Runs are bucketed and sorted by hash: joining one shuffles only the batch.  A
batch is reduced to one row for each hash before that, so a line that a third of
all documents hold is a single row.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.session import WorkTables, work_path

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 8
#: Runs of a level that are merged into one of the next level.
FAN = 4
#: ASCII white space stripped from both ends of a line.
SPACE = " \t\n\x0b\x0c\r"
HASH = ["hash", "hash2"]


class SortedRuns:
    """Rows with distinct hashes, kept as levels of bucketed tables sorted by hash."""

    def __init__(self, spark: SparkSession, fan: int = FAN):
        self.spark, self.fan = spark, fan
        self.levels: list[list[str]] = []
        self.root, self.name = work_path(spark, "runs"), f"runs_{uuid.uuid4().hex[:12]}"
        self.written = 0
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> str:
        table = f"{self.name}_{self.written}"
        self.written += 1
        # one file for each bucket
        dealt = rows.repartition(self.buckets, *HASH)
        writer = dealt.write.format("parquet").bucketBy(self.buckets, *HASH).sortBy(*HASH)
        writer.option("path", f"{self.root}/{table}").saveAsTable(table)
        return table

    def add(self, batch: DataFrame) -> None:
        """Keeps the rows of ``batch`` whose hash no run holds; the batch has a hash once at most."""
        for run in [run for level in self.levels for run in level]:
            batch = batch.join(self.spark.table(run).select(*HASH).hint("merge"), HASH, "left_anti")
        run = self._write(batch)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan:
                break
            merged, self.levels[level] = self.levels[level], []
            run = self._write(self._union(merged))
            for old in merged:
                self._drop(old)

    def _union(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for run in runs[1:]:
            rows = rows.unionByName(self.spark.table(run))
        return rows

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE {table}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def close(self) -> DataFrame:
        """All rows, read from their files; the tables leave the catalog."""
        runs = [run for level in self.levels for run in level]
        schema = self.spark.table(runs[0]).schema
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{run}" for run in runs))


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    folded = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    # lower() folds other letters too, but is much faster where there are none
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(folded)


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped``, in time linear in both."""
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
    end = lambda i: F.coalesce(F.get(dropped, i), F.size(lines))
    parts = F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i)))
    return F.flatten(parts)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES
) -> DataFrame:
    """Removes every long line that many documents hold from all of them but the one with the largest doc_id.

    ``docs`` needs doc_id and text.  Its columns come back with the text cut,
    and with n_lines (before) and n_dropped.  Lines are compared without white
    space at their ends and regardless of the case of A-Z; those of at least
    ``min_chars`` characters in at least ``min_docs`` documents count as
    repeated.  The other lines stay as they are, joined by line feeds.

    A null or empty text is one empty line.  Rows with the same doc_id count as
    one document and keep the same lines; those without a doc_id keep all and
    count for nobody.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "lines")
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    # batch 0 holds the largest ids
    batch = sum((F.when(F.col("doc_id") <= cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    bare = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("doc_id IS NOT NULL")
    lines = bare.select("doc_id", "text_hash", F.posexplode(_split(F.col("text"))).alias("pos", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    lines = work.save(
        lines.select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))
    )
    often = lines.groupBy(*HASH).agg(F.count_distinct("doc_id").alias("docs")).where(F.col("docs") >= min_docs)
    repeated = work.save(lines.join(often.select(*HASH), HASH, "left_semi").withColumn("batch", batch))

    seen = SortedRuns(spark)
    for i in range(len(set(cuts)) + 1):
        seen.add(repeated.where(F.col("batch") == i).groupBy(*HASH).agg(F.max("doc_id").alias("keeper")))
    dropped = repeated.join(seen.close(), HASH).where(F.col("doc_id") < F.col("keeper"))
    dropped = dropped.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    row = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.struct(F.lit(0).alias("_"), *others).alias("others"))
    row = row.join(dropped, ["doc_id", "text_hash"], "left")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    # bound as lambda variables, the lines of a text are split once, not once for every part
    cut = F.transform(
        F.array(F.struct(_split(F.col("text")).alias("lines"), gone.alias("gone"))),
        lambda x: F.struct(
            F.array_join(_without(x["lines"], x["gone"]), "\n").alias("text"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            F.size(x["gone"]).cast("long").alias("n_dropped"),
        ),
    )
    row = row.withColumn("cut", F.explode(cut))
    rest = [F.col("others")[c].alias(c) for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    return row.select("doc_id", "cut.text", *rest, "cut.n_lines", "cut.n_dropped")
