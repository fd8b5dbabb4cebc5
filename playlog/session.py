"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "playlog", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            conf = {"spark.driver.memory": "8g", **conf}
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and warehouses only below it.  When the
    session names none, a local session gets a fresh folder of its own; a
    cluster session must be configured with a shared one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="playlog-")
    sc.setCheckpointDir(local)
    return local


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Lets tasks hand at most ``size`` of rows to Python at once, from now on in this session.

    Spark's default is by number of rows, 10,000: of long texts that is tens of
    megabytes, which the task and its Python worker hold several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/playlog-work/{name}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Intermediate tables of one run, written as Parquet below the shared folder.

    A written table cuts the lineage, survives lost executors and has a known
    size, so Spark broadcasts it only when it is small.  ``drop`` deletes a
    table this object wrote once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self._tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, *sort: str) -> DataFrame:
        path = f"{self.root}/{len(self._tables)}"
        # nothing reads the shuffled rows again once the table is written, so their files need not wait for the garbage collector
        clean = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(clean, None)
        self.spark.conf.set(clean, "true")
        try:
            (df.sortWithinPartitions(*sort) if sort else df).write.parquet(path)
        finally:
            self.spark.conf.unset(clean) if before is None else self.spark.conf.set(clean, before)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((out, path))
        return out

    def drop(self, df: DataFrame) -> None:
        written = next(path for table, path in self._tables if table is df)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
