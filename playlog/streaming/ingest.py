"""Load pages into the warehouse as they arrive.

The warehouse itself is the stream's state: every micro-batch runs the batch
load (check, keep-first, anti join, append) against the tables as they then
stand.  No watermark is used, so a play is accepted however late it arrives,
and a micro-batch replayed after a failure adds nothing twice.  Progress is
kept in the query's checkpoint folder.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.time import EASTERN
from playlog.operators.load import ingest
from playlog.schemas import PAGE


def table_files(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """Folder and file name pattern to stream a table from, be it one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table, None
    return path.getParent().toString(), path.getName()


def page_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Pages arriving as Parquet files in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(PAGE)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_ingest_stream(
    spark: SparkSession,
    pages_folder: str,
    warehouse,
    checkpoint: str,
    tz: str = EASTERN,
    pattern: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading the pages arriving in ``pages_folder``; returns the running query."""
    # each stream numbers its micro-batches from zero; a replayed one gets the id it had
    stream_id = zlib.crc32(checkpoint.encode()) >> 1

    def load(batch: DataFrame, epoch_id: int) -> None:
        ingest(batch, warehouse, tz, load_id=stream_id << 32 | epoch_id)

    writer = page_stream(spark, pages_folder, pattern, max_files).writeStream.foreachBatch(load)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
