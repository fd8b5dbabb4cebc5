"""Streams over tables kept as one file or as a folder of part files."""

import tempfile
from pathlib import Path

import pytest

from playlog.plans import streams
from tests.helpers import assert_same, spark_rows


@pytest.mark.parametrize("job", [streams.ingest_stream, streams.stream_track_counts, streams.stream_daily_listening])
def test_part_files_stream_like_one_file(spark, sf0001, job):
    folder = tempfile.mkdtemp(prefix="run-")
    for table in Path(sf0001).glob("*.parquet"):
        (Path(folder) / table.name).symlink_to(table)
    (Path(folder) / "recent_pages.parquet").unlink()
    spark.read.parquet(f"{sf0001}/recent_pages.parquet").repartition(3).write.parquet(f"{folder}/recent_pages.parquet")
    whole = spark_rows(job(spark, sf0001))
    assert len(whole) > 3
    assert_same(spark_rows(job(spark, folder)), whole)
