"""The two routes from a play to an artist.

Through its track (``tracks.artist_id``, the album's first credit) or through
its track's album (``albums.artist_id``, the track's first credit).  They can
disagree; each report uses the route it has always used.  All joins are inner
equi-joins on one key; Spark picks broadcast or sort-merge from the measured
size of each side, and adaptive execution splits a skewed key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_tracks(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    return plays.join(tracks, "track_id", "inner")


def with_track_artists(plays: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    return with_tracks(plays, tracks).join(artists, "artist_id", "inner")


def with_albums(plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    joined = with_tracks(plays, tracks.drop("artist_id"))
    return joined.join(albums, "album_id", "inner").join(artists, "artist_id", "inner")


def plays_per_track(plays: DataFrame) -> DataFrame:
    """Plays counted per track id before any join.

    Every play report only needs counts per track, so the play table is
    reduced (map-side first) to one row per track id before it meets the
    dimensions; a track holding a large share of all plays becomes one row.
    """
    return plays.groupBy("track_id").agg(F.count("*").alias("n"))
