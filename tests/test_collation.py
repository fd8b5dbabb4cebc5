"""Rankings with names grouped regardless of case and accents (made-up names)."""

import datetime as dt

from playlog.plans import reports


AS_OF = dt.date(2024, 6, 7)


def _tables(spark):
    artists = spark.createDataFrame(
        [("a1", "Zoé", "u"), ("a2", "zoe", "u"), ("a3", "ZOE", "u"), ("a4", "zoe ", "u"), ("a5", "Ana", "u")],
        "artist_id string, artist_name string, artist_url string",
    )
    tracks = spark.createDataFrame(
        [(f"t{i}", "Song", 1000, "u", "al", f"a{i}") for i in range(1, 6)],
        "track_id string, track_name string, duration int, track_url string, album_id string, artist_id string",
    )
    day = dt.datetime(2024, 6, 5, 12, 0, 0)
    plays = spark.createDataFrame(
        [(f"t{i}|{n}", f"t{i}", day) for i, n in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 6)]],
        "unique_id string, track_id string, time_played timestamp_ntz",
    )
    albums = spark.createDataFrame([], "album_id string, album_name string, release_date date, album_url string, artist_id string")
    return {"artists": artists, "tracks": tracks, "tracks_played": plays, "albums": albums}


def test_case_and_accent_variants_merge_but_spaces_do_not(spark):
    t = _tables(spark)
    got = [tuple(r) for r in reports.top_artists(t, AS_OF, collation="UNICODE_CI_AI").collect()]
    assert got == [("ZOE", 3), ("Ana", 2), ("zoe ", 1)]
    exact = [tuple(r) for r in reports.top_artists(t, AS_OF).collect()]
    assert exact == [("Ana", 2), ("ZOE", 1), ("Zoé", 1), ("zoe", 1), ("zoe ", 1)]
    tracks = [tuple(r) for r in reports.top_tracks(t, AS_OF, collation="UNICODE_CI_AI").collect()]
    assert tracks == [("Song", "ZOE", 3), ("Song", "Ana", 2), ("Song", "zoe ", 1)]
