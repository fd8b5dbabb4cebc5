"""Explicit schemas for the raw pages and the four warehouse tables.

Pages are read with only the fields the load uses: Parquet and JSON readers
then skip everything else, including nested fields, at the scan.
"""

from pyspark.sql import types as T

_URLS = T.StructType([T.StructField("web", T.StringType())])

TRACK_ARTIST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("external_urls", _URLS),
    ]
)

ALBUM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("release_date_precision", T.StringType()),
        T.StructField("external_urls", _URLS),
        T.StructField("artists", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
    ]
)

TRACK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("external_urls", _URLS),
        T.StructField("artists", T.ArrayType(TRACK_ARTIST)),
        T.StructField("album", ALBUM),
    ]
)

ITEM = T.StructType([T.StructField("played_at", T.StringType()), T.StructField("track", TRACK)])

ITEMS = T.ArrayType(ITEM)

# A saved page as the collector stores it (one row per fetch).
PAGE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("items", ITEMS),
    ]
)

def _with_field(struct: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    """The struct with a field added, or with another type for the field it has."""
    return T.StructType([f for f in struct.fields if f.name != name] + [T.StructField(name, kind)])


# Items with what only some jobs read: the names of all credits, and where a play was started from.
CREDITED_ITEM = _with_field(
    ITEM, "track", _with_field(TRACK, "album", _with_field(ALBUM, "artists", T.ArrayType(TRACK_ARTIST)))
)
CONTEXT = T.StructType([T.StructField("type", T.StringType()), T.StructField("uri", T.StringType())])
CONTEXT_ITEM = _with_field(ITEM, "context", CONTEXT)

# A saved raw response (one row per fetch, body as received).
RESPONSE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_url", T.StringType()),
    ]
)

ALBUMS = T.StructType(
    [
        T.StructField("album_id", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("album_url", T.StringType()),
        T.StructField("artist_id", T.StringType()),
    ]
)

TRACKS = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("track_url", T.StringType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
    ]
)

PLAYS = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("time_played", T.TimestampNTZType()),
    ]
)

# Warehouse table name -> (schema, key column), in load order.
TABLES = {
    "albums": (ALBUMS, "album_id"),
    "artists": (ARTISTS, "artist_id"),
    "tracks": (TRACKS, "track_id"),
    "tracks_played": (PLAYS, "unique_id"),
}

LOAD_ORDER = ("albums", "artists", "tracks", "tracks_played")

# Longest text a warehouse column holds (varchar(255)), in characters.
MAX_TEXT = 255
