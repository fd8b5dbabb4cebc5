"""From saved pages to per-item rows of the four warehouse tables.

``flatten_items`` explodes pages into one flat row per listened item, keeping
``batch_id`` and ``item_pos`` (0 is the newest item of a page).  The
``extract_*`` operators then pick each table's columns, one row per item:

* albums credit the **track's** first artist,
* tracks credit the **album's** first artist,
* artists are the track's first credit only,
* plays carry a key built from the track id and the local wall clock.

These crossed credits are how the warehouse has always been loaded, and the
reports depend on them, so they are kept as they are.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.dates import complete_release_date
from playlog.functions.time import EASTERN, local_play_time, play_key

ORDER = ("batch_id", "item_pos")


def flatten_items(pages: DataFrame, distinct: bool = True, **more: Callable[[Column], Column]) -> DataFrame:
    """One flat row per element of ``pages.items``.

    Repeated copies of a page (equal ``batch_id``) are dropped when
    ``distinct`` is set.  Keyed results that keep the first row per key in
    ``(batch_id, item_pos)`` order collapse copies by themselves, so they may
    pass ``distinct=False`` and save that shuffle.  ``more`` names further
    columns, each a function of the item.
    """
    # before a plain posexplode Spark tests each page for items, and parses a raw response again for every test
    exploded = pages.select(
        "batch_id",
        "fetched_at",
        F.posexplode_outer("items").alias("item_pos", "item"),
    ).where(F.col("item_pos").isNotNull())
    track = F.col("item.track")
    album = track["album"]
    first_artist = F.get(track["artists"], 0)
    flat = exploded.select(
        "batch_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        "fetched_at",
        F.col("item.played_at").alias("played_at"),
        track.isNull().alias("track_is_null"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        track["duration_ms"].alias("duration_ms"),
        track["external_urls"]["web"].alias("track_url"),
        album["id"].alias("album_id"),
        album["name"].alias("album_name"),
        album["release_date"].alias("release_date_raw"),
        album["release_date_precision"].alias("precision_raw"),
        album["external_urls"]["web"].alias("album_url"),
        F.get(album["artists"], 0)["id"].alias("album_artist_id"),
        first_artist["id"].alias("artist_id"),
        first_artist["name"].alias("artist_name"),
        first_artist["external_urls"]["web"].alias("artist_url"),
        track["artists"]["id"].alias("artist_ids"),
        *(value(F.col("item")).alias(name) for name, value in more.items()),
    )
    return flat.dropDuplicates(list(ORDER)) if distinct else flat


def explode_items(pages: DataFrame) -> DataFrame:
    """batch_id, item_pos, played_at and track_id of every item, copies dropped."""
    return flatten_items(pages).select(*ORDER, "played_at", "track_id")


def extract_albums(items: DataFrame) -> DataFrame:
    return items.select(
        *ORDER,
        "album_id",
        "album_name",
        complete_release_date("release_date_raw", "precision_raw").alias("release_date"),
        "album_url",
        "artist_id",
    )


def extract_artists(items: DataFrame) -> DataFrame:
    return items.select(*ORDER, "artist_id", "artist_name", "artist_url")


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def duration_in_range(duration_ms) -> F.Column:
    d = F.col(duration_ms) if isinstance(duration_ms, str) else duration_ms
    return d.between(INT_MIN, INT_MAX)


def extract_tracks(items: DataFrame, keep_raw_duration: bool = False, *more: str) -> DataFrame:
    """Track rows; ``duration`` is null when the milliseconds do not fit an INT."""
    cols = [
        *ORDER,
        "track_id",
        "track_name",
        F.when(duration_in_range("duration_ms"), F.col("duration_ms").cast("int")).alias("duration"),
        "track_url",
        "album_id",
        F.col("album_artist_id").alias("artist_id"),
        *more,
    ]
    if keep_raw_duration:
        cols.append("duration_ms")
    return items.select(*cols)


def extract_plays(items: DataFrame, tz: str = EASTERN, *more: str) -> DataFrame:
    """Play rows: key, track id and local wall-clock time (zone-independent)."""
    local = local_play_time("played_at", tz)
    return items.select(
        *ORDER,
        play_key("track_id", local).alias("unique_id"),
        "track_id",
        local.alias("time_played"),
        *more,
    )


EXTRACT = {
    "albums": extract_albums,
    "artists": extract_artists,
    "tracks": lambda items: extract_tracks(items, keep_raw_duration=True),
    "tracks_played": extract_plays,
}
