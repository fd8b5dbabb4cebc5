"""Data-quality views over saved pages and the warehouse.

They explain what the load did and why reports look as they do: crossed
artist credits, merged names, colliding play keys, references to missing
rows, attribute drift that insert-only loads never repair, and fetch gaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.checks import any_too_long
from playlog.functions.time import local_play_time, no_zone_local_time, play_instant, play_seconds
from playlog.operators.dedup import keep_first
from playlog.operators.normalize import ORDER, extract_albums, extract_plays, flatten_items
from playlog.operators.sequence import previous, slice_in_order
from playlog.operators.validate import valid_rows
from playlog.plans.pages import CHECKED_CTE, ITEMS_CTE, RESPONSE_ITEMS_CTE, checked_cte, items_of, recent_pages
from playlog.plans.pages import response_log
from playlog.plans.pages import REFERENCE_SQL as PAGE_SQL
from playlog.schemas import TABLES
from playlog.sources.pages import response_pages
from playlog.sources.warehouse import read_tables


def album_artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums whose items credit different first track artists, and the one kept."""
    albums = extract_albums(items_of(spark, data_dir)).where(F.col("album_id").isNotNull())
    out = albums.groupBy("album_id").agg(
        F.array_sort(F.collect_set("artist_id")).alias("artist_ids"),
        F.min(F.struct(*ORDER, "artist_id"))["artist_id"].alias("kept_artist_id"),
        F.count("*").alias("items"),
    )
    return out.where(F.size("artist_ids") >= 2)


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by two or more ids of one table (exact comparison)."""
    t = read_tables(spark, data_dir)
    parts = []
    for entity, table, key, name in [
        ("artist", "artists", "artist_id", "artist_name"),
        ("album", "albums", "album_id", "album_name"),
        ("track", "tracks", "track_id", "track_name"),
    ]:
        named = t[table].where(F.col(name).isNotNull())
        counts = named.groupBy(F.col(name).alias("name")).agg(F.count_distinct(key).alias("ids"))
        parts.append(counts.where(F.col("ids") >= 2).select(F.lit(entity).alias("entity"), "name", "ids"))
    return reduce(DataFrame.unionByName, parts)


def play_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play keys shared by distinct instants, such as the repeated autumn hour."""
    items = items_of(spark, data_dir, distinct=False)
    keyed = extract_plays(items).select(*ORDER, "unique_id").where(F.col("unique_id").isNotNull())
    keyed = keyed.join(items.select(*ORDER, "played_at", play_seconds("played_at").alias("instant")), list(ORDER))
    out = keyed.groupBy("unique_id").agg(
        F.count_distinct("instant").alias("instants"),
        F.min(F.struct(*ORDER, "played_at"))["played_at"].alias("first_played_at"),
    )
    return out.where(F.col("instants") >= 2)


#: Keys that one task counts at a time.
KEYS_PER_TASK = 500_000

REFERENCES = [
    # (source table, its key, reference column, target table, target key)
    ("tracks_played", "unique_id", "track_id", "tracks", "track_id"),
    ("tracks", "track_id", "album_id", "albums", "album_id"),
    ("tracks", "track_id", "artist_id", "artists", "artist_id"),
    ("albums", "album_id", "artist_id", "artists", "artist_id"),
]


def dangling(t: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for source, key, ref, target, target_key in REFERENCES:
        refs = t[source].where(F.col(ref).isNotNull()).select(F.col(key).alias("source_key"), F.col(ref).alias("ref_id"))
        targets = t[target].select(F.col(target_key).alias("ref_id"))
        missing = refs.join(targets, "ref_id", "left_anti")
        parts.append(
            missing.select(F.lit(source).alias("source_table"), "source_key", F.lit(ref).alias("ref_column"), "ref_id")
        )
    return reduce(DataFrame.unionByName, parts)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse references (play->track, track->album/artist, album->artist) to no row."""
    return dangling(read_tables(spark, data_dir))


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, null keys, repeated keys, over-long text and dangling rows."""
    t = read_tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [_integrity(t, name) for name in TABLES])


def _integrity(t: dict[str, DataFrame], name: str) -> DataFrame:
    """One summary row, added up from three counts: over rows, over keys and over references.

    References are looked up once for each distinct one, so a track that holds
    many of the plays is a single row there.
    """
    schema, key = TABLES[name]
    table = t[name]
    texts = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    null_key = F.col(key).isNull()
    if name == "tracks_played":
        null_key = null_key | F.col("track_id").isNull()
    # nearly every key is a group of its own, so tasks get a fixed number of them instead of a share that grows
    parts = max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), table.count() // KEYS_PER_TASK + 1)
    keys = table.select(key).where(F.col(key).isNotNull()).repartition(parts, key)
    counts = [
        table.agg(
            F.count("*").alias("rows"),
            F.count_if(null_key).alias("null_keys"),
            F.count_if(any_too_long(*texts)).alias("too_long"),
        ),
        keys.groupBy(key).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_keys")),
    ]
    links = [(ref, target, target_key) for source, _, ref, target, target_key in REFERENCES if source == name]
    if links:
        used = table.groupBy(*[ref for ref, _, _ in links]).agg(F.count("*").alias("_n"))
        dangling = F.lit(False)
        for ref, target, target_key in links:
            known = t[target].select(F.col(target_key).alias(f"_t_{ref}")).dropDuplicates()
            used = used.join(known, used[ref] == known[f"_t_{ref}"], "left")
            dangling = dangling | (F.col(ref).isNotNull() & F.col(f"_t_{ref}").isNull())
        counts.append(used.where(dangling).agg(F.sum("_n").alias("dangling")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    merged = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), counts)
    if not links:
        merged = merged.withColumn("dangling", F.lit(0))
    return merged.agg(
        F.lit(name).alias("table_name"), *(total(c) for c in ("rows", "null_keys", "duplicate_keys", "too_long", "dangling"))
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known keys whose incoming attributes differ from the stored row."""
    t = read_tables(spark, data_dir)
    items = items_of(spark, data_dir, distinct=False)
    parts = []
    for table in ("artists", "albums", "tracks"):
        schema, key = TABLES[table]
        incoming = keep_first(valid_rows(table, items), key).select(*schema.fieldNames())
        stored = t[table]
        others = [c for c in schema.fieldNames() if c != key]
        joined = stored.alias("s").join(incoming.alias("i"), key)
        diffs = F.array(
            *[
                F.when(
                    ~F.col(f"s.{c}").eqNullSafe(F.col(f"i.{c}")),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"s.{c}").cast("string").alias("stored_value"),
                        F.col(f"i.{c}").cast("string").alias("incoming_value"),
                    ),
                )
                for c in others
            ]
        )
        exploded = joined.select(F.col(key).alias("key"), F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d"))
        parts.append(exploded.select(F.lit(table).alias("table_name"), "key", "d.*"))
    return reduce(DataFrame.unionByName, parts)


def unparseable_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """played_at texts that give no play time, with item counts and a reason."""
    items = items_of(spark, data_dir)
    bad = items.where(local_play_time("played_at").isNull())
    reason = (
        F.when(F.col("played_at").isNull(), "null").when(no_zone_local_time("played_at"), "no_zone").otherwise("invalid")
    )
    return bad.groupBy("played_at").agg(F.count("*").alias("items")).withColumn("reason", reason)


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages delivered more than once, and whether all copies are identical."""
    parts = []
    for source in ("recent_pages", "response_log"):
        full = spark.read.parquet(f"{data_dir}/{source}.parquet")
        repeated = full.groupBy("batch_id").count().where("count > 1")
        copies = full.join(repeated.select("batch_id"), "batch_id", "left_semi")
        row = F.struct(*[F.col(c) for c in full.columns])
        out = copies.groupBy("batch_id").agg(
            F.count("*").alias("copies"), (F.count_distinct(row) == 1).alias("identical")
        )
        parts.append(out.select(F.lit(source).alias("source"), "batch_id", "copies", "identical"))
    return reduce(DataFrame.unionByName, parts)


def _page_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    items = items_of(spark, data_dir, distinct=False).withColumn("instant", play_instant("played_at"))
    return items.where(F.col("instant").isNotNull()).groupBy("batch_id").agg(
        F.min("instant").alias("oldest"), F.max("instant").alias("newest")
    )


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches whose oldest item is newer than the previous page's newest item."""
    pages = _page_instants(spark, data_dir)
    prev = previous(slice_in_order(pages, ["batch_id"]), ["batch_id"], ["batch_id", "newest"])
    gaps = prev.where(F.col("prev_batch_id").isNotNull() & (F.col("oldest") > F.col("prev_newest")))
    return gaps.select(
        "batch_id",
        F.col("prev_batch_id"),
        F.col("prev_newest").alias("gap_start"),
        F.col("oldest").alias("gap_end"),
        (F.unix_seconds("oldest") - F.unix_seconds("prev_newest")).alias("gap_seconds"),
    )


def late_items(spark: SparkSession, data_dir: str, late_seconds: int = 86_400) -> DataFrame:
    """Plays whose first saved page was fetched more than a day after they were played."""
    items = items_of(spark, data_dir, distinct=False)
    valid = valid_rows("tracks_played", items).select(*ORDER, "unique_id")
    info = items.select(*ORDER, "fetched_at", play_instant("played_at").alias("played_instant"))
    joined = valid.join(info, list(ORDER))
    first = joined.groupBy("unique_id").agg(F.min(F.struct(*ORDER, "fetched_at", "played_instant")).alias("f"))
    delay_us = F.unix_micros("f.fetched_at") - F.unix_micros("f.played_instant")
    late = first.where(delay_us > F.lit(late_seconds * 1_000_000))
    return late.select(
        "unique_id",
        F.col("f.played_instant").alias("played_instant"),
        F.col("f.batch_id").alias("first_batch_id"),
        F.col("f.fetched_at").alias("first_fetched_at"),
        F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
    )


def _first_batch_of_valid_plays(pages: DataFrame) -> DataFrame:
    items = flatten_items(pages, distinct=False)
    valid = valid_rows("tracks_played", items)
    return valid.groupBy("unique_id").agg(F.min("batch_id").alias("first_batch_id"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that only one of the two collectors saw."""
    a = _first_batch_of_valid_plays(recent_pages(spark, data_dir)).withColumn("source", F.lit("recent_pages"))
    b = _first_batch_of_valid_plays(response_pages(response_log(spark, data_dir))).withColumn(
        "source", F.lit("response_log")
    )
    both = a.unionByName(b)
    return (
        both.groupBy("unique_id")
        .agg(F.count("*").alias("_sources"), F.min(F.struct("source", "first_batch_id")).alias("s"))
        .where(F.col("_sources") == 1)
        .select("unique_id", "s.source", "s.first_batch_id")
    )


def batch_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: items, and new plays and tracks it brings when pages load in order."""
    t = read_tables(spark, data_dir)
    # project before dropping page copies, so only two small columns are shuffled
    pages = recent_pages(spark, data_dir).select("batch_id", F.size("items").alias("_n")).dropDuplicates(["batch_id"])
    items = flatten_items(recent_pages(spark, data_dir), distinct=False)
    plays = valid_rows("tracks_played", items).groupBy("unique_id").agg(F.min("batch_id").alias("batch_id"))
    plays = plays.join(t["tracks_played"].select("unique_id"), "unique_id", "left_anti")
    tracks = valid_rows("tracks", items).groupBy("track_id").agg(F.min("batch_id").alias("batch_id"))
    tracks = tracks.join(t["tracks"].select("track_id"), "track_id", "left_anti")
    new_plays = plays.groupBy("batch_id").agg(F.count("*").alias("new_plays"))
    new_tracks = tracks.groupBy("batch_id").agg(F.count("*").alias("new_tracks"))
    base = pages.select("batch_id", F.col("_n").cast("int").alias("items"))
    out = base.join(new_plays, "batch_id", "left").join(new_tracks, "batch_id", "left")
    return out.select(
        "batch_id",
        "items",
        F.coalesce("new_plays", F.lit(0)).cast("long").alias("new_plays"),
        F.coalesce("new_tracks", F.lit(0)).cast("long").alias("new_tracks"),
    )


def page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: items, items without a key, items seen before, and fresh items."""
    items = items_of(spark, data_dir)
    plays = extract_plays(items)
    per_page = plays.groupBy("batch_id").agg(
        F.count("*").alias("items"), F.count_if(F.col("unique_id").isNull()).alias("invalid")
    )
    firsts = plays.where(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(F.min("batch_id").alias("batch_id"))
    fresh = firsts.groupBy("batch_id").agg(F.count("*").alias("fresh"))
    pages = recent_pages(spark, data_dir).select("batch_id").distinct()
    out = pages.join(per_page, "batch_id", "left").join(fresh, "batch_id", "left")
    items_n = F.coalesce("items", F.lit(0))
    invalid = F.coalesce("invalid", F.lit(0))
    fresh_n = F.coalesce("fresh", F.lit(0))
    return out.select(
        "batch_id",
        items_n.cast("int").alias("items"),
        invalid.cast("long").alias("invalid"),
        (items_n - invalid - fresh_n).cast("long").alias("seen"),
        fresh_n.cast("long").alias("fresh"),
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the same tables
# registered as views under their names; the tests compare the two.

NAME_COLLISIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {name} AS name, count(DISTINCT {key}) AS ids FROM {table}
WHERE {name} IS NOT NULL GROUP BY {name} HAVING count(DISTINCT {key}) >= 2"""
    for entity, table, key, name in [
        ("artist", "artists", "artist_id", "artist_name"),
        ("album", "albums", "album_id", "album_name"),
        ("track", "tracks", "track_id", "track_name"),
    ]
)

DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_table, s.{key} AS source_key, '{ref}' AS ref_column, s.{ref} AS ref_id
FROM {source} s WHERE s.{ref} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{tkey} = s.{ref})"""
    for source, key, ref, target, tkey in REFERENCES
)


def _integrity_sql(table: str, key: str, texts: list[str], refs: list[tuple[str, str, str]], extra_null: str = "") -> str:
    long = " OR ".join(f"length({c}) > 255" for c in texts)
    dangling = " OR ".join(
        f"({ref} IS NOT NULL AND {ref} NOT IN (SELECT {tkey} FROM {target} WHERE {tkey} IS NOT NULL))"
        for ref, target, tkey in refs
    )
    return f"""SELECT '{table}' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE {key} IS NULL{extra_null}) AS null_keys,
  (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
  count(*) FILTER (WHERE {long}) AS too_long,
  {f"count(*) FILTER (WHERE {dangling})" if refs else "CAST(0 AS BIGINT)"} AS dangling
FROM {table}"""


WAREHOUSE_INTEGRITY_SQL = " UNION ALL ".join(
    [
        _integrity_sql("albums", "album_id", ["album_id", "album_name", "album_url", "artist_id"],
                       [("artist_id", "artists", "artist_id")]),
        _integrity_sql("artists", "artist_id", ["artist_id", "artist_name", "artist_url"], []),
        _integrity_sql("tracks", "track_id", ["track_id", "track_name", "track_url", "album_id", "artist_id"],
                       [("album_id", "albums", "album_id"), ("artist_id", "artists", "artist_id")]),
        _integrity_sql("tracks_played", "unique_id", ["unique_id", "track_id"], [("track_id", "tracks", "track_id")],
                       " OR track_id IS NULL"),
    ]
)

PLAY_KEY_COLLISIONS_SQL = f"""WITH {ITEMS_CTE}
SELECT unique_id, count(DISTINCT date_trunc('second', instant)) AS instants,
       arg_min(played_at, (batch_id, item_pos)) AS first_played_at
FROM ex WHERE unique_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT date_trunc('second', instant)) >= 2"""

ALBUM_ARTIST_CONFLICTS_SQL = f"""WITH {ITEMS_CTE}
SELECT album_id, list_sort(list_distinct(list(artist_id) FILTER (WHERE artist_id IS NOT NULL))) AS artist_ids,
       (list(artist_id ORDER BY batch_id, item_pos))[1] AS kept_artist_id, count(*) AS items
FROM ex WHERE album_id IS NOT NULL GROUP BY album_id HAVING count(DISTINCT artist_id) >= 2"""

UNPARSEABLE_PLAY_TIMES_SQL = rf"""WITH {ITEMS_CTE}
SELECT played_at, count(*) AS items,
       CASE WHEN played_at IS NULL THEN 'null'
            WHEN regexp_full_match(played_at, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?')
                 AND TRY_CAST(played_at AS TIMESTAMP) IS NOT NULL THEN 'no_zone'
            ELSE 'invalid' END AS reason
FROM ex WHERE time_played IS NULL GROUP BY played_at"""

DUPLICATE_PAGES_SQL = """
SELECT 'recent_pages' AS source, batch_id, count(*) AS copies, count(DISTINCT r) = 1 AS identical
FROM recent_pages r GROUP BY batch_id HAVING count(*) > 1
UNION ALL
SELECT 'response_log', batch_id, count(*), count(DISTINCT r) = 1
FROM response_log r GROUP BY batch_id HAVING count(*) > 1"""

FETCH_GAPS_SQL = f"""WITH {ITEMS_CTE},
pi AS (SELECT batch_id, min(date_trunc('second', instant)) AS oldest, max(date_trunc('second', instant)) AS newest
       FROM ex WHERE instant IS NOT NULL GROUP BY 1),
o AS (SELECT *, lag(batch_id) OVER (ORDER BY batch_id) AS prev_batch_id,
             lag(newest) OVER (ORDER BY batch_id) AS prev_newest FROM pi)
SELECT batch_id, prev_batch_id, prev_newest AS gap_start, oldest AS gap_end,
       CAST(epoch(oldest) - epoch(prev_newest) AS BIGINT) AS gap_seconds
FROM o WHERE prev_batch_id IS NOT NULL AND oldest > prev_newest"""

LATE_ITEMS_SQL = f"""WITH {CHECKED_CTE},
v AS (SELECT * FROM chk WHERE r_plays IS NULL
      QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY batch_id, item_pos) = 1)
SELECT unique_id, date_trunc('second', instant) AS played_instant, batch_id AS first_batch_id,
       fetched_at AS first_fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(date_trunc('second', instant))) / 1000000) AS BIGINT) AS delay_seconds
FROM v WHERE epoch_us(fetched_at) - epoch_us(date_trunc('second', instant)) > 86400000000"""

PAGE_OVERLAP_SQL = f"""WITH {ITEMS_CTE},
f AS (SELECT unique_id, min(batch_id) AS batch_id FROM ex WHERE unique_id IS NOT NULL GROUP BY 1),
per AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE unique_id IS NULL) AS bad FROM ex GROUP BY 1),
fr AS (SELECT batch_id, count(*) AS fresh FROM f GROUP BY 1)
SELECT pg.batch_id, CAST(coalesce(per.n, 0) AS INTEGER) AS items, coalesce(per.bad, 0) AS invalid,
       coalesce(per.n, 0) - coalesce(per.bad, 0) - coalesce(fr.fresh, 0) AS seen, coalesce(fr.fresh, 0) AS fresh
FROM pg LEFT JOIN per ON per.batch_id = pg.batch_id LEFT JOIN fr ON fr.batch_id = pg.batch_id"""

BATCH_CONTRIBUTION_SQL = f"""WITH {CHECKED_CTE},
np AS (SELECT unique_id, min(batch_id) AS b FROM chk WHERE r_plays IS NULL GROUP BY 1),
np2 AS (SELECT b, count(*) AS n FROM np WHERE unique_id NOT IN (SELECT unique_id FROM tracks_played) GROUP BY 1),
nt AS (SELECT track_id, min(batch_id) AS b FROM chk WHERE r_tracks IS NULL GROUP BY 1),
nt2 AS (SELECT b, count(*) AS n FROM nt
        WHERE track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL) GROUP BY 1)
SELECT pg.batch_id, CAST(len(pg.items) AS INTEGER) AS items, coalesce(np2.n, 0) AS new_plays,
       coalesce(nt2.n, 0) AS new_tracks
FROM pg LEFT JOIN np2 ON np2.b = pg.batch_id LEFT JOIN nt2 ON nt2.b = pg.batch_id"""

def _drift_sql(table: str, key: str, columns: list[str], incoming: str) -> str:
    parts = [
        f"""SELECT '{table}' AS table_name, s.{key} AS key, '{c}' AS column_name,
  CAST(s.{c} AS VARCHAR) AS stored_value, CAST(i.{c} AS VARCHAR) AS incoming_value
FROM {table} s JOIN ({incoming}) i ON i.{key} = s.{key} WHERE s.{c} IS DISTINCT FROM i.{c}"""
        for c in columns
    ]
    return " UNION ALL ".join(parts)


ATTRIBUTE_DRIFT_SQL = " UNION ALL ".join(
    [
        _drift_sql("artists", "artist_id", ["artist_name", "artist_url"], PAGE_SQL["dedup_artists"]),
        _drift_sql("albums", "album_id", ["album_name", "release_date", "album_url", "artist_id"], PAGE_SQL["dedup_albums"]),
        _drift_sql(
            "tracks", "track_id", ["track_name", "duration", "track_url", "album_id", "artist_id"], PAGE_SQL["dedup_tracks"]
        ),
    ]
)

def _valid_firsts(items_cte: str, source: str) -> str:
    return f"""SELECT unique_id, '{source}' AS source, min(batch_id) AS first_batch_id
FROM (WITH {checked_cte(items_cte)} SELECT * FROM chk WHERE r_plays IS NULL) GROUP BY unique_id"""


SOURCE_RECONCILIATION_SQL = f"""
WITH a AS ({_valid_firsts(ITEMS_CTE, "recent_pages")}), b AS ({_valid_firsts(RESPONSE_ITEMS_CTE, "response_log")})
SELECT * FROM a WHERE unique_id NOT IN (SELECT unique_id FROM b)
UNION ALL
SELECT * FROM b WHERE unique_id NOT IN (SELECT unique_id FROM a)"""

REFERENCE_SQL = {
    "source_reconciliation": SOURCE_RECONCILIATION_SQL,
    "attribute_drift": ATTRIBUTE_DRIFT_SQL,
    "name_collisions": NAME_COLLISIONS_SQL,
    "dangling_references": DANGLING_REFERENCES_SQL,
    "warehouse_integrity": WAREHOUSE_INTEGRITY_SQL,
    "play_key_collisions": PLAY_KEY_COLLISIONS_SQL,
    "album_artist_conflicts": ALBUM_ARTIST_CONFLICTS_SQL,
    "unparseable_play_times": UNPARSEABLE_PLAY_TIMES_SQL,
    "duplicate_pages": DUPLICATE_PAGES_SQL,
    "fetch_gaps": FETCH_GAPS_SQL,
    "late_items": LATE_ITEMS_SQL,
    "page_overlap": PAGE_OVERLAP_SQL,
    "batch_contribution": BATCH_CONTRIBUTION_SQL,
}
