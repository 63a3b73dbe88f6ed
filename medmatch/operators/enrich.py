"""Enrichment through outside resolvers: geocoding, address cleaning, embeddings, routes.

Each resolver call is re-aimed as a table job: find the distinct keys,
drop those already in a stored cache, resolve the rest in parallel batches,
store the results, and join them back. Resolver output is materialised
before any join, because Spark may recompute a partition and a resolver is
an outside call (calls are at-least-once).

A resolver is either a lookup DataFrame (``address, lat, lon``), joined
directly, or a Python callable on a list of keys, run with ``mapInPandas``
over a bounded number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import clean_str, collapse_ws
from ..functions.geo import ROUTE_EARTH_RADIUS_KM, haversine_km
from ..session import cut_lineage, store_part, stored_parts
from .topics import TopicEmbedder

OK, EMPTY, ERROR = "ok", "empty", "error"
GEO_SCHEMA = "address string, lat double, lon double, status string"
MIN_CLEANED_LENGTH = 4
DEFAULT_PARALLELISM = 8
EMBED_BATCH = 64

Geocoder = Callable[[list], list]   # addresses -> [(lat, lon) or None]
Cleaner = Callable[[list], list]    # raw addresses -> cleaned text or None
Embedder = Callable[[list], list]   # texts -> vectors


def distinct_addresses(*columns: tuple[DataFrame, str]) -> DataFrame:
    """Distinct trimmed, non-blank addresses from (table, column) pairs."""
    out = None
    for df, c in columns:
        part = df.select(clean_str(c).alias("address")).filter(F.col("address").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


# -- geocode cache -------------------------------------------------------------

def read_cache(spark, path: str | None) -> DataFrame | None:
    """The stored geocodes, one per address (first stored hit wins)."""
    parts = stored_parts(spark, path) if path else []
    if not parts:
        return None
    first = F.min_by(F.struct("lat", "lon", "status"), F.struct("stored_at", "lat", "lon"))
    return spark.read.parquet(*parts).groupBy("address").agg(first.alias("g")).select("address", "g.*")


def store_cache(df: DataFrame, path: str | None) -> None:
    """Add answers to the cache; a run that dies while it writes leaves the cache as it was."""
    if path:
        store_part(df.withColumn("stored_at", F.current_timestamp()), path)


def address_worklist(addresses: DataFrame, cache: DataFrame | None) -> DataFrame:
    """Addresses not yet in the cache."""
    return addresses if cache is None else addresses.join(cache.select("address"), "address", "left_anti")


def _geocode_batches(geocoder: Geocoder):
    def run(batches):
        for pdf in batches:
            rows = []
            for addr in pdf["address"].tolist():
                try:
                    hit = geocoder([addr])[0]
                    rows.append((addr, hit[0], hit[1], OK) if hit else (addr, None, None, EMPTY))
                except Exception:
                    rows.append((addr, None, None, ERROR))
            yield pd.DataFrame(rows, columns=["address", "lat", "lon", "status"])
    return run


def resolve_addresses(work: DataFrame, geocoder: Geocoder | DataFrame,
                      parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Resolve each address once: status ok, empty (no match) or error (call failed)."""
    if isinstance(geocoder, DataFrame):
        usable = geocoder.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        points = usable.groupBy(clean_str("address").alias("address")).agg(F.min(F.struct("lat", "lon")).alias("p"))
        return work.join(points, "address", "left").select(
            "address", "p.lat", "p.lon", F.when(F.col("p").isNotNull(), F.lit(OK)).otherwise(F.lit(EMPTY)).alias("status"))
    return work.repartition(parallelism).mapInPandas(_geocode_batches(geocoder), GEO_SCHEMA)


def geocode_table(addresses: DataFrame, geocoder: Geocoder | DataFrame, cache_path: str | None = None,
                  cache_failures: bool = False, parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Coordinates and status per distinct trimmed address, through the stored cache.

    New results are stored (failures too with ``cache_failures``), so a rerun
    resolves no stored address again; ``cached`` tells which were known.
    """
    spark = addresses.sparkSession
    addrs = addresses.select(clean_str("address").alias("address")).filter(
        F.col("address").isNotNull()).distinct()
    cache = read_cache(spark, cache_path)
    fresh = resolve_addresses(address_worklist(addrs, cache), geocoder, parallelism)
    if not isinstance(geocoder, DataFrame):
        fresh = cut_lineage(fresh)  # outside calls: resolve once, then reuse the stored answers
    store_cache(fresh if cache_failures else fresh.filter(F.col("status") == OK), cache_path)
    known = fresh.withColumn("cached", F.lit(False))
    if cache is not None:
        known = cache.withColumn("cached", F.lit(True)).unionByName(known)
    return addrs.join(known, "address").select("address", "lat", "lon", "status", "cached")


# -- address cleaning ----------------------------------------------------------

def _clean_batches(cleaner: Cleaner):
    def run(batches):
        for pdf in batches:
            raw = pdf["raw"].tolist()
            try:
                out = list(cleaner(raw))
            except Exception:
                out = []
                for r in raw:
                    try:
                        out.append(cleaner([r])[0])
                    except Exception:
                        out.append(None)
            yield pd.DataFrame({"raw": raw, "reply": [o if isinstance(o, str) else None for o in out]})
    return run


def validate_reply(reply) -> F.Column:
    """Strip white space, then double quotes, then single quotes; under 4 characters is null."""
    s = F.regexp_replace(reply, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, '^"+|"+$', "")
    s = F.regexp_replace(s, "^'+|'+$", "")
    return F.when(F.length(s) >= MIN_CLEANED_LENGTH, s)


def clean_address_table(failed: DataFrame, cleaner: Cleaner | DataFrame,
                        parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """(raw, cleaned) for distinct addresses that failed geocoding; invalid replies are null.

    The cleaner (a language model, or a stored rewrite table ``raw, cleaned``)
    cuts building, floor and unit details and normalises district names.
    """
    raw = failed.select(F.col("address").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    if isinstance(cleaner, DataFrame):
        valid = cleaner.groupBy(clean_str("raw").alias("raw")).agg(F.min(validate_reply(F.col("cleaned"))).alias("cleaned"))
        return raw.join(valid, "raw", "left")
    replies = raw.repartition(parallelism).mapInPandas(_clean_batches(cleaner), "raw string, reply string")
    return cut_lineage(replies.select("raw", validate_reply(F.col("reply")).alias("cleaned")))


# -- people and posting geocoding ------------------------------------------------

def direct_then_cleaned(addresses: DataFrame, geocoder, cleaner, cache_path: str | None = None,
                        cache_failures: bool = False,
                        parallelism: int = DEFAULT_PARALLELISM) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per distinct address: coordinates from the address itself, else from its cleaned form.

    Returns (points, cleaning, attempts): points has address, lat, lon and
    stage ('direct', 'cleaned' or 'fail'); cleaning has the (raw, cleaned)
    replies; attempts has a row for each address that was sent to the
    geocoder: address (whose sake it was for), stage, sent, lat, lon, status.
    """
    # Both are read several times below, and looked up once.
    direct = cut_lineage(geocode_table(addresses, geocoder, cache_path, cache_failures, parallelism))
    failed = direct.filter(F.col("status") != OK).select("address")
    cleaning = cut_lineage(clean_address_table(failed, cleaner, parallelism))
    again = geocode_table(cleaning.select(F.col("cleaned").alias("address")), geocoder, cache_path,
                          cache_failures, parallelism)
    again = cleaning.join(again.select(F.col("address").alias("cleaned"), F.col("lat").alias("lat2"),
                                       F.col("lon").alias("lon2"), F.col("status").alias("s2"), "cached"),
                          "cleaned", "left")
    attempts = direct.filter(~F.col("cached")).select("address", F.lit("address").alias("stage"), F.col("address").alias("sent"),
                                                      "lat", "lon", "status").unionByName(
        again.filter(~F.col("cached")).select(F.col("raw").alias("address"), F.lit("cleaned").alias("stage"),
                                              F.col("cleaned").alias("sent"), F.col("lat2").alias("lat"),
                                              F.col("lon2").alias("lon"), F.col("s2").alias("status")))
    again = again.drop("cached")
    j = direct.join(again.withColumnRenamed("raw", "address"), "address", "left")
    first_ok, second_ok = F.col("status") == OK, F.coalesce(F.col("s2") == OK, F.lit(False))
    points = j.select(
        "address",
        F.when(first_ok, F.col("lat")).when(second_ok, F.col("lat2")).alias("lat"),
        F.when(first_ok, F.col("lon")).when(second_ok, F.col("lon2")).alias("lon"),
        F.when(first_ok, F.lit("direct")).when(second_ok, F.lit("cleaned")).otherwise(F.lit("fail"))
        .alias("stage"))
    return cut_lineage(points), cleaning, attempts


def geocode_users(users: DataFrame, geocoder, cleaner, cache_path: str | None = None,
                  parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Home and office coordinates per user: direct, then cleaned address, then null.

    ``users``: u_id, home_addr, office_addr. Only successes are cached.
    """
    addrs = distinct_addresses((users, "home_addr"), (users, "office_addr"))
    points, _, _ = direct_then_cleaned(addrs, geocoder, cleaner, cache_path, False, parallelism)
    pts = points.select("address", "lat", "lon", "stage")
    home = pts.select(F.col("address").alias("_h"), F.col("lat").alias("home_lat"),
                      F.col("lon").alias("home_lon"), F.col("stage").alias("home_stage"))
    office = pts.select(F.col("address").alias("_o"), F.col("lat").alias("office_lat"),
                        F.col("lon").alias("office_lon"), F.col("stage").alias("office_stage"))
    df = users.select("u_id", clean_str("home_addr").alias("_h"), clean_str("office_addr").alias("_o"))
    return (df.join(home, "_h", "left").join(office, "_o", "left")
            .select("u_id", "home_lat", "home_lon", "office_lat", "office_lon",
                    F.coalesce("home_stage", F.lit("fail")).alias("home_stage"),
                    F.coalesce("office_stage", F.lit("fail")).alias("office_stage")))


def geocode_jobs(jobs: DataFrame, geocoder, cleaner, cache_path: str | None = None,
                 parallelism: int = DEFAULT_PARALLELISM) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Employer coordinates per posting: address, then cleaned address, then region, then null.

    ``jobs``: board_idx, address, region. Failures are cached too. Returns
    (points, attempts, cleaning). points has board_idx, org_lat, org_lon and
    geo_stage ('address', 'cleaned', 'region' or null). attempts has a row for
    each posting and call to the geocoder made for it, failed ones included:
    stage, board_idx, address as sent, lat, lon and status. cleaning has
    board_idx, raw and cleaned.
    """
    base = jobs.select("board_idx", clean_str("address").alias("_a"), clean_str("region").alias("_r"))
    points, replies, sent = direct_then_cleaned(distinct_addresses((jobs, "address")), geocoder, cleaner, cache_path, True, parallelism)
    by_address = base.join(points.select(F.col("address").alias("_a"), "lat", "lon", "stage"), "_a", "left")
    lost = by_address.filter(F.col("lat").isNull())
    regions = geocode_table(lost.select(F.col("_r").alias("address")), geocoder, cache_path, True, parallelism)
    found = regions.select(F.col("address").alias("_r"), F.col("lat").alias("rlat"), F.col("lon").alias("rlon"))
    stage = (F.when(F.col("stage") == "direct", F.lit("address")).when(F.col("stage") == "cleaned", F.lit("cleaned"))
             .when(F.col("rlat").isNotNull(), F.lit("region")))
    out = cut_lineage(by_address.join(found, "_r", "left").select(
        "board_idx", F.coalesce("lat", "rlat").alias("org_lat"), F.coalesce("lon", "rlon").alias("org_lon"), stage.alias("geo_stage")))
    columns = ["stage", "board_idx", F.col("sent").alias("address"), "lat", "lon", "status"]
    attempts = (base.join(sent.withColumnRenamed("address", "_a"), "_a").select(*columns)
                .unionByName(lost.select("board_idx", "_r").join(
                    regions.filter(~F.col("cached")).withColumnRenamed("address", "_r"), "_r")
                    .withColumn("stage", F.lit("region")).withColumn("sent", F.col("_r")).select(*columns)))
    cleaning = base.join(replies.withColumnRenamed("raw", "_a"), "_a").select("board_idx", F.col("_a").alias("raw"), "cleaned")
    return out, attempts, cleaning


def enrichment_coverage(view: DataFrame, name: str, address_col: str, lat_col: str) -> DataFrame:
    """Distinct addresses and located and failed rows of one geocoded column."""
    a = clean_str(address_col)
    return view.agg(
        F.lit(name).alias("view"),
        F.countDistinct(a).alias("distinct_addresses"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(lat_col).isNotNull()).alias("located"),
        F.count_if(F.col(lat_col).isNull()).alias("failed"))


# -- embeddings --------------------------------------------------------------------

def hashing_embed(texts: DataFrame, dim: int = 64) -> DataFrame:
    """Lexical embedding in the JVM: hashed word counts, as array<double>.

    It needs no corpus to learn from; ``topics.learn_topics`` gives better
    vectors where there is one. Downstream code normalises vectors, so only
    their direction matters.
    """
    words = texts.select("text", F.split(collapse_ws(F.lower("text")), " ").alias("_w"))
    tf = HashingTF(inputCol="_w", outputCol="_v", numFeatures=dim)
    return tf.transform(words).select("text", vector_to_array("_v").alias("vector"))


def _embed_batches(embedder: Embedder, batch_size: int):
    def run(batches):
        for pdf in batches:
            texts = pdf["text"].tolist()
            vecs = []
            for i in range(0, len(texts), batch_size):
                chunk = texts[i:i + batch_size]
                try:
                    out = [list(map(float, v)) if v is not None else None for v in embedder(chunk)]
                    if len(out) != len(chunk):
                        raise ValueError("embedder returned a different number of vectors")
                except Exception:
                    out = [None] * len(chunk)
                vecs.extend(out)
            yield pd.DataFrame({"text": texts, "vector": vecs})
    return run


def embed_table(df: DataFrame, key: str, text_col: str, embedder: Embedder | str = "hashing",
                batch_size: int = EMBED_BATCH, parallelism: int = DEFAULT_PARALLELISM,
                dim: int = 64) -> DataFrame:
    """Embed a text column once per distinct text, in batches.

    A failed batch gives null vectors for its own rows only. Rows with null
    or blank text get no vector. A learned model runs wherever the texts are;
    calls to an outside service are spread over ``parallelism`` tasks and
    their answers stored, so that none is asked for twice.
    """
    keyed = cut_lineage(df.select(key, clean_str(text_col).alias("text")))  # read twice below, but cleaned once
    texts = keyed.select("text").filter(F.col("text").isNotNull()).distinct()
    if embedder == "hashing":
        vecs = hashing_embed(texts, dim)
    elif isinstance(embedder, TopicEmbedder):
        vecs = texts.mapInPandas(_embed_batches(embedder, batch_size), "text string, vector array<double>")
    else:
        vecs = cut_lineage(texts.repartition(parallelism).mapInPandas(
            _embed_batches(embedder, batch_size), "text string, vector array<double>"))
    return keyed.join(vecs, "text", "left").select(key, "vector")


# -- commute -------------------------------------------------------------------------

def commute_table(pairs: DataFrame, points: DataFrame, routes: DataFrame, option: str = "traoptimal") -> DataFrame:
    """Straight and driving distance, minutes and fares between address pairs.

    ``pairs``: start_address, goal_address. ``points``: address, lat, lon.
    ``routes``: start_lat, start_lon, goal_lat, goal_lon, option, distance_m,
    duration_ms, tollFare, fuelPrice, taxiFare. The requested option is used
    when present, else the first option by name; missing numbers are 0.
    """
    s = points.select(F.col("address").alias("start_address"), F.col("lat").alias("start_lat"),
                      F.col("lon").alias("start_lon"))
    g = points.select(F.col("address").alias("goal_address"), F.col("lat").alias("goal_lat"),
                      F.col("lon").alias("goal_lon"))
    df = pairs.join(s, "start_address", "left").join(g, "goal_address", "left")
    keys = ["start_lat", "start_lon", "goal_lat", "goal_lon"]
    rank = F.struct((F.col("option") != option).alias("other"), F.col("option"))
    best = routes.groupBy(*keys).agg(F.min_by(F.struct("distance_m", "duration_ms", "tollFare", "fuelPrice",
                                                       "taxiFare"), rank).alias("r"))
    j = df.join(best, keys, "left")

    def num(c):
        return F.coalesce(F.col(f"r.{c}"), F.lit(0.0))

    return j.select(
        "start_address", "goal_address",
        haversine_km("start_lat", "start_lon", "goal_lat", "goal_lon", ROUTE_EARTH_RADIUS_KM)
        .alias("straight_km"),
        F.when(F.col("r").isNotNull(), num("distance_m") / 1000.0).alias("driving_km"),
        F.when(F.col("r").isNotNull(), num("duration_ms") / 60000.0).alias("driving_minutes"),
        F.when(F.col("r").isNotNull(), num("tollFare")).alias("toll_fare"),
        F.when(F.col("r").isNotNull(), num("fuelPrice")).alias("fuel_price"),
        F.when(F.col("r").isNotNull(), num("taxiFare")).alias("taxi_fare"))
