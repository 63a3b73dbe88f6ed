"""URL filters: judge every page capture by the block lists in force when it was fetched.

List entries are dated events: on ``day`` a list adds or removes a host, a
domain with everything below it, or one exact URL. Per list and key the
events become validity intervals ``[from_day, to_day)``. A capture looks up
its URL, its host and each parent domain, and an as-of join picks the
intervals that hold its fetch day.

Intervals are cut at the turn of each ``PERIOD_DAYS`` period and joined on
(key, period), so that a key that is listed and delisted every day still
meets a capture with at most ``PERIOD_DAYS`` intervals. Captures that share
URL and day are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 32
OPEN_END = "9999-12-31"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and closing dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def domain_keys(host: Column) -> Column:
    """``domain:`` keys of a host and all its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.concat(F.lit("domain:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated events (list, kind, value, day, action) as intervals (list, key, from_day, to_day).

    ``kind`` is ``domain``, ``host`` or ``url``; ``action`` is ``add`` or
    ``remove``. On a day with both, the key counts as listed. Events that
    repeat the state before them change nothing; events with a null in any
    of the columns are no events. The last interval stays open.
    """
    events = (entries.select("list", F.concat_ws(":", "kind", F.when(F.col("kind") == "url", F.col("value"))
                                                 .otherwise(F.lower("value"))).alias("key"), "day",
                             (F.col("action") == "add").alias("listed"), "kind", "value")
              .where("list is not null and kind is not null and value is not null"
                     " and day is not null and listed is not null"))
    daily = events.groupBy("list", "key", "day").agg(F.max("listed").alias("listed"))
    by_day = Window.partitionBy("list", "key").orderBy("day")
    changes = (daily.withColumn("before", F.lag("listed", 1, False).over(by_day)).where("listed != before")
               .withColumn("to_day", F.lead("day").over(by_day)))
    return changes.where("listed").select("list", "key", F.col("day").alias("from_day"),
                                          F.coalesce("to_day", F.lit(OPEN_END).cast("date")).alias("to_day"))


def period_of(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS).cast("int")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched") -> DataFrame:
    """Add ``lists`` (sorted names of the lists that held the capture) and ``kept`` (none did).

    Every capture comes back once with all its columns. A capture without a
    URL or a fetch day matches no list and is kept.
    """
    intervals = validity_intervals(entries)
    day = F.to_date(F.col(f"`{fetched}`"))
    asked = captures.select(F.col(f"`{url}`").alias("_url"), day.alias("_day")).where(
        "_url is not null and _day is not null").distinct()
    host = host_of(F.col("_url"))
    keys = F.concat(F.array(F.concat(F.lit("url:"), F.col("_url"))), F.when(host.isNotNull(), F.concat(
        F.array(F.concat(F.lit("host:"), host)), domain_keys(host))).otherwise(F.array().cast("array<string>")))
    span = asked.agg(F.min("_day").alias("first"), F.max("_day").alias("last"))
    cut = (intervals.join(F.broadcast(span), (F.col("from_day") <= F.col("last")) & (F.col("to_day") > F.col("first")))
           .withColumn("period", F.explode(F.sequence(
               period_of(F.greatest("from_day", "first")), period_of(F.least(F.date_sub("to_day", 1), "last"))))))
    found = (asked.withColumn("key", F.explode(keys)).withColumn("period", period_of(F.col("_day")))
             .join(cut, ["key", "period"]).where("from_day <= _day and _day < to_day")
             .groupBy("_url", "_day").agg(F.array_sort(F.collect_set("list")).alias("_lists")))
    none = F.array().cast("array<string>")
    held = F.coalesce(F.col("_lists"), none)
    return (captures.withColumn("_day", day)
            .join(found.withColumnRenamed("_url", "_found").withColumnRenamed("_day", "_on"),
                  (F.col(f"`{url}`") == F.col("_found")) & (F.col("_day") == F.col("_on")), "left")
            .select(*[F.col(f"`{c}`") for c in captures.columns if c not in ("lists", "kept")],
                    held.alias("lists"), (F.size(held) == 0).alias("kept")))
