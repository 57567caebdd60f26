"""URL filtering by dated lists.

A list changes over time: an entry is added on one day and may be removed on
another. Each entry becomes intervals of validity, and every capture is judged
by the entries that were active on the day it was fetched, so a rerun years
later gives the same verdict.

An entry names a host, which covers its subdomains, or a host with the
beginning of a path. A capture is looked up under every such key of its address.
Captures are reduced to their different keys and days before the join, so a
host with a third of all pages costs one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def list_intervals(entries: DataFrame) -> DataFrame:
    """Days on which each entry is active: key, category, since, until (exclusive,
    null if still active). ``entries`` has key, category, day and action (add or
    remove). Of several actions on one day, a removal counts last; repeated
    actions change nothing; rows with a null key, day or action are left out."""
    named = entries.where("key is not null and day is not null and action in ('add', 'remove')").select(
        F.lower("key").alias("key"), "category", "day", (F.col("action") == "add").alias("active")
    )
    daily = named.groupBy("key", "category", "day").agg(F.min("active").alias("active"))
    order = Window.partitionBy("key", "category").orderBy("day")
    changes = daily.withColumn("before", F.lag("active").over(order)).where("active <> coalesce(before, false)")
    spans = changes.withColumn("until", F.lead("day").over(order)).where("active")
    return spans.select("key", "category", F.col("day").alias("since"), "until")


def url_keys(url: Column) -> Column:
    """Keys under which a list may name an address: the host and its parent
    domains of two or more labels, and the host with each beginning of its path."""
    bare = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?|[?#][\s\S]*$", ""))
    parts = F.split(bare, "/")
    host = F.regexp_replace(F.get(parts, F.lit(0)), r":[0-9]*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    steps = F.array_remove(F.slice(parts, 2, F.size(parts)), "")
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.concat_ws("/", host, F.slice(steps, 1, k)))
    return F.array_remove(F.array_distinct(F.concat(domains, paths)), "")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Categories that listed each capture on the day it was fetched.

    ``captures`` has page_id, url and fetched_on. One row per page_id: page_id,
    categories (sorted, empty if none) and blocked. Rows that repeat a page_id
    count together; a null address or day matches no entry."""
    keyed = captures.select("page_id", "fetched_on", F.explode_outer(url_keys(F.col("url"))).alias("key"))
    seen = keyed.select("key", "fetched_on").distinct()
    active = list_intervals(entries)
    inside = (F.col("fetched_on") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_on") < F.col("until")))
    listed = seen.join(active, "key").where(inside).groupBy("key", "fetched_on").agg(F.collect_set("category").alias("found"))
    judged = keyed.join(listed, ["key", "fetched_on"], "left").groupBy("page_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("categories")
    )
    return judged.withColumn("blocked", F.size("categories") > 0)
