"""URL filters that judge every capture by the block lists of its own day.

A list comes as dated entries: a host or a URL prefix was added to a list or removed from it on some
day. Each entry is turned into intervals in which it holds, from its addition to the next removal. A
capture is then joined, as of the time it was fetched, with the entries for its host, the domains above
it and the folders of its path. Intervals are cut at months, so that a join on name and month meets few
of them even for names that come and go often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleframe.session import checkpoint_measured


def url_names(url: Column, most_parts: int | None = None) -> Column:
    """All names an entry could block a URL by: its host, domains above it, and prefixes host/folder/...

    Scheme, user, port, query and fragment don't count, nor do a leading "www." and letter case in the host.
    With ``most_parts``, names with more labels or more folders than that may be left out.
    """
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#\s]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    folders = F.array_remove(F.split(F.regexp_extract(url, parts, 2), "/"), "")
    # ``least`` passes over nulls.
    most = F.lit(most_parts).cast("int")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), most)), lambda i: F.array_join(F.slice(labels, -i, i), "."))
    count = F.least(F.size(folders), most)
    prefixes = F.transform(F.sequence(F.lit(1), count), lambda i: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, i), "/")))
    nothing = F.array().cast("array<string>")
    return F.when((host == "") | url.isNull(), nothing).otherwise(F.concat(domains, F.when(count > 0, prefixes).otherwise(nothing)))


def listed_name(entry: Column) -> Column:
    """The name among those of :func:`url_names` that a list entry stands for; null if it has no host.

    Entries are hosts, folders or whole URLs, spelt like URLs: ``www.Evil.com``, ``*.evil.com`` and
    ``http://evil.com/`` all stand for ``evil.com``.
    """
    bare = F.regexp_replace(F.trim(entry), r"^\*?\.", "")
    names = url_names(F.when(bare.contains("//"), bare).otherwise(F.concat(F.lit("//"), bare)))
    return F.get(names, F.size(names) - 1)


def intervals(entries: DataFrame) -> DataFrame:
    """When each entry holds: (list, name, valid_from, valid_to), the end exclusive, or null if it still holds.

    ``entries`` has (list, name, at, added). Of entries for one name at one time the addition counts.
    Repeated additions start nothing new, and removals of what isn't there do nothing.
    """
    at_once = entries.where("name is not null and at is not null").groupBy("list", "name", "at").agg(F.max("added").alias("added"))
    order = Window.partitionBy("list", "name").orderBy("at")
    turns = at_once.withColumn("before", F.coalesce(F.lag("added").over(order), F.lit(False))).where("added <> before")
    spans = turns.select("list", "name", "added", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"))
    return spans.where("added").drop("added")


def judged(captures: DataFrame, entries: DataFrame, capture_id: str = "page_id", url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """One row for each capture: (capture_id, url, fetched_at, blocked, matches), ``matches`` as "list:name" in order.

    A capture without a URL, host or time matches nothing. Repeated rows stay repeated.
    """
    entries = entries.withColumn("name", listed_name(F.col("name")))
    held = intervals(entries)
    # No entry has more labels or folders than this, so longer names of a URL, of which there can be thousands, meet none.
    most_parts = entries.where("name is not null").agg(F.max(F.size(F.split("name", "[./]")))).first()[0] or 1
    own = captures.select(F.col(capture_id).alias("capture_id"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))
    asked = own.where("fetched_at is not null").distinct().select("*", F.explode(F.array_distinct(url_names(F.col("url"), most_parts))).alias("name"), F.trunc("fetched_at", "month").alias("month"))
    # Names like "com" come from every capture; those that no list has stay out of the join.
    listed, _, small = checkpoint_measured(held.select("name").distinct())
    if small:
        asked = asked.join(F.broadcast(listed), "name", "left_semi")
    # An interval without an end lasts until the last capture.
    until = F.lit(captures.agg(F.max(fetched_at)).first()[0]).cast("timestamp")
    closed = held.withColumn("last", F.least(F.coalesce("valid_to", until), until)).where("valid_from <= last")
    monthly = closed.withColumn("month", F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))))
    met = asked.join(monthly, ["name", "month"]).where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    key = ["capture_id", "url", "fetched_at"]
    found = met.groupBy(*key).agg(F.sort_array(F.collect_set(F.concat_ws(":", "list", "name"))).alias("matches")).alias("f")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"f.{c}")) for c in key]
    joined = own.alias("o").join(found, same[0] & same[1] & same[2], "left")
    matches = F.coalesce("f.matches", F.array().cast("array<string>"))
    return joined.select(*(F.col(f"o.{c}") for c in key), (F.size(matches) > 0).alias("blocked"), matches.alias("matches"))
