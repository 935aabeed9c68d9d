"""Filtering of web captures by lists that change over time.

Each dated entry of a list holds until the next one for the same host, so a list
becomes a table of validity intervals. A capture is judged by the entries that were
in force when it was fetched, never by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

# What url_decisions returns, over the tables captures(page_id, url, fetched_at) and entries(host, action, listed_at).
URL_DECISIONS_SQL = r"""
WITH hosts AS (
  SELECT page_id, fetched_at, regexp_extract(lower(url), '^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)', 1) AS host FROM captures),
names AS (
  SELECT page_id, fetched_at, unnest(list_transform(range(1, len(string_split(host, '.')) + 1),
         lambda i: array_to_string(string_split(host, '.')[i:], '.'))) AS name FROM hosts WHERE host <> ''),
latest AS (
  SELECT n.page_id, n.name, arg_max(e.action, struct_pack(a := e.listed_at, b := e.action)) AS action
  FROM names n JOIN entries e ON e.host = n.name AND e.listed_at <= n.fetched_at GROUP BY ALL),
decided AS (SELECT page_id, arg_max(name, length(name)) AS host, arg_max(action, length(name)) AS action
  FROM latest WHERE action <> 'remove' GROUP BY page_id)
SELECT c.page_id, coalesce(d.action, 'allow') AS decision, d.host AS matched_host
FROM captures c LEFT JOIN decided d USING (page_id)
"""


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without user and port; null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(host, action, valid_from, valid_to)`` from dated ``entries(host, action, listed_at)``.

    An entry holds from its date until the host's next one, the last one for ever (null).
    Of several on one date the greatest action name counts. ``remove`` ends the entry before
    it and gives no interval. Entries lacking a host, action or date are left out.
    """
    dated = entries.select(F.lower("host").alias("host"), "action", "listed_at").dropna()
    dated = dated.groupBy("host", "listed_at").agg(F.max("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("host").orderBy("listed_at"))
    return (
        dated.withColumn("valid_to", following)
        .where("action != 'remove'")
        .select("host", "action", F.col("listed_at").alias("valid_from"), "valid_to")
    )


def url_decisions(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``captures(id_col, url, fetched_at)`` with ``decision``, ``matched_host`` and ``listed_since``.

    The entry of the most specific host counts, out of the URL's host and the domains above
    it. Without an entry in force, a host or a fetch time, the decision is ``allow``. Every
    row stays, repeated ones too, and every column that is not named like one of the results. Captures of one host may make up much of the table: they are
    reduced to hosts and fetch times first, and lists are joined to those.
    """
    captures = captures.drop("decision", "matched_host", "listed_since", "entry")
    rows = captures.withColumns({"__host": url_host(F.col("url")), "__at": F.col("fetched_at")})
    labels = F.split("host", r"\.")
    seen = rows.select(F.col("__host").alias("host"), F.col("__at").alias("at")).dropna().distinct()
    names = seen.select(
        "host", "at", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("name")
    )
    spans = validity_intervals(entries).withColumnRenamed("host", "name")
    active = (
        names.join(spans, "name")
        .where("valid_from <= at and (valid_to is null or at < valid_to)")
        .groupBy("host", "at")
        .agg(F.max_by(F.struct("action", "name", "valid_from"), F.length("name")).alias("entry"))
    )
    found = active.select(F.col("host").alias("__h"), F.col("at").alias("__t"), "entry")
    return (
        rows.join(found, (F.col("__host") == F.col("__h")) & (F.col("__at") == F.col("__t")), "left")
        .withColumns(
            {
                "decision": F.coalesce("entry.action", F.lit("allow")),
                "matched_host": F.col("entry.name"),
                "listed_since": F.col("entry.valid_from"),
            }
        )
        .select(*captures.columns, "decision", "matched_host", "listed_since")
    )
