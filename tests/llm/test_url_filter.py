"""List decisions against the same rules in DuckDB and on hand-made cases."""

import random
from datetime import datetime, timedelta

import duckdb
import pandas as pd

from hearth.llm.url_filter import URL_DECISIONS_SQL, url_decisions

CAPTURES = "page_id long, url string, fetched_at timestamp, host string, decision string, name int"
ENTRIES = "host string, action string, listed_at timestamp, url string"
DAY = datetime(2024, 1, 1)


def test_matches_duckdb(spark):
    rnd = random.Random(5)
    hosts = ["a.example.com", "b.a.example.com", "example.com", "x.example.org", "EXAMPLE.net", "localhost"]
    when = lambda: DAY + timedelta(days=rnd.randint(0, 30))
    url = lambda: rnd.choice(["https://", "HTTP://user:pw@", "ftp://"]) + rnd.choice(hosts) + rnd.choice(["", ":8080/x", "/a?b=http://example.com", "#c"])
    captures = [(i, url(), when(), "x", "y", 1) for i in range(400)] + [(900, None, DAY, "x", "y", 1), (901, "no url", DAY, "x", "y", 1), (902, "http://example.com/", None, "x", "y", 1)]
    entries = list({(h.lower(), w): (h, rnd.choice(["block", "review", "remove"]), w, "x") for h in hosts * 4 for w in [when()]}.values())
    rows = url_decisions(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries + [(None, "block", DAY, "x"), ("example.com", None, DAY, "x")], ENTRIES)).collect()
    con = duckdb.connect()
    con.register("captures", pd.DataFrame([c[:3] for c in captures], columns=["page_id", "url", "fetched_at"]))
    con.register("entries", pd.DataFrame([(h.lower(), a, w) for h, a, w, _ in entries], columns=["host", "action", "listed_at"]))
    assert sorted((r.page_id, r.decision, r.matched_host) for r in rows) == sorted(con.sql(URL_DECISIONS_SQL).fetchall())
    assert {r.decision for r in rows} == {"allow", "block", "review"}


def test_only_entries_in_force_count(spark):
    entries = [("bad.com", "block", DAY, ""), ("bad.com", "remove", DAY + timedelta(days=10), "")]
    captures = [(k, "http://www.bad.com/", DAY + timedelta(days=d), "", "", 0) for k, d in enumerate((-1, 0, 9, 10))]
    rows = url_decisions(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).orderBy("page_id").collect()
    assert [r.decision for r in rows] == ["allow", "block", "block", "allow"]
    assert url_decisions(spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)).collect() == []
