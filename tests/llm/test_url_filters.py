import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripleframe.llm import url_filters

START = datetime(2024, 1, 1)


def test_names_of_urls(spark):
    urls = {
        "https://WWW.Sub.Example.com:8080/A/b.html?q=1/2#x/y": {"sub.example.com", "example.com", "com", "sub.example.com/A", "sub.example.com/A/b.html"},
        "http://user:pw@host.test": {"host.test", "test"},
        "//host.test//a//": {"host.test", "test", "host.test/a"},
        "no url": set(),
        "": set(),
        None: set(),
        "http:///path": set(),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: set(r.names) for r in table.select("url", url_filters.url_names(F.col("url")).alias("names")).collect()}
    assert got == urls


def slow_matches(names, at, entries):
    """Replay each list up to ``at``, entry by entry."""
    active = {}
    for listed, name, when, added in sorted(entries, key=lambda e: (e[2], e[3])):
        if when <= at:
            active[listed, name] = added
    return sorted(f"{listed}:{name}" for (listed, name), on in active.items() if on and name in names)


def test_captures_meet_the_lists_of_their_day(spark):
    rng = random.Random(6)
    names = ["a.test", "b.a.test", "test", "a.test/x", "c.test"]
    times = [START + timedelta(hours=rng.randrange(24 * 200)) for _ in range(60)]
    entries = [(rng.choice("pq"), rng.choice(names), rng.choice(times), rng.random() < 0.5) for _ in range(150)]
    urls = {"http://b.a.test/x/y": {"b.a.test", "a.test", "test"}, "http://a.test/x": {"a.test", "test", "a.test/x"}, "http://c.test/": {"c.test", "test"}, "http://other.example": set(), "odd": set()}
    captures = [(i, rng.choice(list(urls)), rng.choice(times) + timedelta(hours=rng.choice([-1, 0, 0, 1]))) for i in range(300)]
    table = spark.createDataFrame([*captures, captures[0], (900, None, START), (901, "http://a.test/x", None), (None, "odd", START)], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame([*entries, entries[0], ("p", None, START, True), ("p", "a.test", None, True)], "list string, name string, at timestamp, added boolean")
    rows = url_filters.judged(table.withColumn("matches", F.lit("mine")), listed).collect()
    assert len(rows) == table.count()
    for r in rows:
        expected = slow_matches(urls.get(r.url, set()), r.fetched_at, entries) if r.fetched_at else []
        assert (r.matches, r.blocked) == (expected, bool(expected))
    assert not any(r.blocked for r in url_filters.judged(table, listed.limit(0)).collect())
    assert url_filters.judged(table.limit(0), listed).count() == 0


def test_deep_folders_and_domains_meet_their_entries(spark):
    host, path = ".".join(f"h{i}" for i in range(15)) + ".test", "/".join(f"f{i}" for i in range(40))
    names = [f"{host}/{path}", f"{host}/{path[:-4]}", host.partition(".")[2], host]
    captures = spark.createDataFrame([(1, f"http://{host}/{path}", START), (2, f"http://{host}/other", START)], "page_id long, url string, fetched_at timestamp")
    for listed in (names, *([name] for name in names)):
        entries = spark.createDataFrame([("p", name, START, True) for name in listed], "list string, name string, at timestamp, added boolean")
        got = {r.capture_id: r.matches for r in url_filters.judged(captures, entries).collect()}
        assert got == {1: sorted(f"p:{x}" for x in listed), 2: sorted(f"p:{x}" for x in listed if "/" not in x)}


def test_entries_are_spelt_as_people_write_them(spark):
    spellings = {"www.evil.test": "evil.test", "Evil.test": "evil.test", "*.evil.test": "evil.test", "https://evil.test/": "evil.test"}
    spellings |= {"evil.test/a/": "evil.test/a", "http://www.EVIL.test:80/a?x": "evil.test/a", "evil.test/b": None, "": None, "/": None}
    captures = spark.createDataFrame([(1, "http://www.evil.test/a", START), (2, "http://evil.test/a/", START)], "page_id long, url string, fetched_at timestamp")
    entries = [(f"p{i}", name, START, True) for i, name in enumerate(spellings)]
    rows = url_filters.judged(captures, spark.createDataFrame(entries, "list string, name string, at timestamp, added boolean")).collect()
    assert [r.matches for r in rows] == [[f"p{i}:{name}" for i, name in enumerate(spellings.values()) if name]] * 2
