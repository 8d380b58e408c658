import duckdb
import pyarrow as pa

from ladderflow.llm.url_rules import DEFAULT_RULES, JUDGED_PAGES_SQL, judge_urls, judged_pages

# Made-up URLs for the test.
URLS = [
    "http://example.org/es/1", "http://www.EXAMPLE.org/en/12?q=/es/", "https://a.b.example.org/en/2#x", "http://org/",
    "http://org", "http://notexample.org/es/", "ftp://x.com/de/", "http://x.com/fr/://y.org/", "http://com.org:80/",
    "no scheme.org/", "", None, "http://", "http:///es/", "http://x.com?/de/", "http://ÉXAMPLE.org/es/", "http://..org/",
    "http://example.org/es/" + "y" * 50_000, "http://" + "a." * 3000 + "org/z",
]


def test_matches_sql_on_odd_urls(spark):
    rows = [(i, u) for i, u in enumerate(URLS)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.sql(DEFAULT_RULES))
    con = duckdb.connect()
    con.register("pages", pa.table({"page_id": [r[0] for r in rows], "url": [r[1] for r in rows]}))
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(JUDGED_PAGES_SQL).fetchall())


def test_matches_sql_on_the_pages(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{odd}/pages.parquet'")
    assert sorted(map(tuple, judged_pages(spark, odd).collect())) == sorted(con.execute(JUDGED_PAGES_SQL).fetchall())


def test_precedence_repeated_rows_and_clashing_columns(spark):
    rules = spark.createDataFrame(
        [("a.com", "/x", "allow"), ("a.com", "/x", "block"), ("com", "/", "allow"), (None, "/", "block")],
        "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/xy", "h", 5)] * 2 + [(2, "http://b.com/", "h", 6)],
                                  "page_id long, url string, host string, row int")
    got = [tuple(r) for r in judge_urls(pages, rules, default="block").orderBy("page_id").collect()]
    assert got == [(1, "a.com", "/xy", "a.com/x", "block")] * 2 + [(2, "b.com", "/", "com/", "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == 3
