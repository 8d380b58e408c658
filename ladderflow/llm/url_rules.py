"""Judges URLs against host and path rules by hashed lookups.

A URL is expanded into the expressions a rule could have listed: each suffix of
its host, from whole labels, followed by a prefix of its path. Expressions meet
the rules in an equi-join on the first 32 bits of their SHA-256 digests; a hit
counts only if the full digests agree. Only suffixes and prefixes of a length
that some rule has are expanded, so a long URL costs no more than a short one.

The URL and rule texts never leave their own side of the join: the rule table
may be a published list of hashes with nothing else in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY_HEX_DIGITS = 8

# Host, path and verdict of each rule that the ready-made query applies.
DEFAULT_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""

JUDGED_PAGES_SQL = """
WITH parts AS (
  SELECT page_id,
         CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), split AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), rules(rule_host, rule_path, rule_verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), hits AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC NULLS LAST) AS place
  FROM split LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM hits WHERE place = 1
"""


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Return ``key``, host, path, rule and verdict for every row of ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    its host and all subdomains if the URL's path starts with the rule's path.
    The longest fitting rule wins; of equally long ones the one with the longer
    host, then ``block``. Without a fitting rule the verdict is ``default`` and
    the rule null.

    A null URL, or one without ``://``, has an empty host and path and fits no
    rule. Rules with a null are ignored. Rows that repeat, or share a key, are
    judged one by one. Other columns of ``pages`` are ignored.
    """
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                 (F.col("verdict") == "block").alias("block"), F.concat("host", "path").alias("rule"),
                 "verdict").alias("hit"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_size"))
    # One number per distinct length, however many rules there are.
    labels = listed.agg(F.collect_set("labels")).scalar()
    sizes = listed.agg(F.collect_set("path_size")).scalar()
    split = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    expanded = (split.withColumn("row", F.monotonically_increasing_id())
                .withColumn("n", F.explode(F.array_intersect(F.sequence(F.lit(0), F.size(F.split("host", r"\."))), F.array_append(labels, 0))))
                .withColumn("m", F.explode_outer(F.array_intersect(F.sequence(F.lit(0), F.length("path")), sizes)))
                .withColumn("digest", F.expr("sha2(concat(substring_index(host, '.', -n), left(path, m)), 256)")))
    met = expanded.join(listed.select("rule_digest", "hit"),
                        F.left("digest", F.lit(KEY_HEX_DIGITS)) == F.left("rule_digest", F.lit(KEY_HEX_DIGITS)), "left")
    best = (met.withColumn("hit", F.when(F.col("digest") == F.col("rule_digest"), F.col("hit")))
            .groupBy("row", "key", "host", "path").agg(F.max("hit").alias("hit")))
    return best.select(F.col("key").alias(key), "host", "path", F.col("hit.rule").alias("rule"),
                       F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL under the default rules."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), spark.sql(DEFAULT_RULES))
