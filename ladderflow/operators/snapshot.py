"""Operators over the statistics table: sparse maps, quality, rankings, summaries.

All of them reduce each player's entry lists once, per name, inside the JVM,
and only then group or join, so no work is repeated per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.stats import add_positive_entries, add_positive_map, has_null_value
from ladderflow.operators.audit import spread
from ladderflow.operators.ordering import rank_desc

# (list column, value field, kind label) of the two statistic families.
FAMILIES = (("skills", "xp", "skill"), ("activities", "score", "activity"))


def lookup_table(stats: DataFrame) -> DataFrame:
    """One row per statistics name, ready for request lookups.

    ``bad_stats`` marks entries that cannot be reduced (a null list, entry,
    name or value); their maps are null. Other rows carry both sparse maps,
    which may be empty. The table is unique by name, as the source is.
    """
    bad = has_null_value(F.col("skills"), "xp") | has_null_value(F.col("activities"), "score")
    flagged = spread(stats).select("name", bad.alias("bad_stats"), "skills", "activities")
    mapped = add_positive_map(add_positive_map(flagged, "skills", "xp", "_sk"), "activities", "score", "_ac")
    return mapped.select("name", "bad_stats",
                         F.when(~F.col("bad_stats"), F.col("_sk")).alias("skills"),
                         F.when(~F.col("bad_stats"), F.col("_ac")).alias("activities"))


def stats_maps(stats: DataFrame) -> DataFrame:
    """Sparse skill and activity maps per name, for names a lookup can use."""
    return lookup_table(stats).where(~F.col("bad_stats")).select("name", "skills", "activities")


def stat_entries(stats: DataFrame, family: str) -> DataFrame:
    """The map entries of one family in long form: (name, stat, value).

    Entries are exploded straight from the filtered, de-duplicated lists, so no
    map is built only to be taken apart again.
    """
    list_col, value_field, _ = next(f for f in FAMILIES if f[0] == family)
    usable = spread(stats).where(~(has_null_value(F.col("skills"), "xp")
                                   | has_null_value(F.col("activities"), "score")))
    kept = add_positive_entries(usable.select("name", list_col), list_col, value_field, "_kept")
    return (kept.select("name", F.explode("_kept").alias("e"))
            .select("name", F.col("e.name").alias("stat"), F.col(f"e.{value_field}").cast("bigint").alias("value")))


def skill_leaderboard(stats: DataFrame) -> DataFrame:
    """Per skill, each ranked player's xp and rank (ties share a rank, next rank skips)."""
    entries = stat_entries(stats, "skills").withColumnsRenamed({"stat": "skill", "value": "xp"})
    return rank_desc(entries, ["skill"], "xp").select("skill", "name", "xp", "rank")


def activity_leaderboard(stats: DataFrame) -> DataFrame:
    """Per activity, each ranked player's score and rank."""
    entries = stat_entries(stats, "activities").withColumnsRenamed({"stat": "activity", "value": "score"})
    return rank_desc(entries, ["activity"], "score").select("activity", "name", "score", "rank")


def player_skill_totals(stats: DataFrame) -> DataFrame:
    """Per usable name: number of ranked skills and activities, and total xp."""
    maps = stats_maps(stats)
    return maps.select(
        "name",
        F.size("skills").cast("bigint").alias("skills_ranked"),
        F.aggregate(F.map_values("skills"), F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("xp_total"),
        F.size("activities").cast("bigint").alias("activities_ranked"),
    )


def approx_xp_quantiles(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per skill: exact entry count and approximate p50, p90, p99 of xp.

    ``percentile_approx`` keeps a mergeable quantile sketch per skill, combined
    map-side, so a popular skill never gathers its values in one task. The rank
    error is at most 1 / accuracy.
    """
    entries = stat_entries(stats, "skills")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (entries.groupBy(F.col("stat").alias("skill"))
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("skill", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def snapshot_quality(stats: DataFrame) -> DataFrame:
    """Per name: which entries would fail a lookup or be dropped from the maps."""
    def repeated(lst):
        return F.array_size(F.filter(lst, lambda e, i: F.exists(
            F.slice(lst, 1, F.greatest(i, F.lit(1))),
            lambda earlier: (earlier["name"] == e["name"]) & (i > 0))))

    def count_where(lst, field, pred):
        return F.array_size(F.filter(lst, lambda e: pred(e[field])))

    def both(fn):
        return (F.coalesce(fn(F.col("skills"), "xp"), F.lit(0))
                + F.coalesce(fn(F.col("activities"), "score"), F.lit(0))).cast("bigint")

    limit32 = F.lit(2 ** 31).cast("bigint")
    return stats.select(
        "name",
        (F.col("skills").isNull() | F.col("activities").isNull()).alias("null_list"),
        (F.coalesce(F.exists("skills", lambda e: e["xp"].isNull()), F.lit(False))
         | F.coalesce(F.exists("activities", lambda e: e["score"].isNull()), F.lit(False))).alias("null_value"),
        both(lambda lst, f: repeated(lst)).alias("repeated_names"),
        both(lambda lst, f: count_where(lst, f, lambda v: v <= 0)).alias("non_positive"),
        both(lambda lst, f: count_where(lst, f, lambda v: v >= limit32)).alias("beyond_32_bits"),
    )


# SQL stating the expected results (DuckDB over the landed tables as views), used by
# the tests to check the operators above on whole tables.

_USABLE_ENTRIES_SQL = """
WITH usable AS (
  SELECT name, skills, activities FROM leaderboard_stats
  WHERE skills IS NOT NULL AND activities IS NOT NULL
    AND len(list_filter(skills, lambda x: x IS NULL OR x.name IS NULL OR x.xp IS NULL)) = 0
    AND len(list_filter(activities, lambda x: x IS NULL OR x.name IS NULL OR x.score IS NULL)) = 0
),
skill_items AS (
  SELECT name, unnest(skills) AS x, generate_subscripts(skills, 1) AS pos FROM usable
),
activity_items AS (
  SELECT name, unnest(activities) AS x, generate_subscripts(activities, 1) AS pos FROM usable
),
skill_entries AS (
  SELECT name, x.name AS stat, arg_max(x.xp, pos) AS value
  FROM skill_items WHERE x.xp > 0 GROUP BY name, x.name
),
activity_entries AS (
  SELECT name, x.name AS stat, arg_max(x.score, pos) AS value
  FROM activity_items WHERE x.score > 0 GROUP BY name, x.name
)
"""

SKILL_LEADERBOARD_SQL = _USABLE_ENTRIES_SQL + """
SELECT stat AS skill, name, value AS xp,
       rank() OVER (PARTITION BY stat ORDER BY value DESC) AS rank
FROM skill_entries
"""

ACTIVITY_LEADERBOARD_SQL = _USABLE_ENTRIES_SQL + """
SELECT stat AS activity, name, value AS score,
       rank() OVER (PARTITION BY stat ORDER BY value DESC) AS rank
FROM activity_entries
"""

PLAYER_SKILL_TOTALS_SQL = _USABLE_ENTRIES_SQL + """
SELECT u.name,
       CAST(coalesce(s.n, 0) AS BIGINT) AS skills_ranked,
       CAST(coalesce(s.total, 0) AS BIGINT) AS xp_total,
       CAST(coalesce(a.n, 0) AS BIGINT) AS activities_ranked
FROM usable u
LEFT JOIN (SELECT name, count(*) AS n, sum(value) AS total FROM skill_entries GROUP BY name) s USING (name)
LEFT JOIN (SELECT name, count(*) AS n FROM activity_entries GROUP BY name) a USING (name)
"""

SNAPSHOT_QUALITY_SQL = """
WITH items AS (
  SELECT name, 'skill' AS family, x.name AS stat, x.xp AS value
  FROM (SELECT name, unnest(skills) AS x FROM leaderboard_stats)
  UNION ALL
  SELECT name, 'activity', x.name, x.score
  FROM (SELECT name, unnest(activities) AS x FROM leaderboard_stats)
),
per_name AS (
  SELECT name,
         bool_or(value IS NULL) AS null_value,
         count(*) FILTER (WHERE value <= 0) AS non_positive,
         count(*) FILTER (WHERE value >= 2147483648) AS beyond_32_bits
  FROM items GROUP BY name
),
repeats AS (
  SELECT name, sum(n - 1) AS repeated_names
  FROM (SELECT name, family, stat, count(*) AS n FROM items GROUP BY name, family, stat)
  GROUP BY name
)
SELECT s.name,
       (s.skills IS NULL OR s.activities IS NULL) AS null_list,
       coalesce(p.null_value, false) AS null_value,
       CAST(coalesce(r.repeated_names, 0) AS BIGINT) AS repeated_names,
       CAST(coalesce(p.non_positive, 0) AS BIGINT) AS non_positive,
       CAST(coalesce(p.beyond_32_bits, 0) AS BIGINT) AS beyond_32_bits
FROM leaderboard_stats s
LEFT JOIN per_name p USING (name)
LEFT JOIN repeats r USING (name)
"""
