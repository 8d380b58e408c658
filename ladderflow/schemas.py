"""Explicit schemas of the landed tables and of the records the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed request topic: one row per message as it arrived.
SCRAPE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("topic_offset", T.LongType(), False),
    T.StructField("produced_at", T.TimestampType(), False),
    T.StructField("value", T.BinaryType(), True),
])

SKILL = T.StructType([T.StructField("name", T.StringType()), T.StructField("xp", T.LongType())])
ACTIVITY = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.LongType())])

# Statistics source: one entry per ranked player name.
LEADERBOARD_STATS = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("skills", T.ArrayType(SKILL), True),
    T.StructField("activities", T.ArrayType(ACTIVITY), True),
    T.StructField("captured_at", T.TimestampType(), False),
])

# Non-success answers of the statistics source, per request attempt.
LOOKUP_FAULTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("fault", T.StringType(), False),
    T.StructField("detail", T.StringType(), True),
    T.StructField("logged_at", T.TimestampType(), False),
])

# Recorded answers of a live statistics source, per name and attempt.
LOOKUP_ANSWERS = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("skills", T.ArrayType(SKILL), True),
    T.StructField("activities", T.ArrayType(ACTIVITY), True),
    T.StructField("answered_at", T.TimestampType(), False),
])

# Landed pages of the endpoint listing.
PROXY_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType(), True),
])

# Names to publish as new requests.
NAME_ROSTER = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("group_tag", T.StringType(), True),
    T.StructField("added_at", T.TimestampType(), False),
])

TABLES = {
    "scrape_requests": SCRAPE_REQUESTS,
    "leaderboard_stats": LEADERBOARD_STATS,
    "lookup_faults": LOOKUP_FAULTS,
    "lookup_answers": LOOKUP_ANSWERS,
    "proxy_listings": PROXY_LISTINGS,
    "name_roster": NAME_ROSTER,
}

# The player record carried by each request message, in key order.
PLAYER_INT_FIELDS = ("id", "possible_ban", "confirmed_ban", "confirmed_player", "label_id", "label_jagex")
PLAYER_FIELDS = ("id", "name", "created_at", "updated_at", "possible_ban", "confirmed_ban",
                 "confirmed_player", "label_id", "label_jagex")
PLAYER = T.StructType([
    T.StructField(f, T.StringType() if f in ("name", "created_at", "updated_at") else T.LongType())
    for f in PLAYER_FIELDS
])

STAT_MAP = T.MapType(T.StringType(), T.LongType())

# Routed outcome of one request attempt.
OUTCOMES = ("scraped", "not_found", "retry", "failed")
