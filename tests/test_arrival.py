"""Messages and listings that arrive piece by piece, in an order of their own."""

import tempfile

import brute
from pyspark.sql import functions as F

from ladderflow.functions.player import coerce_long
from ladderflow.operators import enrich, pool
from ladderflow.plans.batch_jobs import publish_pools, read_pool_in_force
from ladderflow.sources.tables import read_table


def test_a_rejected_listing_leaves_the_pool_in_force(spark, sf001):
    listings = read_table(spark, sf001, "proxy_listings")
    accepted = {r.listing_id for r in pool.listing_audit(listings).where("accepted").collect()}
    folder, newest = tempfile.mkdtemp(prefix="pools-"), None
    for listing in sorted(r[0] for r in listings.select("listing_id").distinct().collect())[:6]:
        publish_pools(spark, listings.where(F.col("listing_id") == listing), folder)
        newest = listing if listing in accepted else newest
        assert {r.listing_id for r in read_pool_in_force(spark, folder).collect()} == ({newest} if newest else set())


def test_a_line_break_is_no_part_of_an_integer(spark):
    x = spark.createDataFrame([('"7"',), ('"7\\n"',)], "j string").select(F.parse_json("j").alias("v"))
    assert [r[0] for r in x.select(coerce_long(F.col("v"), F.schema_of_variant("v"))).collect()] == [7, None]
