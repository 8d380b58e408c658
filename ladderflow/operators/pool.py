"""The endpoint pool: listing pages to validated, positional pool versions.

A listing is one refresh of the paged endpoint listing. A page landed twice
counts once. A listing is *complete* when pages 1..N are landed and readable
(status 200, exactly one JSON object) and page N is the first readable page
without a ``next`` link. It is *valid* when every record on pages 1..N carries
string credentials and an address plus integer ``http`` and ``socks5`` ports.
Only complete, valid listings are accepted; an accepted listing replaces the
pool whole, and the newest accepted listing is the pool in force.

Listings are few and each holds a bounded number of endpoints, so the
listing-level tables here are small; record-level work still runs as ordinary
distributed projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.endpoints import (
    endpoint_fields,
    endpoint_url,
    is_last_page,
    page_readable,
    page_records,
)
from ladderflow.functions.json_codec import fence, parse_json
from ladderflow.operators.lookup import checked_broadcast
from ladderflow.operators.ordering import ordinals
from ladderflow.session import configure_json_session

INDEX_ERROR = "index out of range"


def listing_pages(listings: DataFrame) -> DataFrame:
    """One row per (listing_id, page_no) with readability and last-page flags."""
    pages = listings.dropDuplicates(["listing_id", "page_no"])
    configure_json_session(pages.sparkSession)
    parsed = pages.select("listing_id", "page_no", "http_status", "body",
                          parse_json(F.col("body")).alias("_v"))
    return fence(parsed.select(
        "listing_id", "page_no",
        page_readable(F.col("http_status"), F.col("body"), F.col("_v")).alias("readable"),
        F.coalesce(is_last_page(F.col("_v")), F.lit(False)).alias("last"),
        page_records(F.col("_v")).alias("_results")))


def listing_records(pages: DataFrame) -> DataFrame:
    """Records of readable pages: (listing_id, page_no, pos, ok, url), pos from 0."""
    recs = (pages.where(F.col("readable"))
            .select("listing_id", "page_no", F.posexplode("_results").alias("pos", "_r")))
    fields = endpoint_fields(F.col("_r"))
    typed = fence(recs.select("listing_id", "page_no", "pos", *[c.alias(k) for k, c in fields.items()]))
    ok = F.lit(True)
    for k in fields:
        ok = ok & F.col(k).isNotNull()
    return typed.select("listing_id", "page_no", F.col("pos").cast("bigint").alias("pos"), ok.alias("ok"),
                        F.when(ok, endpoint_url(F.col("username"), F.col("password"),
                                                F.col("proxy_address"), F.col("http_port"))).alias("url"))


def listing_audit(listings: DataFrame) -> DataFrame:
    """Per listing: pages, unreadable pages, records, bad records, complete, accepted."""
    pages = listing_pages(listings)
    last = (pages.where(F.col("readable") & F.col("last"))
            .groupBy("listing_id").agg(F.min("page_no").alias("_n")))
    page_stats = (pages.join(last, "listing_id", "left")
                  .groupBy("listing_id").agg(
                      F.count(F.lit(1)).alias("pages"),
                      F.count_if(~F.col("readable")).alias("unreadable"),
                      F.first("_n", ignorenulls=True).alias("_n"),
                      F.count_if(F.col("readable") & (F.col("page_no") >= 1)
                                 & (F.col("page_no") <= F.col("_n"))).alias("_good_pages")))
    recs = listing_records(pages)
    rec_stats = (recs.join(last, "listing_id", "left")
                 .groupBy("listing_id").agg(
                     F.count(F.lit(1)).alias("records"),
                     F.count_if(~F.col("ok")).alias("bad_records"),
                     F.count_if(~F.col("ok") & (F.col("page_no") >= 1)
                                & (F.col("page_no") <= F.col("_n"))).alias("_bad_in_range")))
    complete = F.coalesce(F.col("_n").isNotNull() & (F.col("_good_pages") == F.col("_n")), F.lit(False))
    return (page_stats.join(rec_stats, "listing_id", "left")
            .select("listing_id", F.col("pages").cast("bigint"), F.col("unreadable").cast("bigint"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
                    complete.alias("complete"),
                    (complete & (F.coalesce("_bad_in_range", F.lit(0)) == 0)).alias("accepted")))


def bad_records(listings: DataFrame) -> DataFrame:
    """Records that fail validation, with listing_id, page_no and position, for quarantine."""
    return (listing_records(listing_pages(listings)).where(~F.col("ok"))
            .select("listing_id", "page_no", "pos"))


def pool_versions(listings: DataFrame, audit: DataFrame | None = None) -> DataFrame:
    """Pool of every accepted listing: (listing_id, idx, url), idx from 0 in page then list order."""
    audit = (audit if audit is not None else listing_audit(listings)).where(F.col("accepted")).select("listing_id")
    pages = listing_pages(listings)
    last = (pages.where(F.col("readable") & F.col("last"))
            .groupBy("listing_id").agg(F.min("page_no").alias("_n")))
    recs = (listing_records(pages).join(audit, "listing_id", "left_semi").join(last, "listing_id")
            .where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("_n"))))
    return (ordinals(recs, ["listing_id"], ["page_no", "pos"], "idx", start=0,
                     bucket=F.col("page_no").cast("bigint"))
            .select("listing_id", "idx", "url"))


def endpoint_pool_load(listings: DataFrame) -> DataFrame:
    """The pool in force: the newest accepted listing's endpoints, (idx, url, listing_id)."""
    audit = listing_audit(listings)
    return pool_in_force(audit, pool_versions(listings, audit))


def pool_in_force(audit: DataFrame, versions: DataFrame) -> DataFrame:
    """The newest accepted listing's pool, from an audit and the pool versions."""
    newest = audit.where(F.col("accepted")).agg(F.max("listing_id")).scalar()
    return versions.where(F.col("listing_id") == newest).select("idx", "url", "listing_id")


def pool_refresh(listings: DataFrame) -> DataFrame:
    """Each listing in turn as a refresh: accepted, the listing in force after it, pool size."""
    full_audit = listing_audit(listings)
    audit = full_audit.select("listing_id", "accepted")
    sizes = pool_versions(listings, full_audit).groupBy("listing_id").agg(F.count(F.lit(1)).alias("pool_size"))
    # One row per refresh: a small table, so a single ordered window is fine.
    so_far = Window.orderBy("listing_id").rowsBetween(Window.unboundedPreceding, 0)
    steps = audit.select("listing_id", "accepted",
                         F.max(F.when(F.col("accepted"), F.col("listing_id"))).over(so_far).alias("in_force"))
    return (steps.join(sizes.withColumnRenamed("listing_id", "in_force"), "in_force", "left")
            .select("listing_id", "accepted", "in_force",
                    F.when(F.col("in_force").isNotNull(), F.coalesce("pool_size", F.lit(0)))
                    .cast("bigint").alias("pool_size")))


def pool_changes(listings: DataFrame) -> DataFrame:
    """Per accepted listing after the first: urls whose count changed against the previous pool."""
    audit = listing_audit(listings)
    versions = pool_versions(listings, audit)
    counts = versions.groupBy("listing_id", "url").agg(F.count(F.lit(1)).alias("n"))
    accepted = audit.where(F.col("accepted")).select("listing_id")
    ordered = Window.orderBy("listing_id")
    pairs = (accepted.select("listing_id", F.lag("listing_id").over(ordered).alias("prev_id"))
             .where(F.col("prev_id").isNotNull()))
    current = counts.join(pairs, "listing_id")
    previous = (counts.withColumnRenamed("listing_id", "prev_id").withColumnRenamed("n", "n_prev")
                .join(pairs, "prev_id"))
    diff = current.join(previous, ["listing_id", "prev_id", "url"], "full")
    delta = F.coalesce("n", F.lit(0)) - F.coalesce("n_prev", F.lit(0))
    return (diff.select("listing_id", "url", delta.alias("_d")).where(F.col("_d") != 0)
            .select("listing_id", "url",
                    F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("_d").cast("bigint").alias("delta")))


def endpoint_by_index(asked: DataFrame, pool: DataFrame) -> DataFrame:
    """Resolve requested positions against the pool.

    ``asked`` has a nullable ``requested`` column. A position in range gives
    its endpoint; any other position gives an ``index out of range`` error; a
    null position gives the whole pool, one row per endpoint.
    """
    endpoints = checked_broadcast(pool.select("idx", "url"))
    positioned = (asked.where(F.col("requested").isNotNull())
                  .join(endpoints, F.col("requested") == F.col("idx"), "left")
                  .select("requested", "idx", "url",
                          F.when(F.col("idx").isNull(), F.lit(INDEX_ERROR)).alias("error")))
    whole = (asked.where(F.col("requested").isNull()).withColumn("_all", F.lit(1))
             .join(endpoints.withColumn("_all", F.lit(1)), "_all")
             .select("requested", "idx", "url", F.lit(None).cast("string").alias("error")))
    return positioned.unionByName(whole)


def probe_positions(pool: DataFrame) -> DataFrame:
    """Positions -2 .. n+1 and one null, n being the pool size: edges on both sides."""
    n = pool.agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.explode(F.concat(F.sequence(F.lit(-2), F.col("n") + 1).cast("array<bigint>"),
                                       F.array(F.lit(None).cast("bigint")))).alias("requested"))
