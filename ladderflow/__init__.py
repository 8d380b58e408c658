"""ladderflow: Spark jobs that enrich player requests with leaderboard statistics.

The package turns a topic of JSON player records into routed outcomes
(scraped, not found, retry, failed), using the same DataFrame functions in
batch jobs and in Structured Streaming. It also manages the pool of lookup
endpoints built from paged listings, spreads requests over those endpoints
with per-endpoint quota windows, and produces reports over the statistics
table and the request topic.

Layout:

- ``functions``: Column-level building blocks (JSON decoding, validation,
  sparse statistic maps, endpoint URLs).
- ``sources``: readers and writers for the landed tables and file topics.
- ``operators``: DataFrame-to-DataFrame operators (lookups, routing, pool
  building, dispatch, rankings, reports, merges).
- ``plans``: batch jobs that run operators and write their outputs once.
- ``streaming``: the continuous jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
