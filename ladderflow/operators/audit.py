"""Request-topic hygiene: landing-copy removal and player-schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.player import with_player_fields
from ladderflow.schemas import PLAYER_FIELDS
from ladderflow.session import configure_json_session

MESSAGE_COLUMNS = ("request_id", "topic_partition", "topic_offset", "produced_at", "value")


def shuffle_width(df: DataFrame) -> int:
    """Number of partitions for explicit shuffles: the session's shuffle partitions."""
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    except ValueError:
        return 200


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the shuffle width when it arrives on fewer partitions.

    A small table stored as one file is read by one task; before CPU-heavy
    per-row work (array functions, JSON) it is worth one cheap shuffle. Large
    tables made of many files already span many partitions and pass through.
    """
    width = shuffle_width(df)
    return df.repartition(width) if df.rdd.getNumPartitions() < width else df


def request_dedup(requests: DataFrame) -> DataFrame:
    """One row per request_id: landing copies of a message are identical rows.

    Distinct messages with equal payloads are different requests and are all
    kept. Because copies are whole-row identical, a row-level ``distinct`` is
    the same as de-duplicating on request_id, and it runs as a hash aggregate
    (a key-based de-duplication with a binary payload would sort). The single
    shuffle is an explicit hash repartition on request_id, which spreads evenly,
    satisfies the aggregate's clustering, and keeps its full width under
    adaptive execution: payload validation, the CPU-heavy step that follows,
    then runs on every partition instead of a coalesced few.
    """
    return requests.repartition(shuffle_width(requests), "request_id").distinct()


def validate_messages(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_COLUMNS) -> DataFrame:
    """Add ``valid``, ``error`` and the nine typed player fields to each message.

    Runs entirely as JVM expressions (variant parsing plus checks), so it stays
    a narrow, pipelined projection that works the same on streams.
    """
    configure_json_session(messages.sparkSession)
    return with_player_fields(messages, keep)


def topic_audit(requests: DataFrame) -> DataFrame:
    """Validation verdict and typed fields of every distinct request."""
    checked = validate_messages(request_dedup(requests))
    return checked.select("request_id", "valid", *PLAYER_FIELDS)


def quarantine(checked: DataFrame) -> DataFrame:
    """Invalid messages with their raw payload and the first rule they break."""
    return checked.where(~F.col("valid")).select(
        "request_id", "topic_partition", "topic_offset", "produced_at", "value",
        F.col("error").alias("error"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Distinct valid requests with typed player fields and their message metadata."""
    return (validate_messages(request_dedup(requests))
            .where(F.col("valid"))
            .drop("valid", "error", "value"))


# SQL stating the expected result (DuckDB over the landed tables as views), used by the tests.
REQUEST_DEDUP_SQL = """
SELECT DISTINCT request_id, topic_partition, topic_offset, produced_at, value FROM scrape_requests
"""
