"""Validation of player records carried as JSON.

A record is valid when it is a JSON object holding all nine player keys with
acceptable values; extra keys are ignored and a repeated key keeps its last
value. Integer fields accept a JSON integer, a number with no fraction, a
string of a decimal integer, or a boolean (true 1, false 0), and must fit in
signed 64 bits. ``name`` and ``created_at`` must be strings; ``updated_at`` is
a string or null, and null stays distinct from the empty string. Text is kept
exactly as sent.

The work is split into stacked projections (parse once, then per-field kinds,
then coercion, then the verdict) so that the JSON text is parsed a single time
per message; every step is a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.json_codec import (
    fence,
    is_object,
    nothing_after_first_value,
    parse_json,
    payload_text,
    variant_kind,
)
from ladderflow.schemas import PLAYER_FIELDS, PLAYER_INT_FIELDS

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
_LONG_MIN = -9.223372036854775808e18
_LONG_LIMIT = 9.223372036854775808e18


def coerce_long(x: Column, kind: Column) -> Column:
    """Integer value of variant ``x`` (of type name ``kind``) under the player
    rules, or null when the value is not acceptable."""
    as_string = F.try_variant_get(x, "$", "string")
    as_double = F.try_variant_get(x, "$", "double")
    return (
        F.when(kind.isin(*_INT_KINDS), F.try_variant_get(x, "$", "bigint"))
        .when(kind.startswith("DECIMAL") & as_string.rlike(r"^-?[0-9]+\z"), as_string.try_cast("bigint"))
        .when(kind.isin("DOUBLE", "FLOAT")
              & (F.rint(as_double) == as_double)
              & (as_double >= F.lit(_LONG_MIN)) & (as_double < F.lit(_LONG_LIMIT)),
              as_double.try_cast("bigint"))
        .when((kind == "STRING") & as_string.rlike(_DECIMAL_INTEGER), as_string.try_cast("bigint"))
        .when(kind == "BOOLEAN",
              F.when(F.try_variant_get(x, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    )


def coerce_string(x: Column, kind: Column) -> Column:
    """String value of a variant that is a JSON string, else null."""
    return F.when(kind == "STRING", F.try_variant_get(x, "$", "string"))


def with_player_fields(messages: DataFrame, keep: tuple[str, ...], value: str = "value") -> DataFrame:
    """Add ``valid``, ``error`` and the nine typed player fields to each message.

    ``error`` names the first rule the message breaks (null when valid); the
    typed fields are null unless the message is valid. The session must be
    set up with :func:`ladderflow.session.configure_json_session` so that a
    repeated key keeps its last value.
    """
    text = payload_text(F.col(value))
    parsed = messages.select(*keep, F.col(value).isNull().alias("_null_payload"),
                             text.alias("_text"))
    parsed = parsed.select("*", parse_json(F.col("_text")).alias("_v"))
    fields = [F.variant_get(F.col("_v"), f"$.{k}", "variant").alias(f"_f_{k}") for k in PLAYER_FIELDS]
    staged = parsed.select(*keep, "_null_payload", "_text", "_v", *fields)
    kinds = [variant_kind(F.col(f"_f_{k}")).alias(f"_k_{k}") for k in PLAYER_FIELDS]
    staged = staged.select("*", *kinds)
    typed = []
    for k in PLAYER_FIELDS:
        x, kind = F.col(f"_f_{k}"), F.col(f"_k_{k}")
        typed.append((coerce_long(x, kind) if k in PLAYER_INT_FIELDS else coerce_string(x, kind)).alias(f"_t_{k}"))
    staged = staged.select(*keep, "_null_payload", "_text", "_v",
                           *[f"_k_{k}" for k in PLAYER_FIELDS], *typed)

    checks = [
        (F.col("_null_payload"), "null payload"),
        (F.col("_text").isNull(), "payload is not valid UTF-8"),
        (F.col("_v").isNull(), "payload is not JSON"),
        (~is_object(F.col("_text")), "payload is not a JSON object"),
        (~nothing_after_first_value(F.col("_text")), "text after the JSON object"),
    ]
    for k in PLAYER_FIELDS:
        checks.append((F.col(f"_k_{k}").isNull(), f"missing key {k}"))
    for k in PLAYER_FIELDS:
        ok = (F.col(f"_k_{k}").isin("STRING", "VOID") if k == "updated_at"
              else F.col(f"_t_{k}").isNotNull())
        checks.append((~ok, f"bad value for {k}"))
    error = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, msg in checks[1:]:
        error = error.when(cond, F.lit(msg))
    judged = staged.select("*", error.alias("error"))
    valid = F.col("error").isNull()
    return fence(judged.select(*keep, valid.alias("valid"), "error",
                               *[F.when(valid, F.col(f"_t_{k}")).alias(k) for k in PLAYER_FIELDS]), keep)
