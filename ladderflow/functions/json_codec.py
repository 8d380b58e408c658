"""JSON decoding and encoding of message payloads, as Spark column expressions.

Decoding is strict in the way a message consumer is strict: the bytes must be
UTF-8, and the text must hold exactly one JSON value with nothing after it but
white space. Spark's variant parser (``try_parse_json``) does the parsing; it
stops after the first value, so trailing text is detected separately by
tracking bracket depth over the text with its string literals blanked out.
Repeated object keys keep their last value once
:func:`ladderflow.session.configure_json_session` has set up the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string literal; possessive quantifiers keep the scan linear.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# JSON white space: space, tab, line feed, carriage return.
_EDGE_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
# An object without objects or arrays in it, and nothing around it.
_FLAT_OBJECT = r"\A[ \t\n\r]*+\{(?:[^\"\[\]{}]++|" + _STRING_LITERAL + r")*+\}[ \t\n\r]*+\z"


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary payload; null for a null payload or invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_json(text: Column) -> Column:
    """Parse text into a variant; null when the text does not start with valid JSON."""
    return F.try_parse_json(text)


def variant_kind(v: Column) -> Column:
    """Type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; null when the value is absent."""
    return F.schema_of_variant(v)


def is_object(text: Column) -> Column:
    """True when the JSON value that ``text`` starts with is an object."""
    return text.rlike(r"\A[ \t\n\r]*+\{")


def nothing_after_first_value(text: Column) -> Column:
    """True when the first JSON value in ``text`` is a whole object or array that
    ends the text, apart from white space.

    String literals are blanked first so that brackets inside strings do not
    count. The remaining brackets must close back to depth zero only at the
    last bracket, and the text must end with that bracket.
    """
    blanked = F.regexp_replace(text, _STRING_LITERAL, '""')
    trimmed = F.regexp_replace(blanked, _EDGE_SPACE, "")
    brackets = F.regexp_replace(trimmed, r"[^\[\]{}]", "")
    depth_ok = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(True).alias("ok"), F.lit(False).alias("s")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["ok"] & ~(acc["s"] & (acc["d"] == 0))).alias("ok"),
            F.lit(True).alias("s"),
        ),
        lambda acc: acc["ok"] & (acc["d"] == 0),
    )
    # Flat objects (the common case) take one match, and no depth walk.
    return (F.when(text.rlike(_FLAT_OBJECT), True)
            .when(brackets == "{}", trimmed.endswith("}"))
            .otherwise(trimmed.rlike(r"[\]}]\z") & (F.length(brackets) > 0) & depth_ok))


def fence(df: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Stop the optimizer from inlining ``df``'s computed columns into later filters.

    Filters are pushed below projections by substituting the projected
    expressions; above a JSON parse that copies the parse into every
    reference (over a hundred parses per message for a player record). A
    one-element ``inline`` generator passes rows through unchanged, and
    predicates on its output stay above it, so each message is parsed once.
    ``passthrough`` columns (plain input columns) bypass the generator and
    keep their identity, so an existing partitioning on them still holds.
    """
    fenced = [F.col(c) for c in df.columns if c not in passthrough]
    return df.select(*passthrough, F.inline(F.array(F.struct(*fenced))))


def to_json_text(record: Column) -> Column:
    """Serialize a struct to compact JSON text with null fields written out."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def to_json_bytes(record: Column) -> Column:
    """Serialize a struct to UTF-8 JSON bytes with null fields written out."""
    return F.encode(to_json_text(record), "UTF-8")
