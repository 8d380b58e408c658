"""Endpoint listing pages and records, as column expressions over parsed JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderflow.functions.json_codec import nothing_after_first_value, variant_kind

_CREDENTIAL_KEYS = ("username", "password", "proxy_address")
_PORT_KEYS = ("http", "socks5")


def page_readable(http_status: Column, body: Column, parsed: Column) -> Column:
    """A page is readable when it answered 200 and its body is exactly one JSON object."""
    return F.coalesce(
        (http_status == 200) & body.isNotNull() & parsed.isNotNull()
        & variant_kind(parsed).startswith("OBJECT") & nothing_after_first_value(body),
        F.lit(False))


def is_last_page(parsed: Column) -> Column:
    """True when the page's ``next`` link is absent, null or empty."""
    nxt = F.variant_get(parsed, "$.next", "variant")
    kind = variant_kind(nxt)
    return (nxt.isNull() | (kind == "VOID")
            | ((kind == "STRING") & (F.try_variant_get(nxt, "$", "string") == "")))


def next_url(base: str, next_link: Column) -> Column:
    """The next page's URL: the base plus a relative ``next`` link; null when there is none."""
    return F.concat(F.lit(base), F.nullif(next_link, F.lit("")))


def page_records(parsed: Column) -> Column:
    """The page's ``results`` as an array of variants; null when absent or not a list."""
    return F.try_variant_get(parsed, "$.results", "array<variant>")


def _port(record: Column, key: str) -> Column:
    x = F.variant_get(record, f"$.ports.{key}", "variant")
    kind = variant_kind(x)
    as_string = F.try_variant_get(x, "$", "string")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))
            .when((kind == "STRING") & as_string.rlike(r"^[+-]?[0-9]+\z"), as_string.try_cast("bigint")))


def _text(record: Column, key: str) -> Column:
    x = F.variant_get(record, f"$.{key}", "variant")
    return F.when(variant_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def endpoint_fields(record: Column) -> dict[str, Column]:
    """Typed endpoint fields of a record variant; a field is null when it breaks the rules."""
    out = {k: _text(record, k) for k in _CREDENTIAL_KEYS}
    for k in _PORT_KEYS:
        out[f"{k}_port"] = _port(record, k)
    return out


def endpoint_url(username: Column, password: Column, address: Column, http_port: Column) -> Column:
    """``http://user:password@address:port``, unescaped; null when any part is null."""
    return F.concat(F.lit("http://"), username, F.lit(":"), password, F.lit("@"), address,
                    F.lit(":"), http_port.cast("string"))
