"""Edge cases of the column functions and the distributed ordering helpers, on
small rows built here. Payloads below are made up for the tests."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from ladderflow.functions.json_codec import nothing_after_first_value, to_json_bytes
from ladderflow.functions.stats import add_positive_map, has_null_value
from ladderflow.operators.audit import validate_messages
from ladderflow.operators.lookup import skew_safe_join
from ladderflow.operators.ordering import ordinals, rank_desc, running_max_before
from ladderflow.schemas import PLAYER_FIELDS

BASE = {"id": 7, "name": "mossy anvil", "created_at": "", "updated_at": None, "possible_ban": 0,
        "confirmed_ban": 0, "confirmed_player": 0, "label_id": 0, "label_jagex": 0}


def _payload(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec).encode()


_DROP = object()

ODD_PAYLOADS = [
    _payload(),
    _payload(id="7"), _payload(id=7.0), _payload(id=True), _payload(id=1.5), _payload(id="x7"),
    _payload(id=None), _payload(id=2 ** 63), _payload(id=-(2 ** 63)), _payload(name=5),
    _payload(updated_at=""), _payload(updated_at=_DROP), _payload(label_jagex=_DROP),
    _payload(possible_ban=2), _payload(name=""), _payload(extra={"nested": [1, {"a": "}"}]}),
    _payload(name="  Mossy Anvil "), _payload(name="é ü 名前"),
    _payload(possible_ban="1"), _payload(confirmed_player=False),
    _payload() + b" trailing", _payload() + b"{}", _payload() + b" \n\t",
    b'{"id": 7, "id": 8, "name": "a", "created_at": "", "updated_at": null, "possible_ban": 0, '
    b'"confirmed_ban": 0, "confirmed_player": 0, "label_id": 0, "label_jagex": 0}',
    b"\xff\xfe{}", b"{bad", b"null", b"[{}]", None, b"", b"   ",
    _payload(name='quote " and brace } inside'),
    _payload(name="x" * 5000),
    b"NaN",
]


def test_validation_edge_cases_match_python_rules(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ODD_PAYLOADS)], "request_id BIGINT, value BINARY")
    got = {r.request_id: r for r in validate_messages(df, ("request_id", "value")).collect()}
    for i, payload in enumerate(ODD_PAYLOADS):
        exp = brute.validate(payload)
        assert got[i].valid == (exp is not None), (i, payload)
        if exp is not None:
            assert {k: getattr(got[i], k) for k in PLAYER_FIELDS} == exp, i
        else:
            assert got[i].error is not None


def test_updated_at_null_and_empty_stay_distinct(spark):
    df = spark.createDataFrame([(1, _payload(updated_at=None)), (2, _payload(updated_at=""))],
                               "request_id BIGINT, value BINARY")
    rows = {r.request_id: r for r in validate_messages(df, ("request_id", "value")).collect()}
    assert rows[1].valid and rows[1].updated_at is None
    assert rows[2].valid and rows[2].updated_at == ""


def test_trailing_text_detection(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": [1, {"b": 2}]}', '{"a": 1}{"b": 2}', ' {"a": "}"} ',
             '{"a": "\\" }"}', '{"a": {"b": {"c": {}}}} ]', '{"a": 1} "tail']
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(nothing_after_first_value(F.col("t"))).collect()]
    assert got == [True, False, True, False, True, True, False, False]


def test_positive_map_rules(spark):
    schema = "a ARRAY<STRUCT<name: STRING, xp: BIGINT>>"
    cases = [
        [("a", 5), ("b", 0), ("c", -1)],
        [],
        [("a", 1), ("a", 5), ("a", -1)],
        [("a", 4600000000)],
        [("x", 3), ("y", 1), ("x", 9)],
    ]
    df = spark.createDataFrame([([{"name": n, "xp": v} for n, v in c],) for c in cases], schema)
    got = [dict(r.m) for r in add_positive_map(df, "a", "xp", "m").collect()]
    assert got == [brute.positive_map([{"name": n, "xp": v} for n, v in c], "xp") for c in cases]
    assert got[3] == {"a": 4600000000}


def test_null_lists_and_values_are_flagged(spark):
    schema = "a ARRAY<STRUCT<name: STRING, xp: BIGINT>>"
    df = spark.createDataFrame([(None,), ([{"name": "a", "xp": None}],), ([{"name": "a", "xp": 1}],)], schema)
    assert [r[0] for r in df.select(has_null_value(F.col("a"), "xp")).collect()] == [True, True, False]


def test_json_encoding_round_trips_through_validation(spark):
    rows = [(1, "mossy anvil", "", None), (2, "é\"x", "2024-01-01", ""), (3, "", "", "d")]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, created_at STRING, updated_at STRING")
    for f in ("possible_ban", "confirmed_ban", "confirmed_player", "label_id", "label_jagex"):
        df = df.withColumn(f, F.lit(0).cast("bigint"))
    enc = df.select(F.col("id").alias("request_id"), to_json_bytes(F.struct(*PLAYER_FIELDS)).alias("value"))
    text = [bytes(r.value).decode() for r in enc.collect()]
    assert '"updated_at":null' in text[0]
    back = {r.request_id: r for r in validate_messages(enc, ("request_id", "value")).collect()}
    for row in rows:
        assert back[row[0]].valid
        assert (back[row[0]].name, back[row[0]].created_at, back[row[0]].updated_at) == row[1:]


def test_ordinals_match_row_number_across_buckets(spark):
    rnd = random.Random(3)
    data = [(rnd.randrange(3), i * 7 + rnd.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(data, "g INT, k BIGINT").dropDuplicates(["g", "k"])
    got = {(r.g, r.k): r.n for r in ordinals(df, ["g"], ["k"], "n", bucket_bits=4).collect()}
    for g in range(3):
        keys = sorted(k for (gg, k) in got if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(1, len(keys) + 1))


def test_rank_desc_matches_sql_rank(spark):
    rnd = random.Random(5)
    data = [(rnd.choice("ab"), f"p{i}", rnd.choice([1, 2, 2, 3, 50, 2 ** 40, 7])) for i in range(300)]
    df = spark.createDataFrame(data, "g STRING, name STRING, v BIGINT")
    got = {(r.g, r.name): r.rank for r in rank_desc(df, ["g"], "v").collect()}
    for g, name, v in data:
        assert got[(g, name)] == 1 + sum(1 for gg, _, vv in data if gg == g and vv > v)


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(9)
    data = [(p, off, rnd.randrange(1000)) for p in range(2) for off in range(200)]
    df = spark.createDataFrame(data, "p INT, off BIGINT, v BIGINT")
    got = {(r.p, r.off): r.m for r in running_max_before(df, ["p"], "off", "v", "m", bucket_bits=3).collect()}
    for p, off, _ in data:
        earlier = [v for pp, o, v in data if pp == p and o < off]
        assert got[(p, off)] == (max(earlier) if earlier else None)


def test_skew_safe_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)] + [(999, None)],
                                 "id BIGINT, key STRING")
    right = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "key STRING, val INT")
    got = sorted(tuple(r) for r in skew_safe_join(left, right, ["key"], how="left", share=0.05)
                 .select("id", "key", "val").collect())
    exp = sorted(tuple(r) for r in left.join(right, "key", "left").select("id", "key", "val").collect())
    assert got == exp


def test_bigint_schema_for_typed_fields(spark):
    df = spark.createDataFrame([(1, _payload())], "request_id BIGINT, value BINARY")
    out = validate_messages(df, ("request_id", "value"))
    assert out.schema["id"].dataType == T.LongType()
    assert out.schema["updated_at"].dataType == T.StringType()


def test_only_lists_that_repeat_a_name_are_searched_for_repeats(spark):
    """Made-up entries: the last positive value of a name counts; entries without a name or value don't."""
    rows = [(1, [("a", 1), ("b", 2)]), (2, [("a", 1), ("b", 2), ("a", 3), ("b", 0)]), (3, [(None, 4), ("a", None), ("c", 5)]),
            (4, [(None, 1), (None, 2)]), (5, []), (6, None)]
    df = spark.createDataFrame(rows, "id int, entries array<struct<name: string, xp: bigint>>")
    got = {r.id: r.out for r in add_positive_map(df, "entries", "xp", "out").collect()}
    assert got == {1: {"a": 1, "b": 2}, 2: {"b": 2, "a": 3}, 3: {"c": 5}, 4: {}, 5: {}, 6: None}


def test_a_flat_object_needs_nothing_around_it(spark):
    """Made-up texts; the long one has more fields than a match could take by recursion."""
    long = "{" + ",".join(f'"k{i}": "v\\\\{i}"' for i in range(50_000)) + "}"
    texts = {' {"a": "}"} ': True, '{"a": 1} x': False, '{"a": 1}{}': False, '{"a": [1]}': True, '{}': True, '{"a": "\\""}': True, long: True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", nothing_after_first_value(F.col("t")).alias("ok")).collect()} == texts
