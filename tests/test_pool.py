"""Endpoint pool jobs against a brute-force reading of the listing pages."""

import json
from collections import Counter

import pytest

import brute
from ladderflow.operators import pool
from ladderflow.sources.tables import read_table


def _expected(spark, root):
    rows = [(r.listing_id, r.page_no, r.http_status, r.body)
            for r in read_table(spark, root, "proxy_listings").collect()]
    return brute.listings(rows)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_listing_audit(spark, request, table):
    root = request.getfixturevalue(table)
    exp = _expected(spark, root)
    got = {r.listing_id: r for r in pool.listing_audit(read_table(spark, root, "proxy_listings")).collect()}
    assert set(got) == set(exp)
    for lid, e in exp.items():
        g = got[lid]
        assert (g.pages, g.unreadable, g.records, g.bad_records, g.complete, g.accepted) == (
            e["pages"], e["unreadable"], e["records"], e["bad_records"], e["complete"], e["accepted"]), lid


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_pool_load_refresh_and_changes(spark, request, table):
    root = request.getfixturevalue(table)
    exp = _expected(spark, root)
    listings = read_table(spark, root, "proxy_listings")
    accepted = [lid for lid in sorted(exp) if exp[lid]["accepted"]]

    loaded = sorted(pool.endpoint_pool_load(listings).collect(), key=lambda r: r.idx)
    if accepted:
        newest = accepted[-1]
        assert [r.url for r in loaded] == exp[newest]["pool"]
        assert [r.idx for r in loaded] == list(range(len(loaded)))
        assert {r.listing_id for r in loaded} <= {newest}
    else:
        assert loaded == []

    refresh = {r.listing_id: r for r in pool.pool_refresh(listings).collect()}
    in_force = None
    for lid in sorted(exp):
        if exp[lid]["accepted"]:
            in_force = lid
        r = refresh[lid]
        assert (r.accepted, r.in_force) == (exp[lid]["accepted"], in_force)
        assert r.pool_size == (None if in_force is None else len(exp[in_force]["pool"]))

    changes = {(r.listing_id, r.url): (r.change, r.delta) for r in pool.pool_changes(listings).collect()}
    expected_changes = {}
    for prev, cur in zip(accepted, accepted[1:]):
        a, b = Counter(exp[cur]["pool"]), Counter(exp[prev]["pool"])
        for url in set(a) | set(b):
            d = a[url] - b[url]
            if d:
                expected_changes[(cur, url)] = ("added" if d > 0 else "removed", abs(d))
    assert changes == expected_changes


def _page(listing, page_no, results=None, nxt="absent", status=200, raw=None):
    body = {"count": 1, "previous": None}
    if nxt != "absent":
        body["next"] = nxt
    if results is not None:
        body["results"] = results
    return (listing, page_no, status, raw if raw is not None else json.dumps(body))


def _rec(user, port=80, socks=1080, **extra):
    rec = {"username": user, "password": "pw", "proxy_address": "h.example", "ports": {"http": port, "socks5": socks}}
    rec.update(extra)
    return rec


def test_listing_rules_on_built_pages(spark):
    # Made-up listing pages: credentials and addresses are placeholders.
    no_socks = _rec("u4")
    del no_socks["ports"]["socks5"]
    rows = [
        _page(1, 1, [_rec("u1"), _rec("u2", port="8080")], "/p2"), _page(1, 2, None, None),
        _page(1, 2, None, None),
        _page(2, 1, [_rec("u3")], "/p2"), _page(2, 2, None, None, status=502, raw=None),
        _page(3, 1, [no_socks], ""),
        _page(4, 1, [_rec("u5", port="80x")], "/p2"), _page(4, 2, [_rec("u6")], None),
        _page(5, 1, [_rec("u7"), _rec("u7")], None), _page(5, 2, [_rec("junk", port=True)], None),
    ]
    rows[4] = (2, 2, 502, None)
    df = spark.createDataFrame(rows, "listing_id BIGINT, page_no INT, http_status INT, body STRING")
    audit = {r.listing_id: r for r in pool.listing_audit(df).collect()}
    assert [audit[i].accepted for i in range(1, 6)] == [True, False, False, False, True]
    assert audit[1].pages == 2 and audit[2].unreadable == 1 and audit[4].bad_records == 1
    assert audit[5].records == 3 and audit[5].bad_records == 1
    current = sorted(pool.endpoint_pool_load(df).collect(), key=lambda r: r.idx)
    assert [r.url for r in current] == ["http://u7:pw@h.example:80", "http://u7:pw@h.example:80"]
    probes = pool.endpoint_by_index(pool.probe_positions(pool.endpoint_pool_load(df)), pool.endpoint_pool_load(df))
    got = sorted((r.requested if r.requested is not None else 99, r.idx, r.error) for r in probes.collect())
    assert got == [(-2, None, "index out of range"), (-1, None, "index out of range"), (0, 0, None), (1, 1, None),
                   (2, None, "index out of range"), (3, None, "index out of range"), (99, 0, None), (99, 1, None)]
