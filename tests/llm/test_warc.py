import gzip
import hashlib
import io
import os
import re

from ladderflow.llm.warc import encode_record, read_archives, scan, write_archives
from ladderflow.session import new_run_dir


def record(key, payload, **more):
    return encode_record(key, f"http://x/{key}", payload, hashlib.sha256(payload).hexdigest(), None, "2020-01-01T00:00:00Z", **more)


def found(data):
    """Keys of the records and (offset, end) of the gaps."""
    got = list(scan(io.BytesIO(data)))
    assert sum(length for _, length, _ in got) == len(data)
    return ([r.headers["warc-record-id"] for *_, r in got if not isinstance(r, str)],
            [(at, at + n) for at, n, r in got if isinstance(r, str)])


def test_salvages_records_after_damage():
    # Payloads that hold version lines and gzip magic, as a damaged archive might.
    parts = [record(i, b"WARC/1.1\r\n\x1f\x8b\x08" * i + os.urandom(3000 * i)) for i in range(6)]
    ends = [sum(map(len, parts[: i + 1])) for i in range(6)]
    keys = [f"<urn:page:{i}>" for i in range(6)]
    whole = b"".join(parts)
    assert found(whole) == (keys, [])
    flipped = bytearray(whole)
    flipped[ends[2] + 500] ^= 255
    assert found(bytes(flipped)) == (keys[:3] + keys[4:], [(ends[2], ends[3])])
    assert found(whole[100:]) == (keys[1:], [(0, ends[0] - 100)])
    assert found(whole[:-7]) == (keys[:5], [(ends[4], ends[5] - 7)])
    assert found(whole[: ends[0]] + b"junk" * 9 + whole[ends[0]:]) == (keys, [(ends[0], ends[0] + 36)])
    plain = [gzip.decompress(p) for p in parts]
    assert found(b"".join(plain[:3]) + whole[ends[2]:]) == (keys, [])
    broken = plain[1][:-9] + b"?" + plain[1][-8:]
    assert found(plain[0] + broken + plain[2])[0] == [keys[0], keys[2]]
    # A length damaged on purpose, far beyond the end.
    endless = re.sub(rb"\nContent-Length: \d+", b"\nContent-Length: 99999999999999", plain[1])
    assert found(plain[0] + endless + plain[2] + plain[3])[0] == [keys[0], *keys[2:4]]
    assert found(b"") == ([], [])
    assert found(b"nothing here") == ([], [(0, 12)])


def test_round_trip_with_revisits(spark):
    same, small = "<p>é</p>" * 40, "<p>"
    rows = [(i, f"http://x/{i}\n", html) for i, html in enumerate(
        [None, "", small, small, same, "x" * 3_000_000, same, "WARC/1.1\r\n" * 30, same, "a" * 100, "a" * 100, "b" * 99, "b" * 99])]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    files = write_archives(pages, new_run_dir(spark, "warc"), file_bytes=200)
    got = {r.record_key: r for r in read_archives(files).collect()}
    assert len(got) == len(rows) and files.agg({"records": "sum"}).first()[0] == len(rows)
    first = {}
    for key, _, html in rows:
        payload = (html or "").encode()
        earlier = first.setdefault(payload, key) if len(payload) >= 100 else key
        row = got[key]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if earlier == key else ("revisit", earlier))
        assert row.payload == (payload if earlier == key else None)
    assert read_archives(write_archives(pages.limit(0), new_run_dir(spark, "warc"))).count() == 0
    assert read_archives(write_archives(pages.limit(4).union(pages.limit(4)), new_run_dir(spark, "warc"))).count() == 8
