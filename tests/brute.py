"""Plain-Python versions of the rules, used by the tests as brute-force oracles.

They run row by row on small tables in the test process only; the library
itself never uses them.
"""

from __future__ import annotations

import json
import math
import re

INT_FIELDS = ("id", "possible_ban", "confirmed_ban", "confirmed_player", "label_id", "label_jagex")
FIELDS = ("id", "name", "created_at", "updated_at", "possible_ban", "confirmed_ban",
          "confirmed_player", "label_id", "label_jagex")
LO, HI = -(2 ** 63), 2 ** 63


def _reject_constant(token):
    raise ValueError(token)


def _int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if LO <= v < HI else None
    if isinstance(v, float):
        if math.isfinite(v) and v.is_integer() and LO <= v < HI:
            return int(v)
        return None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if LO <= n < HI else None
    return None


def validate(payload: bytes | None):
    """The typed player record of a payload, or None when it is invalid."""
    if payload is None:
        return None
    try:
        text = bytes(payload).decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in FIELDS):
        return None
    out = {}
    for k in FIELDS:
        v = obj[k]
        if k in INT_FIELDS:
            n = _int(v)
            if n is None:
                return None
            out[k] = n
        elif k == "updated_at":
            if v is not None and not isinstance(v, str):
                return None
            out[k] = v
        else:
            if not isinstance(v, str):
                return None
            out[k] = v
    return out


def positive_map(entries, value_key):
    """Sparse map of one entry list: positive values, the last repeated name winning."""
    out = {}
    for e in entries:
        if e[value_key] > 0:
            out.pop(e["name"], None)
            out[e["name"]] = e[value_key]
    return out


def bad_stats(skills, activities):
    for lst, key in ((skills, "xp"), (activities, "score")):
        if lst is None:
            return True
        if any(e is None or e["name"] is None or e[key] is None for e in lst):
            return True
    return False


def enrich(requests, stats, faults, attempt_of=None, max_attempts=3):
    """Expected routed row per distinct request_id.

    ``requests``: (request_id, value); ``stats``: name -> (skills, activities);
    ``faults``: set of (request_id, attempt, fault). ``attempt_of`` maps a
    request to the attempt being resolved (1 when absent).
    """
    out = {}
    for rid, value in requests:
        if rid in out:
            continue
        a = (attempt_of or {}).get(rid, 1)
        p = validate(value)
        row = {"request_id": rid, "attempt": a, "player_id": p and p["id"], "name": p and p["name"],
               "skills": None, "activities": None, "reason": None}
        if p is None:
            row.update(outcome="failed", reason="invalid", attempt=1)
        elif (rid, a, "redirect") in faults:
            if a < max_attempts:
                row.update(outcome="retry")
            else:
                row.update(outcome="failed", reason="exhausted")
        elif (rid, a, "error") in faults:
            row.update(outcome="failed", reason="lookup_error")
        elif p["name"] not in stats:
            row.update(outcome="not_found")
        else:
            sk, ac = stats[p["name"]]
            if bad_stats(sk, ac):
                row.update(outcome="failed", reason="bad_stats")
            else:
                row.update(outcome="scraped", skills=positive_map(sk, "xp"),
                           activities=positive_map(ac, "score"))
        out[rid] = row
    return out


def final_attempts(request_ids, faults, max_attempts=3):
    """Attempt on which each request ends after the retry cycle."""
    out = {}
    for rid in request_ids:
        a = 1
        while a < max_attempts and (rid, a, "redirect") in faults:
            a += 1
        out[rid] = a
    return out


def _port(v):
    if type(v) is int:
        return v if LO <= v < HI else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if LO <= n < HI else None
    return None


def _record(r):
    """(ok, url) of one endpoint record."""
    if not isinstance(r, dict):
        return False, None
    creds = [r.get(k) for k in ("username", "password", "proxy_address")]
    ports = r.get("ports")
    if not all(isinstance(c, str) for c in creds) or not isinstance(ports, dict):
        return False, None
    http, socks = _port(ports.get("http")), _port(ports.get("socks5"))
    if http is None or socks is None:
        return False, None
    return True, f"http://{creds[0]}:{creds[1]}@{creds[2]}:{http}"


def listings(rows):
    """Per listing: audit facts and the pool (list of urls) when accepted."""
    pages = {}
    for lid, page_no, status, body in rows:
        pages[(lid, page_no)] = (status, body)
    out = {}
    for lid in sorted({k[0] for k in pages}):
        parsed = {}
        for (l2, p), (status, body) in pages.items():
            if l2 != lid:
                continue
            obj = None
            if status == 200 and body is not None:
                try:
                    obj = json.loads(body, parse_constant=_reject_constant)
                except ValueError:
                    obj = None
            parsed[p] = obj if isinstance(obj, dict) else None
        readable = {p for p, o in parsed.items() if o is not None}
        lasts = [p for p in readable if parsed[p].get("next") in (None, "")]
        n = min(lasts) if lasts else None
        complete = n is not None and all(k in readable for k in range(1, n + 1))
        records, bad, bad_in_range, pool = 0, 0, 0, []
        for p in sorted(readable):
            results = parsed[p].get("results")
            for r in results if isinstance(results, list) else []:
                ok, url = _record(r)
                records += 1
                bad += not ok
                if n is not None and 1 <= p <= n:
                    bad_in_range += not ok
                    pool.append(url)
        accepted = complete and bad_in_range == 0
        out[lid] = {"pages": len(parsed), "unreadable": len(parsed) - len(readable), "records": records,
                    "bad_records": bad, "complete": complete, "accepted": accepted,
                    "pool": pool if accepted else None}
    return out
