"""Jobs without a SQL statement of their result, checked against plain Python over the same
rows, or against exact answers within the tolerance the job promises."""

import json
import math

import pytest

from sluice.plans import messages, stations, text
from tests.oracle import data_dir, duck


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def _stations(con):
    """(feed_id, fetched_at, body) of good documents with their parsed station list."""
    out = []
    for feed_id, fetched_at, body in con.execute("SELECT feed_id, fetched_at, body FROM station_feed").fetchall():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("data"), dict) and isinstance(doc["data"].get("stations"), list):
            out.append((feed_id, fetched_at, doc["data"]["stations"]))
    return out


def _same_value(text_value, value) -> bool:
    if value is None:
        return text_value is None
    if isinstance(value, bool):
        return text_value == ("true" if value else "false")
    if isinstance(value, int):
        return text_value == str(value)
    if isinstance(value, float):
        return text_value is not None and math.isclose(float(text_value), value, rel_tol=0, abs_tol=0)
    if isinstance(value, str):
        return text_value == value
    return json.loads(text_value) == value


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_station_flatten_matches_python(spark, base):
    docs = _stations(duck(base))
    expected = {
        (fid, pos, k): v
        for fid, _, st in docs
        for pos, el in enumerate(st)
        if isinstance(el, dict)
        for k, v in el.items()
    }
    got = {(r.feed_id, r.position, r.key): r.value for r in stations.station_feed_flatten(spark, base).collect()}
    assert got.keys() == expected.keys()
    bad = [k for k in expected if not _same_value(got[k], expected[k])]
    assert not bad, bad[:5]


def test_station_catalog_matches_python(spark, base):
    docs = _stations(duck(base))
    counts, types = {}, {}
    for _, _, st in docs:
        for el in st:
            if isinstance(el, dict):
                for k, v in el.items():
                    counts[k] = counts.get(k, 0) + 1
                    types.setdefault(k, set()).add(_json_type(v))
    got = {r.key: (r.objects, list(r.types)) for r in stations.station_field_catalog(spark, base).collect()}
    assert got == {k: (counts[k], sorted(types[k])) for k in counts}


def test_station_latest_values_match_python(spark, base):
    best = {}
    for fid, fetched, st in _stations(duck(base)):
        for pos, el in enumerate(st):
            if isinstance(el, dict) and isinstance(el.get("id"), str):
                for k, v in el.items():
                    if k == "id":
                        continue
                    key = (el["id"], k)
                    rank = (fetched, fid, pos)
                    if key not in best or rank > best[key][0]:
                        best[key] = (rank, v, fid)
    got = {(r.station_id, r.key): (r.value, r.feed_id) for r in stations.station_latest_values(spark, base).collect()}
    assert got.keys() == best.keys()
    assert all(_same_value(got[k][0], best[k][1]) and got[k][1] == best[k][2] for k in best)


def test_peek_first_station_matches_python(spark, base):
    docs = sorted(d for d in _stations(duck(base)) if d[2] and isinstance(d[2][0], dict))
    fid, _, st = docs[0]
    got = {r.key: r.value for r in stations.peek_first_station(spark, base).collect()}
    assert set(got) == set(st[0]) and all(_same_value(got[k], st[0][k]) for k in st[0])


def test_distinct_payloads_per_hour_within_five_percent(spark, base):
    exact = dict(
        duck(base).execute(
            "SELECT make_timestamp(epoch_us(publish_ts) // 3600000000 * 3600000000), count(DISTINCT payload) "
            "FROM pub_messages GROUP BY 1"
        ).fetchall()
    )
    got = {r.window_start: r.distinct_payloads for r in messages.approx_distinct_keys_per_window(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_words_within_five_percent(spark, base):
    (exact,) = duck(base).execute(
        "SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(line, '\\p{L}+')) AS w FROM text_lines)"
    ).fetchone()
    got = text.approx_distinct_words(spark, base).first().distinct_words
    assert abs(got - exact) <= 0.05 * exact


def _rank_ok(values, q, v, slack):
    n = len(values)
    smaller = sum(1 for x in values if x < v)
    no_larger = sum(1 for x in values if x <= v)
    return v in set(values) and smaller <= (q + slack) * n and no_larger >= (q - slack) * n


def test_delay_quantiles_within_rank_bounds(spark, base):
    delays = [
        r[0]
        for r in duck(base).execute(
            "SELECT (epoch_us(received_at) - epoch_us(publish_ts)) / 1000.0 FROM pub_messages"
        ).fetchall()
    ]
    got = {r.q: r.delay_ms for r in messages.approx_publish_delay_quantiles(spark, base).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    assert all(_rank_ok(delays, q, v, 0.001) for q, v in got.items())


def test_line_length_quantiles_within_rank_bounds(spark, base):
    lengths = [r[0] for r in duck(base).execute("SELECT length(line) FROM text_lines").fetchall()]
    got = {r.q: r.length for r in text.approx_line_length_quantiles(spark, base).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    assert all(_rank_ok(lengths, q, v, 0.01) for q, v in got.items())


def _as_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def test_station_hourly_status_matches_python(spark, base):
    groups = {}
    for fid, fetched, st in _stations(duck(base)):
        hour = fetched.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for el in st:
            if isinstance(el, dict) and isinstance(el.get("id"), str):
                g = groups.setdefault((el["id"], hour), {"n": 0, "ok": [], "bikes": [], "docks": []})
                g["n"] += 1
                if isinstance(el.get("ok"), bool):
                    g["ok"].append(el["ok"])
                for k in ("bikes", "docks"):
                    x = _as_number(el.get(k))
                    if x is not None:
                        g[k].append(x)
    got = {(r.station_id, r.hour): r for r in stations.station_hourly_status(spark, base).collect()}
    assert got.keys() == groups.keys()
    for k, g in groups.items():
        r = got[k]
        assert r.reports == g["n"]
        assert (r.ok_share is None) if not g["ok"] else math.isclose(r.ok_share, sum(g["ok"]) / len(g["ok"]))
        for name in ("bikes", "docks"):
            v = getattr(r, f"mean_{name}")
            assert (v is None) if not g[name] else math.isclose(v, sum(g[name]) / len(g[name]))


def test_station_unchanged_bikes_matches_python(spark, base):
    reports = {}
    for fid, fetched, st in _stations(duck(base)):
        for pos, el in enumerate(st):
            if isinstance(el, dict) and isinstance(el.get("id"), str):
                b = _as_number(el.get("bikes"))
                if b is not None:
                    reports.setdefault(el["id"], []).append(((fetched, fid, pos), b))
    want = {}
    for sid, rs in reports.items():
        rs.sort()
        prev = None
        for (fetched, _, _), b in rs:
            key = (sid, fetched.date())
            n, same = want.get(key, (0, 0))
            want[key] = (n + 1, same + (1 if prev is not None and prev == b else 0))
            prev = b
    got = {(r.station_id, r.day): (r.reports, r.unchanged) for r in stations.station_unchanged_bikes(spark, base).collect()}
    assert got == want


def test_station_longest_unchanged_run_matches_python(spark, base):
    reports = {}
    for fid, fetched, st in _stations(duck(base)):
        for pos, el in enumerate(st):
            if isinstance(el, dict) and isinstance(el.get("id"), str):
                b = _as_number(el.get("bikes"))
                if b is not None:
                    reports.setdefault(el["id"], []).append(((fetched, fid, pos), b))
    want = {}
    for sid, rs in reports.items():
        rs.sort()
        best = cur = 0
        for i, (_, b) in enumerate(rs):
            cur = cur + 1 if i and rs[i - 1][1] == b else 0
            best = max(best, cur)
        want[sid] = best
    got = {r.station_id: r.longest_run for r in stations.station_longest_unchanged_run(spark, base).collect()}
    assert got == want
