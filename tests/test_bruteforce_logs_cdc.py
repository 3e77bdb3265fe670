"""Log, change-record and quality jobs against plain-Python computations."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from patchwork.plans import ingest, jobs, logs, metrics, reports

from bruteforce import DECIMAL_TEXT, decode_direct, parse, to_long

EXCEPTION_HEAD = re.compile(r"^((?:[A-Za-z_$][A-Za-z0-9_$]*\.)+[A-Za-z_$][A-Za-z0-9_$]*(?:Exception|Error))(?::|$)")
RFC3339 = re.compile(r"(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def _doc(text):
    try:
        return parse(text)
    except (ValueError, TypeError):
        return None


def _fields(line):
    doc = _doc(line)
    if not isinstance(doc, dict):
        return (None, None, None, None, True)
    def s(v):
        return v if isinstance(v, str) else None

    attrs = doc.get("attrs")
    tag = attrs.get("tag") if isinstance(attrs, dict) else None
    return (s(doc.get("log")), s(doc.get("stream")), s(tag), s(doc.get("time")), False)


def _ts(text):
    m = RFC3339.fullmatch(text or "")
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}")
    off = m.group(4).upper()
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return base


def _tag_parts(tag):
    if tag is None:
        return (None, None, None, None)
    bars = tag.split("|")
    if len(bars) == 4:
        return tuple(bars)
    slash = tag.split("/")
    if len(bars) == 1 and len(slash) == 2:
        return (None, slash[0], None, slash[1])
    return (None, None, None, None)


@pytest.fixture(scope="module")
def lines(spark, folder):
    out = {}
    for r in spark.read.parquet(f"{folder}/container_logs.parquet").collect():
        key = (r["path"], r["line_no"])
        out[key] = min(out.get(key, r["line"]), r["line"])
    return out


def test_log_fields_and_parse(spark, folder, lines):
    got = {(r["path"], r["line_no"]): tuple(r)[2:] for r in logs.log_fields(spark, folder).collect()}
    assert got == {k: _fields(v) for k, v in lines.items()}
    expected = {}
    for k, v in lines.items():
        log, stream, tag, time, _ = _fields(v)
        expected[k] = (_ts(time), stream, log, *_tag_parts(tag))
    got = {(r["path"], r["line_no"]): (_utc(r["ts"]), *tuple(r)[3:]) for r in jobs.container_log_parse(spark, folder).collect()}
    assert got == expected
    rate = Counter()
    for ts, stream, _, _, name, _, _ in expected.values():
        if ts is not None:
            hour = ts.replace(minute=0, second=0, microsecond=0)
            rate[(name or "", hour, "lines")] += 1
            rate[(name or "", hour, "stderr")] += stream == "stderr"
    got = {(r["container_name"], _utc(r["hour_start"])): (r["lines"], r["stderr_lines"]) for r in logs.log_error_rate(spark, folder).collect()}
    assert got == {(n, h): (c, rate[(n, h, "stderr")]) for (n, h, kind), c in rate.items() if kind == "lines"}


def test_log_search(spark, folder, lines):
    expected = {}
    for k, v in lines.items():
        if "prometheus" in v or "loki" in v or not re.search("ERROR|WARN", v):
            continue
        tag = _fields(v)[2] or ""
        if re.fullmatch(".*profile-job.*", tag):
            expected[k] = (v, tag)
    got = {(r["path"], r["line_no"]): (r["line"], r["tag"]) for r in jobs.log_search_job(spark, folder).collect()}
    assert got == expected


def test_exception_groups(spark, folder, lines):
    outputs = {k: _fields(v)[0] for k, v in lines.items()}
    expected = {}
    for (path, no), out in outputs.items():
        m = EXCEPTION_HEAD.match(out or "")
        if m:
            n = 0
            while (outputs.get((path, no + n + 1)) or "").startswith("\tat "):
                n += 1
            expected[(path, no)] = (m.group(1), n)
    got = {(r["path"], r["line_no"]): (r["exception"], r["frames"]) for r in logs.log_exception_groups(spark, folder).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def changes(spark, folder):
    out = {}
    for r in spark.read.parquet(f"{folder}/cdc_messages.parquet").collect():
        out[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = (_utc(r["kafka_ts"]), r["value"])
    return out


def _kind(payload, field):
    if field not in payload:
        return "absent"
    v = payload[field]
    return "null" if v is None else "object" if isinstance(v, dict) else "other"


def test_cdc_views(spark, folder, changes):
    route, unwrap, deleted, lag = {}, {}, defaultdict(list), defaultdict(list)
    for (topic, part, off), (ts, value) in changes.items():
        doc = _doc(value)
        p = doc.get("payload") if isinstance(doc, dict) else None
        if not isinstance(p, dict):
            continue
        src = p.get("source")
        if isinstance(src, dict) and isinstance(src.get("schema"), str) and isinstance(src.get("table"), str):
            dotted = src["schema"] + "." + src["table"]
            if dotted == "public.cars":
                route[(topic, part, off)] = dotted
        if topic != "postgres.public.cars":
            continue
        op = p.get("op")
        unwrap[(part, off)] = (None if op is None else op if isinstance(op, str) else json.dumps(op), _kind(p, "before"), _kind(p, "after"))
        b = p.get("before")
        if "after" in p and p["after"] is None and isinstance(b, dict) and type(b.get("id")) is int:
            name = b.get("name", "absent")
            deleted[b["id"]].append((ts, off, None if name == "absent" else name if isinstance(name, str) else "null" if name is None else str(name)))
        ms = src.get("ts_ms") if isinstance(src, dict) else None
        if type(ms) is int:
            epoch_ms = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            lag[ts.replace(minute=0, second=0, microsecond=0)].append(epoch_ms - ms)
    got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["source_table"] for r in ingest.cdc_route_table(spark, folder).collect()}
    assert got == route
    got = {(r["kafka_partition"], r["kafka_offset"]): (r["op"], r["before_kind"], r["after_kind"]) for r in ingest.cdc_unwrap(spark, folder).collect()}
    assert got == unwrap
    expected = {}
    for i, recs in deleted.items():
        last = max(recs, key=lambda r: (r[0], r[1]))
        expected[i] = (len(recs), last[0], last[2])
    got = {r["upstream_id"]: (r["deletes"], _utc(r["deleted_at"]), r["last_name"]) for r in reports.cdc_deleted_rows(spark, folder).collect()}
    assert got == expected
    got = {_utc(r["hour_start"]): (r["records"], r["min_lag_ms"], r["max_lag_ms"], round(r["mean_lag_ms"], 6)) for r in reports.cdc_replication_lag(spark, folder).collect()}
    assert got == {h: (len(v), min(v), max(v), round(sum(v) / len(v), 6)) for h, v in lag.items()}


def test_field_quality(spark, folder):
    audit = {}
    for r in spark.read.parquet(f"{folder}/car_events.parquet").collect():
        if decode_direct(r["value"])[-1] is not None:
            continue
        doc = parse(r["value"])
        for attr in ("Horsepower", "Cylinders"):
            v = doc.get(attr, KeyError)
            if v is KeyError:
                audit[(r["kafka_partition"], r["kafka_offset"], attr)] = ("absent", None, None, False)
                continue
            if v is None:
                audit[(r["kafka_partition"], r["kafka_offset"], attr)] = ("null", None, None, False)
                continue
            t = ("boolean" if isinstance(v, bool) else "string" if isinstance(v, str) else "array" if isinstance(v, list)
                 else "object" if isinstance(v, dict) else "number")
            c = to_long(v)
            fallback = c == 0 and (t in ("array", "object") or (t == "string" and not DECIMAL_TEXT.fullmatch(v.strip(" \t\n\r\f\v"))))
            audit[(r["kafka_partition"], r["kafka_offset"], attr)] = ("value", t, c, fallback)
    got = {(r["kafka_partition"], r["kafka_offset"], r["attribute"]): (r["presence"], r["json_type"], r["coerced"])
           for r in reports.attribute_coercion_audit(spark, folder).collect()}
    assert got == {k: v[:3] for k, v in audit.items()}
    summary = Counter()
    zeros = Counter()
    for (_, _, attr), (presence, t, _, fb) in audit.items():
        summary[(attr, presence, t)] += 1
        zeros[(attr, presence, t)] += fb
    got = {(r["attribute"], r["presence"], r["json_type"]): (r["messages"], r["zero_fallbacks"]) for r in reports.field_quality_summary(spark, folder).collect()}
    assert got == {k: (n, zeros[k]) for k, n in summary.items()}


def test_latency_outliers(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/stage_timings.parquet").collect() if r["decoded_ns"] is not None]
    by_task = defaultdict(list)
    for r in rows:
        by_task[r["task_index"]].append(r["reached_ns"] - r["decoded_ns"])
    med = {t: float(np.percentile(np.array(v), 50, method="weibull")) for t, v in by_task.items()}
    expected = {r["sample_id"] for r in rows if (r["reached_ns"] - r["decoded_ns"]) > 20 * med[r["task_index"]]}
    got = metrics.latency_outliers(spark, folder).collect()
    assert {r["sample_id"] for r in got} == expected
    for r in got:
        assert r["task_median"] == pytest.approx(med[r["task_index"]])


def test_minute_counts_and_daily_keys(spark, folder):
    from patchwork.plans.profiles import all_patches

    patches = all_patches(spark, folder).collect()
    minutes = Counter((p["topic"], _utc(p["ts"]).replace(second=0, microsecond=0)) for p in patches)
    got = {(r["topic"], _utc(r["window_start"])): r["patches"] for r in jobs.patch_rate_per_minute(spark, folder).collect()}
    assert got == dict(minutes)
    days = defaultdict(set)
    count = Counter()
    for p in patches:
        d = _utc(p["ts"]).date()
        days[d].add(p["name"])
        count[d] += 1
    for r in reports.distinct_profiles_approx(spark, folder).collect():
        assert r["patches"] == count[r["day"]]
        assert abs(r["approx_keys"] - len(days[r["day"]])) <= 0.05 * len(days[r["day"]])


def test_publish(spark, folder):
    stored = spark.read.parquet(f"{folder}/car_profiles.parquet").collect()
    ordered = sorted(stored, key=lambda r: r["name"].encode("utf-8"))
    got = {r["key"]: r for r in jobs.profile_publish_job(spark, folder).collect()}
    assert len(got) == len(stored)
    for i, r in enumerate(ordered, start=1):
        m = got[str(i)]
        assert m["name"] == r["name"]
        assert json.loads(m["value"]) == {"name": r["name"], "horsepower": r["horsepower"], "cylinders": r["cylinders"]}


def test_unwrap_images(spark, folder, changes):
    got = {(r["kafka_partition"], r["kafka_offset"]): (r["before_json"], r["after_json"]) for r in ingest.cdc_unwrap(spark, folder).collect()}
    for (topic, part, off), (_, value) in changes.items():
        if topic != "postgres.public.cars" or (part, off) not in got:
            continue
        p = parse(value)["payload"]
        b, a = got[(part, off)]
        for image, text in ((p.get("before", KeyError), b), (p.get("after", KeyError), a)):
            if isinstance(image, dict):
                assert parse(text) == image
            else:
                assert text is None


def test_wide_doubles(spark, folder):
    from decimal import Decimal

    rows = {(r["kafka_partition"], r["kafka_offset"]): r for r in ingest.decode_events_wide(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/car_events.parquet").collect():
        key = (r["kafka_partition"], r["kafka_offset"])
        if key not in rows:
            continue
        doc = parse(r["value"])
        for f in ("Miles_per_Gallon", "Displacement", "Acceleration"):
            v = doc.get(f)
            if v is None:
                want = None
            elif isinstance(v, bool):
                want = 1.0 if v else 0.0
            elif isinstance(v, (int, Decimal)):
                want = float(v)
            elif isinstance(v, str) and DECIMAL_TEXT.fullmatch(v.strip(" \t\n\r\f\v")):
                want = float(v.strip(" \t\n\r\f\v"))
            else:
                want = 0.0
            assert rows[key][f.lower()] == want
