"""Patch-derived jobs against plain-Python computations over the decoded messages."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from patchwork.plans import history, ingest, metrics, profiles, reports

from bruteforce import decode_change, decode_direct, parse

DIRECT, CARS = "car.create", "postgres.public.cars"


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def world(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    events = {}
    for r in spark.read.parquet(f"{folder}/car_events.parquet").collect():
        events[(DIRECT, r["kafka_partition"], r["kafka_offset"])] = (_utc(r["kafka_ts"]), r["value"])
    changes = {}
    for r in spark.read.parquet(f"{folder}/cdc_messages.parquet").collect():
        if r["topic"] == CARS:
            changes[(CARS, r["kafka_partition"], r["kafka_offset"])] = (_utc(r["kafka_ts"]), r["value"])
    patches, rejects = [], []
    for key, (ts, value) in list(events.items()) + list(changes.items()):
        name, hp, cyl, reason = (decode_direct if key[0] == DIRECT else decode_change)(value)
        if reason:
            rejects.append((*key, value, reason))
        else:
            patches.append((*key, ts, name, hp, cyl))
    patches.sort(key=lambda p: (p[3], 0 if p[0] == DIRECT else 1, p[1], p[2]))
    stored = {r["name"]: (r["horsepower"], r["cylinders"]) for r in spark.read.parquet(f"{folder}/car_profiles.parquet").collect()}
    return {"folder": folder, "patches": patches, "rejects": rejects, "stored": stored, "changes": changes, "events": events}


def _fold(patches, start=None):
    state = dict(start or {})
    for _, _, _, _, name, hp, cyl in patches:
        old = state.get(name, (None, None))
        state[name] = (hp if hp is not None else old[0], cyl if cyl is not None else old[1])
    return state


def _as_dict(df, key="name"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


def test_patches_and_rejects(spark, world):
    got = sorted((r["topic"], r["kafka_partition"], r["kafka_offset"], _utc(r["ts"]), r["name"], r["horsepower"], r["cylinders"])
                 for r in profiles.all_patches(spark, world["folder"]).collect())
    assert got == sorted(world["patches"])
    got = sorted(tuple(r) for r in profiles.rejected_messages(spark, world["folder"]).collect())
    assert got == sorted(world["rejects"])


def test_profile_folds(spark, world):
    f = world["folder"]
    assert _as_dict(profiles.current_profiles(spark, f)) == _fold(world["patches"])
    assert _as_dict(profiles.profiles_after_stream(spark, f)) == _fold(world["patches"], world["stored"])
    last = {}
    for p in world["patches"]:
        last[p[4]] = (p[5], p[6], p[0], p[1], p[2])
    assert _as_dict(profiles.latest_full_patch(spark, f)) == last
    over = dict(world["stored"])
    over.update({k: v[:2] for k, v in last.items()})
    assert _as_dict(profiles.profile_overwrite_result(spark, f)) == over


def test_profile_as_of(spark, world):
    cutoff = dt.datetime(2026, 3, 5, 12)
    assert _as_dict(reports.profile_as_of(spark, world["folder"])) == _fold([p for p in world["patches"] if p[3] <= cutoff])


def test_true_changes(spark, world):
    state = dict(world["stored"])
    expected = {}
    for t, part, off, _, name, hp, cyl in world["patches"]:
        old = state.get(name, (None, None))
        changed = []
        if cyl is not None and cyl != old[1]:
            changed.append("Cylinders")
        if hp is not None and hp != old[0]:
            changed.append("Horsepower")
        expected[(t, part, off)] = (name, changed)
        state[name] = (hp if hp is not None else old[0], cyl if cyl is not None else old[1])
    got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): (r["name"], list(r["changed"]))
           for r in history.true_change_notifications(spark, world["folder"]).collect()}
    assert got == expected


def test_attribute_history(spark, world):
    seqs = defaultdict(list)
    for _, _, _, ts, name, hp, cyl in world["patches"]:
        if hp is not None:
            seqs[(name, "horsepower")].append((hp, ts))
        if cyl is not None:
            seqs[(name, "cylinders")].append((cyl, ts))
    expected = {}
    for (name, attr), seq in seqs.items():
        runs = []
        for value, ts in seq:
            if runs and runs[-1][0] == value:
                runs[-1][2] += 1
            else:
                runs.append([value, ts, 1])
        for i, (value, start, n) in enumerate(runs):
            end = runs[i + 1][1] if i + 1 < len(runs) else None
            expected[(name, attr, i + 1)] = (value, start, end, n)
    got = {(r["name"], r["attribute"], r["run_no"]): (r["value"], _utc(r["valid_from"]), r["valid_to"] and _utc(r["valid_to"]), r["patches"])
           for r in history.profile_attribute_history(spark, world["folder"]).collect()}
    assert got == expected


def test_source_conflicts_and_topk(spark, world):
    per = defaultdict(lambda: [0, 0, None, None])
    for t, _, _, _, name, hp, cyl in world["patches"]:
        e = per[name]
        e[0 if t == DIRECT else 1] += 1
        if hp is not None:
            e[2] = t
        if cyl is not None:
            e[3] = t
    expected = {k: tuple(v) for k, v in per.items() if v[0] and v[1]}
    assert _as_dict(reports.source_conflicts(spark, world["folder"])) == expected
    ranked = sorted(per.items(), key=lambda kv: (-(kv[1][0] + kv[1][1]), kv[0].encode("utf-8")))[:20]
    got = [(r["rank"], r["name"], r["patches"]) for r in reports.hot_profiles_topk(spark, world["folder"]).orderBy("rank").collect()]
    assert got == [(i + 1, k, v[0] + v[1]) for i, (k, v) in enumerate(ranked)]


def test_key_variants(spark, world):
    counts = Counter(p[4] for p in world["patches"])
    keys = set(counts) | set(world["stored"])
    groups = defaultdict(list)
    for k in keys:
        groups[unicodedata.normalize("NFC", k).strip().lower()].append(k)
    expected = {}
    for folded, ks in groups.items():
        if len(ks) >= 2:
            best = sorted(ks, key=lambda k: (-counts[k], k.encode("utf-8")))[0]
            expected[folded] = (len(ks), sum(counts[k] for k in ks), best)
    assert _as_dict(reports.key_variant_groups(spark, world["folder"]), "folded") == expected


def test_store_diff_and_counts(spark, world):
    new = _fold(world["patches"], world["stored"])
    expected = {}
    for name, (hp, cyl) in new.items():
        if name not in world["stored"]:
            expected[name] = ("new", None, hp, None, cyl)
        elif world["stored"][name] != (hp, cyl):
            o = world["stored"][name]
            expected[name] = ("changed", o[0], hp, o[1], cyl)
    assert _as_dict(reports.profile_vs_store_diff(spark, world["folder"])) == expected
    reasons = Counter((r[0], r[4]) for r in world["rejects"])
    got = {(r["topic"], r["reason"]): r["rejects"] for r in reports.reject_reason_summary(spark, world["folder"]).collect()}
    assert got == dict(reasons)
    counts = {r["source"]: (r["patches"], r["rejects"]) for r in metrics.event_counter_job(spark, world["folder"]).collect()}
    assert counts == {
        "direct": (sum(p[0] == DIRECT for p in world["patches"]), sum(r[0] == DIRECT for r in world["rejects"])),
        "cdc": (sum(p[0] == CARS for p in world["patches"]), sum(r[0] == CARS for r in world["rejects"])),
    }


def test_change_counts(spark, world):
    expected = Counter()
    for t, _, _, _, _, hp, cyl in world["patches"]:
        labels = [l for l, v in (("Cylinders", cyl), ("Horsepower", hp)) if v is not None] or ["(none)"]
        for l in labels:
            expected[(t, l)] += 1
    got = {(r["topic"], r["label"]): r["notifications"] for r in reports.profile_change_counts(spark, world["folder"]).collect()}
    assert got == dict(expected)


def test_rename_lineage_and_components(spark, world):
    docs = []
    for key, (ts, value) in world["changes"].items():
        _, _, _, reason = decode_change(value)
        if reason is None:
            docs.append(((ts, 1, key[1], key[2]), parse(value)["payload"]))
    docs.sort(key=lambda d: d[0])
    names = defaultdict(list)
    edges = set()
    for _, p in docs:
        after, before = p["after"], p["before"]
        aid = after.get("id")
        if isinstance(aid, int) and not isinstance(aid, bool):
            n = after["name"]
            text = n if isinstance(n, str) else ("null" if n is None else str(n))
            if not names[aid] or names[aid][-1] != text:
                names[aid].append(text)
        bn = before.get("name") if isinstance(before, dict) else None
        an = after.get("name")
        if isinstance(bn, str) and isinstance(an, str) and bn != an:
            edges.add((bn, an))
    expected = {i: (ns, len(ns) - 1) for i, ns in names.items() if len(ns) >= 2}
    got = {r["upstream_id"]: (list(r["names"]), r["renames"]) for r in history.cdc_rename_lineage(spark, world["folder"]).collect()}
    assert got == expected
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    expected = {n: (min(ms, key=lambda s: s.encode()), len(ms)) for ms in members.values() for n in ms}
    assert _as_dict(history.rename_components(spark, world["folder"])) == expected


def test_wide_profiles(spark, world):
    fields = ("Miles_per_Gallon", "Cylinders", "Displacement", "Horsepower", "Weight_in_lbs", "Acceleration", "Year", "Origin")
    rows = ingest.decode_events_wide(spark, world["folder"]).collect()
    valid = {k for k, (ts, v) in world["events"].items() if decode_direct(v)[-1] is None}
    assert {(DIRECT, r["kafka_partition"], r["kafka_offset"]) for r in rows} == valid
    by_key = {(r["kafka_partition"], r["kafka_offset"]): r for r in rows}
    for (t, part, off) in sorted(valid)[:500]:
        doc = parse(world["events"][(t, part, off)][1])
        r = by_key[(part, off)]
        for f in fields:
            v = doc.get(f)
            if v is None:
                assert r[f.lower()] is None
            elif f in ("Year", "Origin"):
                assert r[f.lower()] == ("" if isinstance(v, (dict, list)) else ("true" if v is True else "false" if v is False else str(v)))
