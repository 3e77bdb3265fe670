"""Plain-Python versions of the decoders, written independently of the Spark code, for
row-by-row comparison on small tables."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

ABSENT = object()
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """The first JSON value of the text; ValueError when there is none."""
    if text is None:
        raise TypeError("null")
    decoder = json.JSONDecoder(
        parse_float=Decimal, parse_constant=_reject_constant, object_pairs_hook=lambda pairs: dict(pairs)
    )
    value, _ = decoder.raw_decode(text.lstrip(" \t\n\r"))
    return value


def _fits(n):
    return LONG_MIN <= n <= LONG_MAX


def to_long(x):
    if x is None:
        return 0
    if isinstance(x, bool):
        return 1 if x else 0
    if isinstance(x, int):
        return x if _fits(x) else 0
    if isinstance(x, Decimal):
        n = int(x)
        return n if _fits(n) and abs(x) < Decimal(10) ** 20 else 0
    if isinstance(x, str):
        s = x.strip(" \t\n\r\f\v")
        if not DECIMAL_TEXT.fullmatch(s):
            return 0
        try:
            d = Decimal(s)
        except InvalidOperation:
            return 0
        if abs(d) >= Decimal(10) ** 20:
            return 0
        n = int(d)
        return n if _fits(n) else 0
    return 0


def to_text(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return ""
    if isinstance(x, str):
        return x
    return str(x)


def decode_direct(value, fields=("Horsepower", "Cylinders")):
    """(name, *attributes, reason) of one direct message."""
    none = (None,) * (len(fields) + 1)
    if value is None:
        return (*none, "null_message")
    try:
        doc = parse(value)
    except ValueError:
        return (*none, "malformed_json")
    if not isinstance(doc, dict) or "Name" not in doc:
        return (*none, "missing_key")
    attrs = []
    for f in fields:
        v = doc.get(f, ABSENT)
        attrs.append(None if v is ABSENT or v is None else to_long(v))
    return (to_text(doc["Name"]), *attrs, None)


def _canonical(x):
    if isinstance(x, bool):
        return ("bool", x)
    if isinstance(x, (int, Decimal)):
        return ("num", Decimal(x))
    if x is None:
        return ("null",)
    if isinstance(x, str):
        return ("str", x)
    return ("json", json.dumps(x, sort_keys=True, default=str))


def decode_change(value, fields=("horsepower", "cylinders"), keep_inserts=False):
    none = (None,) * (len(fields) + 1)
    if value is None:
        return (*none, "null_message")
    try:
        doc = parse(value)
    except ValueError:
        return (*none, "malformed_json")
    payload = doc.get("payload", ABSENT) if isinstance(doc, dict) else ABSENT
    if not isinstance(payload, dict):
        return (*none, "missing_payload")
    if "before" not in payload:
        return (*none, "missing_before")
    before, after = payload["before"], payload.get("after")
    if after is None:
        return (*none, "no_after_image")
    if not isinstance(after, dict) or "name" not in after:
        return (*none, "missing_key")
    attrs = []
    for f in fields:
        if keep_inserts and before is None:
            v = after.get(f, ABSENT)
            attrs.append(None if v is ABSENT or v is None else to_long(v))
            continue
        b = before.get(f, ABSENT) if isinstance(before, dict) else ABSENT
        a = after.get(f, ABSENT)
        if b is ABSENT or a is ABSENT or _canonical(a) == _canonical(b):
            attrs.append(None)
        else:
            attrs.append(to_long(a))
    return (to_text(after["name"]), *attrs, None)
