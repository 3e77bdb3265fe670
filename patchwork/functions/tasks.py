"""Python code that runs inside Spark tasks (grouped maps and Arrow UDFs).

It depends only on the standard library, NumPy, pandas and PyArrow, and is shipped to the workers
by value, so executors need no copy of this package installed.
"""

from __future__ import annotations

import hashlib
import json
import sys
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_keys(keys: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, lower-cased by Unicode default rules."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k).strip().lower())


JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
# Shapes that a task remembers; one that comes back later is only sent once more.
MOST_SHAPES = 10_000


def json_shape(value) -> frozenset[tuple[str, str]]:
    """Every path and type that occurs in a JSON value, at any depth."""
    found, waiting = set(), [("$", value)]
    while waiting:
        path, v = waiting.pop()
        kind = JSON_TYPES.get(type(v), "number")
        found.add((path, kind))
        if kind == "object":
            waiting += [(f"{path}.{name}", inner) for name, inner in v.items()]
        elif kind == "array":
            waiting += [(f"{path}[]", inner) for inner in v]
    return frozenset(found)


def named_shapes(batches):
    """Messages with the digest of their shape instead of their text, and one row without a
    message for every topic and shape. Texts must be JSON; what follows the first value is ignored."""
    # Python refuses to turn very long integers into int.
    read = json.JSONDecoder(parse_int=float, strict=False).raw_decode
    kind = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))
    digests, sent = {}, set()
    for batch in batches:
        batch = batch.filter(batch["message"].is_valid())
        if len(digests) > MOST_SHAPES:
            digests, sent = {}, set()
        names, new = [], []
        for topic, text in zip(batch["topic"].to_pylist(), batch["message"].to_pylist(), strict=True):
            shape = json_shape(read(text.lstrip(" \t\n\r"))[0])
            if shape not in digests:
                digests[shape] = hashlib.sha256(repr(sorted(shape)).encode()).digest()
            names.append(digests[shape])
            if (topic, names[-1]) not in sent:
                sent.add((topic, names[-1]))
                new.append((topic, names[-1], [{"path": p, "json_type": t} for p, t in sorted(shape)]))
        ids = [batch[c] for c in ("kafka_partition", "kafka_offset", "kafka_ts")]
        columns = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "digest", "shape"]
        yield pa.RecordBatch.from_arrays(
            [batch["topic"], *ids, pa.array(names, pa.binary()), pa.nulls(len(names), kind)], columns)
        if new:
            topics, of, shapes = zip(*new, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(topics, pa.string()), *[pa.nulls(len(new), c.type) for c in ids], pa.array(of, pa.binary()), pa.array(shapes, kind)], columns)


def nearest_centre(centres: list[tuple[float, ...]], before: list[tuple[float, ...]]):
    """A function from positions to `distance` and `segment` of the nearest of `centres`, and
    `own`, the distance to the one with the number of the nearest of `before`."""

    def squares(at: np.ndarray, to: list[tuple[float, ...]]) -> np.ndarray:
        return np.stack([((at - np.array(c)) ** 2).sum(1) for c in to], axis=1)

    def run(positions: pa.Array) -> pa.Array:
        at = positions.flatten().to_numpy(zero_copy_only=False).reshape(len(positions), len(centres[0]))
        near, each = squares(at, centres), np.arange(len(at))
        own = near[each, squares(at, before).argmin(1)]
        segment = (near.argmin(1) + 1).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(near.min(1)), pa.array(segment), pa.array(own)], ["distance", "segment", "own"])

    return run
