"""The Spark decoders agree row by row with plain-Python decoders on real tables."""

import os

import pytest

from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.sources.topics import change_messages, direct_messages

from bruteforce import decode_change as py_change
from bruteforce import decode_direct as py_direct


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _key(r):
    return (r["kafka_partition"], r["kafka_offset"])


def test_direct_decoder_matches(spark, folder):
    rows = decode_direct(direct_messages(spark, folder)).collect()
    assert rows
    for r in rows:
        expected = py_direct(r["value"])
        got = (r["name"], r["horsepower"], r["cylinders"], r["reason"])
        assert got == expected, (r["value"], got, expected)


@pytest.mark.parametrize("keep_inserts", [False, True])
def test_change_decoder_matches(spark, folder, keep_inserts):
    rows = decode_change(change_messages(spark, folder), keep_inserts=keep_inserts).collect()
    assert rows
    for r in rows:
        expected = py_change(r["value"], keep_inserts=keep_inserts)
        got = (r["name"], r["horsepower"], r["cylinders"], r["reason"])
        assert got == expected, (r["value"][:300] if r["value"] else None, got, expected)
