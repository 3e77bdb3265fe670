"""Lookup table: even, stable, and the same for equal keys."""

import numpy as np
import pytest
from odd import ODD_TEXTS, documents

from patchwork.llm import sharding

NAMES = [f"s{i}" for i in range(20)]


def test_table_is_even_and_moves_little_when_a_shard_goes():
    table = sharding.lookup_table(NAMES, 10_007)
    counts = np.bincount(table, minlength=20)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.lookup_table(NAMES[:-1], 10_007)
    assert np.mean(table[table != 19] != fewer[table != 19]) < 0.12


@pytest.mark.parametrize(("names", "size"), [([], 7), (NAMES, 7), (NAMES, 10_000)])
def test_bad_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        sharding.lookup_table(names, size)


def test_rows_are_placed_once(spark):
    docs = documents(spark, ODD_TEXTS * 50)
    placed = sharding.assign_shards(docs, ["doc_id"], NAMES, 101)
    assert placed.columns == [*docs.columns, "shard"]
    assert placed.select("doc_id").distinct().count() == placed.count() == docs.count()
    assert placed.select("shard").distinct().count() == 20
    by_size = sharding.assign_shards(placed, ["size", "lang"], NAMES, 101)  # equal and null keys
    assert by_size.columns == placed.columns and by_size.select("shard").distinct().count() == 1
    assert sharding.assign_shards(documents(spark, []), ["doc_id"], NAMES, 101).count() == 0
