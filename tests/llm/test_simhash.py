"""Fingerprints and links against brute force over all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from odd import CLASH, ODD_TEXTS, WORDS, documents, lower_ascii

from patchwork.llm import simhash


def plain_fingerprint(text, size):
    words = WORDS.findall(lower_ascii(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, prints, distance):
    root = dict.fromkeys(range(len(ids)))
    root = {i: i for i in root}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(ids)), 2):
        if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= distance:
            root[find(i)] = find(j)
    return [min(ids[j] for j in root if find(j) == find(i)) for i in range(len(ids))]


def corpus():
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = rnd.choices(vocabulary, k=300)
        texts.append(" ".join(words))
        for _ in range(6):
            words[rnd.randrange(300)] = "changed"
            texts.append(" ".join(words))
    return [*texts, *texts[-5:]]


def test_documents_match_brute_force(spark):
    texts = corpus()
    rows = simhash.near_duplicates(documents(spark, texts), 4, 4).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t, 4) for t in texts]
    assert [r.fp % (1 << 64) for r in rows] == prints
    assert [r.component_id for r in rows] == smallest_reachable(range(len(texts)), prints, 4)


@pytest.mark.parametrize(
    ("distance", "crowded_over", "groups"),
    [(4, None, None), (4, None, 2), (4, None, 3), (4, None, 4), (4, 0, None), (4, 80, None), (4, 600, 2),
     (3, None, None), (1, None, None), (0, None, None), (6, None, None)],
)
def test_every_link_is_found(spark, distance, crowded_over, groups):
    """Clusters around random centres, some so dense that they are linked through the values
    between them; with a low limit that happens to all or some of the fingerprints."""
    rnd = random.Random(distance)
    prints = set()
    for _ in range(25):
        centre = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 3, 12])):
            flips = rnd.sample(range(64), rnd.randrange(6))
            prints.add(centre ^ sum(1 << b for b in flips))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    pairs = simhash.near_pairs(frame, distance, crowded_over, groups).collect()
    limit = distance if crowded_over is None else 2 * (distance // 2)
    assert all(((a ^ b) % (1 << 64)).bit_count() <= max(limit, distance) for a, b in pairs)
    found = {r.node: r.component for r in simhash.connected_components(spark.createDataFrame(pairs, "src long, dst long"))
             .collect()} if pairs else {}
    expected = smallest_reachable(prints, prints, distance)
    assert [found.get(p, p) for p in prints] == expected


def test_cost_of_a_fingerprint_stays_bounded():
    costs = {n: simhash.rows_per_print(n, simhash.group_count(n, 4), 4) for n in (10**4, 10**6, 10**7, 10**8, 10**9)}
    assert all(c < 1000 for c in costs.values()), costs


def test_candidates_are_estimated_well_where_cells_are_shared():
    """Evenly spread fingerprints and one dense cluster, with groups of 32 bits."""
    rng = np.random.default_rng(5)
    spread = rng.integers(-(2**63), 2**63 - 1, 3_000_000)
    near = np.int64(12345) ^ (np.int64(1) << rng.integers(0, 63, (5000, 3))).sum(1)
    groups, widths = [list(range(32)), list(range(32, 64))], [32, 32]
    values = simhash.group_values(np.concatenate([spread, near]), groups)
    table = np.stack([np.bincount(simhash.table_cell(v, 32), minlength=1 << simhash.TABLE_BITS) for v in values])
    found = simhash.Candidates.of(table, widths, 2)
    cost = simhash.allocate(found.costs(np.hstack([values[:, :500], values[:, -500:]]), widths), 4)[1]
    assert np.median(cost[:500]) < 700
    assert np.median(cost[500:]) > 2081


def test_one_document_of_each_group_stays(spark):
    texts = corpus()
    docs = documents(spark, texts)
    kept = simhash.drop_near_duplicates(docs.union(docs.limit(3)), 4, 4)
    assert kept.columns == docs.columns
    prints = [plain_fingerprint(t, 4) for t in texts]
    rows = kept.orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(set(smallest_reachable(range(len(texts)), prints, 4)))
    assert all(r.text == texts[r.doc_id] and tuple(r[-3:]) == CLASH for r in rows)


def test_rows_without_or_with_shared_ids_are_not_lost(spark):
    """Made-up ids: one null, one given to two unlike texts."""
    texts = corpus()
    first, second, third = texts[12], texts[19], texts[26]
    rows = [(None, first), (5, second), (5, third), (6, third), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in simhash.drop_near_duplicates(docs, 4, 4).collect()}
    assert kept == {(None, first), (5, second), (5, third), (7, None)}


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, []), 4, 4).count() == 0
