"""Merkle manifests against a plain tree over lists."""

import zlib
from hashlib import sha256

import pytest
from odd import ODD_TEXTS, documents, lower_ascii

from patchwork.llm import manifest, queries

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(digests):
    """Root, and for each leaf its steps up as (digests before, digests after)."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(([digests[j] for j in run if j < i], [digests[j] for j in run if j > i]))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        digests = [h(*[digests[i] for i in run]) for run in runs]
    return digests[0], paths


def plain_manifest(rows):
    """doc_id -> leaf, subroot, root, steps. Rows are tuples in the order of COLUMNS."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: plain_tree([plain_leaf(*r) for r in groups[g]]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    return {
        row[0]: (plain_leaf(*row), trees[g][0], root, steps + above[i])
        for i, g in enumerate(names) for row, steps in zip(groups[g], trees[g][1], strict=True)
    }


LANGS = [*["en"] * 9, None, "é", "z", "", "Z"]


@pytest.mark.parametrize("count", [1, 9, 600])
def test_trees_of_all_sizes(spark, count):
    texts = [f"{t} {i}" if t else t for i, t in enumerate((ODD_TEXTS * 60)[:count])]
    docs = documents(spark, texts, source=lambda i: None if i % 5 == 0 else f"s{i}", lang=lambda i: LANGS[i % len(LANGS)])
    expected = plain_manifest([tuple(r) for r in docs.select(*COLUMNS).collect()])
    found = manifest.manifest(docs.repartition(5), COLUMNS, "lang", "doc_id", keep=["size", "row"]).collect()
    assert len(found) == count
    for r in found:
        leaf, subroot, root, steps = expected[r.row.doc_id]
        assert (r.leaf, r.subroot, r.root, r.row.size, r.row.row) == (leaf, subroot, root, "big", "r")
        assert [(s.before, s.after) for s in r.path] == [("".join(b), "".join(a)) for b, a in steps]


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["same", "other"] * 2, lang=lambda i: "en").withColumn("doc_id", queries.F.lit(None).cast("long"))
    found = manifest.manifest(docs, ["text"], "lang", "doc_id")
    leads = found.select("leaf", "root", manifest.fold(found.leaf, found.path).alias("folded")).collect()
    assert len(leads) == 4 and all(r.folded == r.root for r in leads)
    assert manifest.manifest(documents(spark, []), COLUMNS, "lang", "doc_id").collect() == []


def test_altered_documents_do_not_lead_to_the_root(spark, tmp_path):
    docs = documents(spark, ODD_TEXTS * 4, lang=lambda i: LANGS[i % len(LANGS)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r) for r in docs.select(*COLUMNS).collect()}
    expected = plain_manifest(rows.values())
    found = queries.document_manifest(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        leaf, subroot, root, steps = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
        assert r.proof_sha256 == h(*[d for before, after in steps for d in before + after])
        altered = zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        text = rows[r.doc_id][-1]
        folded = plain_leaf(*rows[r.doc_id][:-1], lower_ascii(text) if altered and text is not None else text)
        for before, after in steps:
            folded = h(*before, folded, *after)
        assert (r.folded_root, r.verified) == (folded, folded == root)
