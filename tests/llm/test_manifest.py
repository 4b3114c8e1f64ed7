"""The manifest against a plain recursive hash tree, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sendwise.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and the siblings of each node, lowest first."""
    beside: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(under):
            for leaf in leaves:
                beside[leaf] += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], beside


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_proofs_and_versions_equal_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BLOCK_BITS", bits)
    rows = [(i, lang, f"text {i % 5} é") for lang, n in ((None, 1), ("de", 11), ("en", 8), ("zz", 2)) for i in range(n)]
    rows += [(3, "en", "text 3 é"), (None, "en", None)]  # a repeated row, and one without key or text
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clashing name"))
    fields = [F.col("doc_id"), F.col("text")]
    leaves = table.withColumn("leaf", manifest.row_digest(fields)).withColumn("changed", F.when(F.col("doc_id") == 3, F.unhex(F.lit("ab" * 32))))
    got = manifest.copy_versions(manifest.build_manifest(leaves, "lang", "doc_id"), "changed").collect()
    assert len(got) == len(rows)

    def leaf(i, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    groups = []
    for lang in (None, "de", "en", "zz"):
        keys = sorted(((-1 if i is None else i, leaf(i, t)) for i, g, t in rows if g == lang))
        groups.append((lang, [d for _, d in keys], *plain_tree([d for _, d in keys])))
    root, above = plain_tree([g[2] for g in groups])
    for r in got:
        at = [g[0] for g in groups].index(r.lang)
        _, leaves_of, subroot, beside = groups[at]
        assert leaves_of[r.position] == r.leaf.hex() and r.subroot.hex() == subroot and r.root.hex() == root
        path = [x.digest.hex() for x in r.path if x.digest]
        assert path == beside[r.position] + above[at]
        if r.changed is None:
            assert r.copies is None
        else:
            changed = plain_tree([r.changed.hex() if i == r.position else d for i, d in enumerate(leaves_of)])[0]
            assert r.copies[-1].hex() == plain_tree([changed if i == at else g[2] for i, g in enumerate(groups)])[0]


def test_a_lone_row_and_an_empty_table(spark):
    one = spark.createDataFrame([(1, "en")], "doc_id long, lang string").withColumn("leaf", manifest.row_digest([F.col("doc_id")]))
    row = manifest.copy_versions(manifest.build_manifest(one, "lang", "doc_id"), "leaf").first()
    assert row.root == row.subroot == row.leaf and row.path == [] and row.copies == []
    assert manifest.build_manifest(one.limit(0), "lang", "doc_id").collect() == []
