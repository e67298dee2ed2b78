"""The manifest against plain trees over the same rows."""

import hashlib
import zlib

import pytest

from geoheat.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of hashes, and the siblings on each one's way up."""
    beside = [""] * len(leaves)
    level, under = leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    beside[leaf] += "".join(level[j] for j in run if j != i)
        level, under = [h(*[level[i] for i in run]) for run in runs], [
            sum((under[i] for i in run), []) for run in runs]
    return level[0], beside


def plain_manifest(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        fields = (r.doc_id, r.source, r.lang, r.n_chars, r.text)
        leaf = h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])
        groups.setdefault(r.source, []).append((r.doc_id, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in groups[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    return {doc: (leaf, trees[s][0], root, h(trees[s][1][i] + above[order.index(s)]))
            for s in order for i, (doc, leaf) in enumerate(groups[s])}


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_matches_plain_trees(spark, tmp_path, levels):
    # Made-up documents in groups of 1 to 100, one without a source, some without a text.
    sizes = {"a": 100, "b": 1, "Z": 3, None: 10, "é": 28, "": 4}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7 % 1009, None if n % 9 == 0 else f"line {n}\nnext" if n % 2 else "é",
                         None, source, n, "more"))
            n += 1
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, tree string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = plain_manifest(docs.collect())
    got = manifest.document_manifest(spark, str(tmp_path), levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in got:
        lost = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified is (not lost) and (r.folded_root == r.root) is r.verified


def test_empty_and_repeated_rows(spark):
    rows = spark.createDataFrame([("s", 1, h("x"), "odd"), ("s", 1, h("x"), "odd"), (None, None, h("y"), None)],
                                 "source string, doc_id long, leaf string, ordinal string")
    found = manifest.build_manifest(rows, "source", "doc_id")
    found = found.withColumn("folded", manifest.fold(found["leaf"], found["proof"])).collect()
    root = h(h("y"), h(h("x"), h("x")))
    assert [(r.folded, r.root) for r in found] == [(root, root)] * 3
    assert manifest.build_manifest(rows.where("false"), "source", "doc_id").collect() == []
