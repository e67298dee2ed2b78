"""A manifest that proves every row of a dataset: one Merkle tree per group of rows,
and one over the trees' roots.

Rows are cut into aligned blocks of a power of the fanout, and each block hashes its
own subtree. Then the blocks swap roots like a butterfly: in every round a block
meets its counterparts below the other children of the same parent, so that all of
them know, and hash anew, the node above. After the last round each block holds what
its rows need for their proofs up to the root; nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.tables import stored
from geoheat.operators.ranking import number_rows
from geoheat.sources.tables import read_table

FANOUT = 3
# Levels of the tree below a block's root; a block has at most 6,561 rows.
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<left:string,right:string>"


def row_hash(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of a row as lowercase hex. A field counts as its length in bytes, a
    colon and its text, NULL as '-', so that different rows never read the same."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the hashes beside its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def _levels(leaves: list[str], alone: bool, block_levels: int) -> list[list[str]]:
    """A block's nodes from its leaves up. A tree within one block ends where one node
    is left; a block of a larger tree always has all its levels."""
    levels = [leaves]
    while len(levels) <= block_levels and (len(levels[-1]) > 1 or not alone):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + FANOUT]).encode()).hexdigest()
                       for i in range(0, len(below), FANOUT)])
    return levels


def _block_levels(rows: pd.DataFrame, block_levels: int) -> list[list[str]]:
    alone = rows["block"].iloc[0] == 0 and len(rows) < FANOUT ** block_levels
    return _levels(rows["leaf"].tolist(), alone, block_levels)


def _block_root(rows: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    rows = rows.sort_values("ordinal")
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1],
                         "node": _block_levels(rows, block_levels)[-1]})


def _block_proofs(rows: pd.DataFrame, above: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """Each row's proof: the steps within its block, then those the block learned."""
    rows = rows.sort_values("ordinal")
    levels = _block_levels(rows, block_levels)[:-1]
    upper = [dict(left=s["left"], right=s["right"]) for s in above["steps"].iloc[0]]
    shared: dict[tuple[int, int], list[dict]] = {}

    def way_up(level: int, i: int) -> list[dict]:
        if level == len(levels):
            return upper
        if (level, i) not in shared:
            first = i - i % FANOUT
            step = {"left": "".join(levels[level][first:i]),
                    "right": "".join(levels[level][i + 1:first + FANOUT])}
            shared[level, i] = [step, *way_up(level + 1, i // FANOUT)]
        return shared[level, i]

    return pd.DataFrame({"row": rows["row"], "tree_root": above["tree_root"].iloc[0],
                         "root": above["root"].iloc[0], "leaf": rows["leaf"],
                         "proof": [way_up(0, i) for i in range(len(rows))]})


def _swap_roots(blocks: DataFrame) -> DataFrame:
    """Blocks with ``steps``, the hashes beside their way up, and ``node``, their root.

    Round by round, blocks with the same place below the children of one parent meet
    in threes. Where the last child has fewer blocks than its siblings, each of its
    blocks stands in for several places.
    """
    sizes = blocks.groupBy("tree").agg((F.max("block") + 1).alias("n_blocks"))
    blocks = stored(blocks.join(sizes, "tree").withColumn("steps", F.array().cast(f"array<{STEP}>")))
    most = sizes.agg(F.max("n_blocks")).first()[0] or 0
    width = 1  # blocks below a node of this round
    while width < most:
        node = F.floor(F.col("block") / width)
        place = F.col("block") % width
        active = F.col("n_blocks") > width
        present = F.least(F.lit(width), F.col("n_blocks") - node * width)
        told = blocks.where(active).select(
            "tree", F.floor(node / FANOUT).alias("parent"), (node % FANOUT).alias("child"), "node",
            F.explode(F.sequence(place, F.lit(width - 1).cast("bigint"), present)).alias("place"))
        heard = told.groupBy("tree", "parent", "place").agg(
            F.sort_array(F.collect_list(F.struct("child", "node"))).alias("family"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("family", keep), lambda x: x["node"]), "")

        own = node % FANOUT
        step = F.struct(joined(lambda x: x["child"] < own).alias("left"),
                        joined(lambda x: x["child"] > own).alias("right"))
        asked = blocks.where(active).withColumns({"parent": F.floor(node / FANOUT), "place": place})
        moved = asked.join(heard, ["tree", "parent", "place"]).select(
            "tree", "block", F.sha2(joined(lambda x: F.lit(True)), 256).alias("node"), "n_blocks",
            F.concat("steps", F.array(step)).alias("steps"))
        blocks = stored(moved.unionByName(blocks.where(~active)))
        width *= FANOUT
    return blocks


def _block_tops(rows: DataFrame, block_levels: int) -> DataFrame:
    roots = rows.groupBy("tree", "block").applyInPandas(
        lambda block: _block_root(block, block_levels), "tree string, block bigint, node string")
    return _swap_roots(roots)


def _prove(rows: DataFrame, tops: DataFrame, block_levels: int) -> DataFrame:
    return rows.groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInPandas(
        lambda block, top: _block_proofs(block, top, block_levels),
        f"row {rows.schema['row'].dataType.simpleString()}, tree_root string, root string, "
        f"leaf string, proof array<{STEP}>")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf",
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every row: columns row (the input row), leaf, tree_root, root and proof.

    Within a ``group``, leaves stand in the ``order`` of their rows, equal ones by
    leaf; groups stand in the order of their names in bytes, NULL first. Every three
    nodes in a row, or the fewer that are left, become one, until one remains; the
    groups' roots form the last tree in the same way. ``fold(leaf, proof)`` gives the
    root again. An empty table gives an empty manifest, and rows that are equal keep
    a proof each. A block holds three to the power of ``block_levels`` rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    listed = rows.select(named.alias("tree"), F.col(order).alias("_order"), F.col(leaf).alias("leaf"),
                         F.struct(*rows.columns).alias("row"))
    block = F.expr(f"ordinal div {FANOUT ** block_levels}")
    leaves = stored(number_rows(listed, ["_order", "leaf"], partition_by=["tree"])
                    .withColumn("block", block).drop("_order"))
    tops = _block_tops(leaves, block_levels)

    trees = tops.where("block = 0").select(F.col("tree").alias("row"), F.col("node").alias("leaf"))
    trees = stored(number_rows(trees, ["row"]).select(
        "row", "leaf", "ordinal", F.lit("").alias("tree"), block.alias("block")))
    top = _block_tops(trees, block_levels).withColumn("tree_root", F.col("node")).withColumnRenamed("node", "root")
    last = stored(_prove(trees, top, block_levels))
    tops = tops.join(last.select(F.col("row").alias("tree"), "root", "proof"), "tree").select(
        "tree", "block", F.col("node").alias("tree_root"), "root",
        F.concat("steps", "proof").alias("steps"))
    return _prove(leaves, tops, block_levels)


def document_manifest(spark: SparkSession, root: str,
                      block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every document's leaf, roots and a digest of its proof, and whether it still
    verifies after line breaks were lost from the texts of half the documents."""
    docs = read_table(spark, root, "documents").select(*FIELDS)
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0,
                     F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", row_hash(FIELDS).alias("leaf"),
                         row_hash([*FIELDS[:-1], damaged]).alias("found"))
    proved = build_manifest(leaves, "source", "doc_id", block_levels=block_levels)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proved.select(
        "row.doc_id", "leaf", F.col("tree_root").alias("subroot"), "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("row.found"), F.col("proof")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))
