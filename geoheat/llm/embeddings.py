"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours. The first lists come
from small random cells. Each round then compares the neighbours of each vector
with one another, since a neighbour's neighbour is likely to be near, and keeps the
best.

A list is saturated where more vectors are within the threshold than it holds. So
that no link is lost to a full list, every comparison also returns links that join
all its vectors within the threshold into groups. At the end the groups' members
are compared in blocks, which enlarges every list to its full length.

There are so many random cells that any two linked vectors share one with
probability ``RECALL``, however few others are linked. A sample compared with all
vectors audits the result: while it misses a link, rounds go on with new cells, and
at last all vectors of a label are compared.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoheat.llm.components import components
from geoheat.llm.tables import stored
from geoheat.sources.tables import read_table

MIN_COSINE = 0.98
NEIGHBOURS = 6
RECALL = 0.999
CELL_VECTORS = 256
BLOCK_VECTORS = 1024
AUDITED = 1024
MAX_ROUNDS = 8
SEED = 5


def packed(vector: Column | str) -> Column:
    """A vector's float32 bytes; NULL if it is zero or holds a NULL or non-finite value."""
    @F.pandas_udf("binary")
    def column(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in vectors:
            values = None if vector is None else np.array(vector, np.float32)
            usable = values is not None and np.isfinite(values).all() and values.any()
            out.append((values + 0).tobytes() if usable else None)  # + 0 turns -0.0 into 0.0
        return pd.Series(out, dtype=object)

    return column(vector)


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    rows = np.frombuffer(b"".join(vectors), np.float32).reshape(len(vectors), -1).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _planes(count: Column) -> Column:
    """Planes that leave about CELL_VECTORS of ``count`` vectors in a cell."""
    return F.greatest(F.lit(0), F.least(F.lit(62), F.ceil(F.log2(count / CELL_VECTORS)))).cast("int")


def cellings_needed(planes: int, min_cosine: float, recall: float = RECALL) -> int:
    """Cellings after which two vectors at ``min_cosine`` have shared a cell with probability ``recall``."""
    shared = (1 - math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi) ** planes
    if shared >= recall:
        return 1
    return math.ceil(math.log(1 - recall) / math.log1p(-max(shared, 1e-3)))


def _cells(nodes: DataFrame, celling: int | None) -> DataFrame:
    """``nodes`` with a random cell: vectors on the same side of some random planes.

    Without a ``celling``, all vectors of a label share one cell.
    """
    @F.pandas_udf("long")
    def sides(vectors: pd.Series, planes: pd.Series) -> pd.Series:
        out, normals = [], {}
        for vector, n in zip(vectors, planes):
            values = np.frombuffer(vector, np.float32)
            if len(values) not in normals:
                normals[len(values)] = np.random.default_rng(
                    (SEED, celling, len(values))).normal(size=(62, len(values)))
            out.append(int(((normals[len(values)][:n] @ values > 0) * (1 << np.arange(n))).sum()))
        return pd.Series(out)

    nodes = nodes.withColumn("size", F.length("v"))
    if celling is None:
        side = F.lit(0).cast("long")
    else:
        labels = nodes.groupBy("label", "size").agg(_planes(F.count("*")).alias("planes"))
        nodes, side = nodes.join(labels, ["label", "size"]), sides("v", "planes")
    return nodes.select("node", "v", F.lit(-1.5).alias("floor"), F.struct(
        F.lit(-1 if celling is None else celling).alias("celling"), "label", "size",
        side.alias("side")).alias("cell"))


def joining_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows that join all rows linked in a symmetric matrix into the same groups."""
    left, out = linked.any(axis=1), []
    for first in np.flatnonzero(left).tolist():
        open_rows = [first] if left[first] else []
        left[first] = False
        while open_rows:
            row = open_rows.pop()
            new = np.flatnonzero(linked[row] & left).tolist()
            left[new] = False
            out += [(row, other) for other in new]
            open_rows += new
    return out


def _compared(members: DataFrame, neighbours: int, min_cosine: float, whole: bool) -> DataFrame:
    """Neighbours and links (a, b, cosine, joins) among the members of each cell.

    ``members`` has cell, node, v and floor, the cosine a new neighbour must exceed. Rows
    with ``joins`` are links that join all vectors within ``min_cosine`` of each other.
    Large cells are cut at random into parts of bounded size; if ``whole``, each part is
    also compared with every other one.
    """
    @F.pandas_udf("array<struct<a: long, b: long, cosine: double, joins: boolean>>")
    def best(cells: pd.Series) -> pd.Series:
        out = []
        for cell in cells:
            nodes = np.array([m["node"] for m in cell])
            rows = unit_rows([m["v"] for m in cell])
            cosines = rows @ rows.T
            np.fill_diagonal(cosines, -2)
            k = min(neighbours, len(nodes) - 1)
            top = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(cosines, top, axis=1)
            at, place = np.nonzero(near > np.array([m["floor"] for m in cell])[:, None])
            found = [{"a": a, "b": b, "cosine": c, "joins": False} for a, b, c in zip(
                nodes[at].tolist(), nodes[top[at, place]].tolist(), near[at, place].tolist())]
            found += [{"a": int(nodes[i]), "b": int(nodes[j]), "cosine": float(cosines[i, j]),
                       "joins": True} for i, j in joining_links(cosines >= min_cosine)]
            out.append(found)
        return pd.Series(out, dtype=object)

    size = BLOCK_VECTORS if whole else 2 * CELL_VECTORS
    parts = members.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))
    placed = members.join(parts, "cell").withColumn("part", F.expr("pmod(xxhash64(node, 1), parts)"))
    others = F.expr("sequence(0, parts - 1)") if whole else F.array("part")
    # With several parts, a part meets itself wherever it meets another one.
    others = F.when(F.col("parts") > 1, F.filter(others, lambda o: (o != F.col("part")) | F.lit(
        not whole))).otherwise(F.array("part"))
    return (placed.withColumn("other", F.explode(others))
            .groupBy("cell", F.least("part", "other"), F.greatest("part", "other"))
            .agg(F.collect_list(F.struct("node", "v", "floor")).alias("members"))
            .where("size(members) > 1").select(F.explode(best("members")).alias("n")).select("n.*"))


def _shortened(lists: DataFrame, neighbours: int) -> DataFrame:
    order = W.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return stored(lists.select("a", "b", "cosine").distinct()
                  .withColumn("place", F.row_number().over(order))
                  .where(F.col("place") <= neighbours).drop("place"))


def _neighbours_compared(lists: DataFrame, nodes: DataFrame, neighbours: int, min_cosine: float
                         ) -> DataFrame:
    """What comes of comparing the neighbours of each vector with one another."""
    # A full list only takes what beats its last entry.
    floors = lists.groupBy("a").agg(F.when(F.count("*") >= neighbours, F.min("cosine")).alias("floor"))
    nodes = nodes.join(floors, nodes["node"] == floors["a"], "left").select(
        "node", "v", F.coalesce("floor", F.lit(-1.5)).alias("floor"))
    both = lists.select("a", "b").union(lists.select("b", "a")).distinct()
    hubs = both.join(nodes, both["b"] == nodes["node"]).select(
        F.col("a").alias("cell"), "node", "v", "floor")
    return stored(_compared(hubs, neighbours, min_cosine, whole=False))


def true_links(nodes: DataFrame, min_cosine: float, audited: int) -> DataFrame:
    """All links (a, b) of ``audited`` vectors, each compared with every vector of its label."""
    sample = {}
    for row in nodes.orderBy(F.xxhash64("node", F.lit(SEED))).limit(audited).collect():
        sample.setdefault((row["label"], len(row["v"])), []).append((row["node"], bytes(row["v"])))
    sample = {key: ([n for n, _ in own], unit_rows([v for _, v in own])) for key, own in sample.items()}

    @F.pandas_udf("array<long>")
    def near(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        out = []
        for label, vector in zip(labels, vectors):
            names, rows = sample.get((label, len(vector)), ((), None))
            hits = np.flatnonzero(rows @ unit_rows([vector])[0] >= min_cosine) if names else ()
            out.append([names[i] for i in hits])
        return pd.Series(out, dtype=object)

    return (nodes.select(F.col("node").alias("b"), F.explode(near("label", "v")).alias("a"))
            .where("a != b"))


def _counted(members: DataFrame, min_cosine: float) -> DataFrame:
    """Number of vectors linked to each node, from its group's members in blocks.

    ``members`` has component, node, v and n, the vectors a node stands for.
    """
    @F.pandas_udf("array<struct<node: long, links: long>>")
    def count(pairs: pd.Series) -> pd.Series:
        out = []
        for members in pairs:
            rows = unit_rows([m["v"] for m in members])
            block = np.array([m["block"] for m in members])
            sizes = np.array([m["n"] for m in members])
            linked = rows @ rows.T >= min_cosine
            if block.min() != block.max():  # pairs within a block are counted elsewhere
                linked &= block[:, None] != block
            np.fill_diagonal(linked, False)
            out.append([{"node": m["node"], "links": n} for m, n in zip(members, linked @ sizes)])
        return pd.Series(out, dtype=object)

    blocks = members.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"), F.count("*").alias("size"))
    placed = (members.join(blocks.where("size > 1"), "component")
              .withColumn("block", F.expr("cast(pmod(xxhash64(node, 2), blocks) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    return (placed.groupBy("component", F.least("block", "other"), F.greatest("block", "other"))
            .agg(F.collect_list(F.struct("node", "v", "n", "block")).alias("members"))
            .select(F.explode(count("members")).alias("c")).select("c.*")
            .groupBy("node").agg(F.sum("links").alias("links")))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, neighbours: int = NEIGHBOURS,
                 audited: int = AUDITED, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors``.

    ``vectors`` has vec_id, embedding and label. Vectors link if their labels are
    equal and their cosine is at least ``min_cosine``. component_id is the smallest
    vec_id that links reach, kept tells whether it is the row's own. A vector links
    with nothing if it or its label is NULL, if it is zero, or if it holds a NULL or
    non-finite value. Equal vectors of a label share one node of the graph.
    """
    rows = vectors.select("vec_id", "label", packed("embedding").alias("v"))
    rows = stored(rows.withColumn("node", F.when(
        F.col("label").isNotNull() & F.col("v").isNotNull(), F.xxhash64("label", "v"))))
    nodes = stored(rows.where("node is not null").groupBy("node", "label", "v").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n")))
    largest = nodes.groupBy("label", F.length("v")).count().agg(_planes(F.max("count"))).first()[0]
    cellings = cellings_needed(largest or 0, min_cosine)
    wanted = stored(true_links(nodes, min_cosine, audited))
    lists = links = None
    for turn in range(max_rounds + 1):
        numbers = range(turn * cellings, (turn + 1) * cellings) if turn < max_rounds else [None]
        cells = functools.reduce(DataFrame.union, [_cells(nodes, i) for i in numbers])
        found = stored(_compared(cells, neighbours, min_cosine, whole=True))
        near = found.where("not joins").select("a", "b", "cosine")
        lists = _shortened(near if lists is None else lists.union(near), neighbours)
        more = _neighbours_compared(lists, nodes, neighbours, min_cosine)
        lists = _shortened(lists.union(more.where("not joins").select("a", "b", "cosine")), neighbours)
        new = found.union(more).where("joins").select("a", "b")
        links = new if links is None else links.union(new)
        groups = stored(components(links))
        ends = [groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
                for end in "ab"]
        missed = wanted.join(ends[0], "a", "left").join(ends[1], "b", "left").where(
            "coalesce(a_group, a) != coalesce(b_group, b)")
        if missed.isEmpty():
            break
    members = stored(nodes.join(groups, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = (members.join(names, "component").join(_counted(members, min_cosine), "node", "left")
             .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1)
                     .alias("n_links")))
    return rows.join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(read_table(spark, root, "embeddings"))
