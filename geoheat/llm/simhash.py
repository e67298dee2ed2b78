"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most two bits agree in at least six of their
eight bytes. Each fingerprint therefore goes to one shard for every choice of
six bytes, and every link lies within a shard. The free two bytes bound a shard
to 65,536 different fingerprints, whatever the corpus. The task that receives a
shard builds its BK-tree: a node's children are keyed by their distance to it,
and a search follows only the edges within the radius.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.components import components
from geoheat.llm.tables import stored
from geoheat.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BYTES = 8

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_PLACES = np.arange(BYTES) * 256


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 without words.

    A to Z are taken in lower case and words end at ASCII white space. A bit is 1
    if it is set in more than half of the hashes of the text's shingles.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [*itertools.accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[a:b - 1], SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])], "<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, BYTES) + _PLACES).ravel(),
                         minlength=BYTES * 256).reshape(BYTES, 256) @ _BITS
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(),
                          "little")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` as a column, the 64 bits taken as a signed long."""
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return column(text)


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all values within ``radius`` bits of each other into groups.

    A link between values already joined is left out, so there are fewer links
    than values.
    """
    children: list[dict[int, int]] = []
    group: list[int] = []

    def top(node: int) -> int:
        while group[node] != node:
            group[node] = node = group[group[node]]
        return node

    links = []
    for new, value in enumerate(values):
        children.append({})
        group.append(new)
        open_nodes = [0] if new else []
        while open_nodes:
            node = open_nodes.pop()
            bits = ((value ^ values[node]) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if bits <= radius and top(node) != top(new):
                links.append((value, values[node]))
                group[top(new)] = top(node)
            open_nodes += [child for edge, child in children[node].items()
                           if abs(edge - bits) <= radius]
        node = 0
        while new:
            bits = ((value ^ values[node]) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if bits not in children[node]:
                children[node][bits] = new
                break
            node = children[node][bits]
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``max_bits`` (0 to 2)."""
    if not 0 <= max_bits <= 2:
        raise ValueError("shards hold all links only up to two differing bits")

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(shards: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in tree_links(sorted(s.tolist()), max_bits)]
                          for s in shards], dtype=object)

    masks = []
    for free in itertools.combinations(range(BYTES), 2):
        mask = sum(0xFF << 8 * k for k in range(BYTES) if k not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shard = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(
        F.lit(mask)).alias("bits")) for i, mask in enumerate(masks)]))
    return (fingerprints.select("fingerprint").distinct()
            .select("fingerprint", shard.alias("shard"))
            .groupBy("shard").agg(F.collect_list("fingerprint").alias("members"))
            .where(F.size("members") > 1)
            .select(F.explode(links("members")).alias("link")).select("link.*").distinct())


def group_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row of ``fingerprints`` with ``component``, equal for all rows that links join."""
    joined = components(fingerprint_links(fingerprints, max_bits))
    return (fingerprints.join(joined, fingerprints["fingerprint"] == joined["node"], "left")
            .withColumn("component", F.coalesce("component", "fingerprint")).drop("node"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of each row of ``docs``.

    component_id is the smallest doc_id that links of at most ``max_bits`` differing
    bits reach. Texts without words share fingerprint 0. Repeated rows come back as
    often as they occur; a group whose doc_ids are all NULL has a NULL component_id.
    """
    rows = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")))
    groups = stored(group_fingerprints(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), max_bits))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    names = groups.join(names, "component").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
               max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest doc_id.

    Rows without a doc_id come last; among equal doc_ids the text's hash decides.
    Of rows equal in both only one stays. All columns are kept.
    """
    text_key = F.xxhash64("text")
    rows = stored(docs.select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_key.alias("text_key"))
        .alias("row"), fingerprint("text", shingle_words).alias("fingerprint")))
    groups = group_fingerprints(rows.groupBy("fingerprint").agg(F.min("row").alias("row")), max_bits)
    first = stored(groups.groupBy("component").agg(F.min("row").alias("row")).select("row.*"))
    times = rows.select("row.*").groupBy("unnamed", "doc_id", "text_key").count()
    repeated = stored(times.where("count > 1"))

    def matching(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(right, left["doc_id"].eqNullSafe(right["doc_id"])
                         & (F.xxhash64(left["text"]) == right["text_key"]), how)

    if repeated.isEmpty():
        return matching(docs, first, "left_semi")
    again = matching(matching(docs, first, "left_semi"), repeated, "left_semi")
    return (matching(matching(docs, first, "left_semi"), repeated, "left_anti")
            .unionByName(again.dropDuplicates(["doc_id", "text"])))
