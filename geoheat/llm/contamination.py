"""Benchmark passages in training documents.

A benchmark item is a set of windows of ten words. Scanning does not look at every
window of a document: one of any few neighbouring windows holds a gram that starts
at a multiple of the step, so only those grams are looked up in the broadcast set.
Where one is found, the windows around it are compared with the benchmark's word
by word. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.tables import stored
from geoheat.sources.tables import read_table

WINDOW_WORDS = 10
# Above so many windows the benchmark is no longer broadcast but joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def words(text: Column | str) -> Column:
    """Words of a text: ASCII digits, a to z and all characters beyond ASCII.

    A to Z are taken in lower case. NULL has no words.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(split, "")


def _bounded(side: DataFrame, windows: int, limit: int) -> DataFrame:
    return F.broadcast(side) if windows <= limit else side.hint("merge")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Different windows of all items: size, win (words), hash and items (their ids).

    An item shorter than a window is one window; one without words has none. An item
    without an id marks documents too but cannot be named.
    """
    return (benchmark.select("item_id", words("text").alias("words"))
            .where("size(words) > 0")
            .withColumn("size", F.least(F.size("words"), F.lit(window)))
            .withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
            .select("item_id", "size", F.expr("slice(words, start, size)").alias("win"))
            .groupBy("size", "win").agg(F.collect_set("item_id").alias("items"))
            .withColumn("hash", F.xxhash64("win")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """doc_id, text_key (hash of the text), hits and items of each document with a hit.

    hits holds (start, size) of the benchmark windows found, counted in words from 1;
    items the ids of the items they come from. Rows equal in doc_id and text give one row.
    """
    known = stored(benchmark_windows(benchmark, window))
    # At most ``window`` sizes: full windows and those of short items.
    sizes = {r["size"]: r["count"] for r in known.groupBy("size").count().collect()}
    total = sum(sizes.values())
    grams, anchors = [], []
    for size in sorted(sizes):
        gram = (size + 2) // 2
        step = size - gram + 1
        grams.append(known.where(F.col("size") == size).select(
            "size", F.explode(F.expr(f"transform(sequence(1, {step}), "
                                     f"i -> xxhash64(slice(win, i, {gram})))")).alias("gram")))
        # Words around each gram: all windows of this size that hold it.
        anchors.append(F.expr(f"""
            if(size(words) < {size}, array(), transform(
                sequence(1, size(words) - {gram - 1}, {step}),
                i -> struct({size} as size, xxhash64(slice(words, i, {gram})) as gram,
                            greatest(i - {step - 1}, 1) as start,
                            slice(words, greatest(i - {step - 1}, 1),
                                  i + {size} - greatest(i - {step - 1}, 1)) as near)))"""))
    if not sizes:
        return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.expr(
            "array(struct(1 as start, 1 as size)) as hits"), F.expr(
            "cast(array() as array<string>) as items")).where("false")
    wanted = grams[0]
    for more in grams[1:]:
        wanted = wanted.union(more)
    wanted = _bounded(wanted.distinct(), total * window, broadcast_windows * window)
    found = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), words("text").alias("words"))
             .select("doc_id", "text_key", F.explode(F.concat(*anchors)).alias("a"))
             .select("doc_id", "text_key", "a.*").join(wanted, ["size", "gram"], "left_semi")
             .where("size(near) >= size")
             .withColumn("i", F.explode(F.expr("sequence(1, size(near) - size + 1)")))
             .select("doc_id", "text_key", "size", (F.col("start") + F.col("i") - 1).alias("start"),
                     F.expr("slice(near, i, size)").alias("win"))
             .withColumn("hash", F.xxhash64("win")))
    return (found.join(_bounded(known, total, broadcast_windows), ["hash", "size", "win"])
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("start", "size")).alias("hits"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))


def _same(docs: DataFrame, found: DataFrame) -> Column:
    return (docs["doc_id"].eqNullSafe(found["doc_id"])
            & (F.xxhash64(docs["text"]) == found["text_key"]))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
                       ) -> DataFrame:
    """doc_id, n_words, n_hit (words in a benchmark window) and items of each row of ``docs``.

    Rows without a hit have no items. Repeated rows come back as often as they occur.
    """
    found = find_contamination(docs, benchmark, window)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.size(words("text")).cast("long").alias("n_words"))
    hit = F.expr("size(array_distinct(flatten(transform(hits, "
                 "h -> sequence(h.start, h.start + h.size - 1)))))")
    found = found.select("doc_id", "text_key", hit.cast("long").alias("n_hit"), "items")
    return rows.join(found, rows["doc_id"].eqNullSafe(found["doc_id"])
                     & (rows["text_key"] == found["text_key"]), "left").select(
        rows["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
                      ) -> DataFrame:
    """Rows of ``docs`` without any benchmark window, all columns kept."""
    found = find_contamination(docs, benchmark, window)
    return docs.join(found, _same(docs, found), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    marked = mark_contamination(read_table(spark, root, "documents"),
                                read_table(spark, root, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.expr("array_join(array_sort(transform(items, i -> cast(i as string))), ',')"),
               256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
