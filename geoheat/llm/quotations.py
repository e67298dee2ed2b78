"""Conversations rebuilt from messages that quote one another.

A reply repeats earlier text in lines that begin with ``>``, one mark for each
level of quoting. Each quoted passage is hashed, white space and case aside: all
lines of a level, those between two answers, and single paragraphs. The same
hashes of what messages say themselves link replies to originals without comparing
pairs. A passage is also hashed with the levels below it, which tells apart equal
texts of different threads.
"""

from __future__ import annotations

import itertools
import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoheat.llm.tables import stored

_LINE_END = re.compile(r"\r\n|\n|\r")
_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")

Lines = list[tuple[int, str]]


def _lines(text: Column | str, quoted: bool) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), r"\r\n|\n|\r")
    return F.array_join(F.filter(lines, lambda line: line.rlike(r"^[ \t]*>") == F.lit(quoted)), "\n")


def own_text(text: Column | str) -> Column:
    """A message without its quoted lines; empty for NULL."""
    return F.btrim(_lines(text, False), F.lit(" \t\n"))


def quote_depth(text: Column | str) -> Column:
    """Number of quote levels in a message: 0 without quoted lines."""
    marks = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?m)^((?:[ \t]*>)+)"), 1),
                        lambda m: F.length(F.translate(m, " \t", "")))
    return F.coalesce(F.array_max(marks), F.lit(0))


def levelled_lines(text: str | None) -> Lines:
    """Quote level of each line of a message, and the line without its marks."""
    out = []
    for line in _LINE_END.split(text or ""):
        marks = _MARKS.match(line)
        out.append((marks[0].count(">"), line[marks.end():]) if marks else (0, line))
    return out


def _plain(lines: list[str]) -> str:
    return " ".join(" ".join(lines).lower().split())


def _paragraphs(lines: Lines, level: int) -> list[str]:
    """Runs of lines of one level without a blank line between them."""
    runs = itertools.groupby(lines, lambda line: line[0] == level and bool(line[1].strip()))
    return [_plain([line for _, line in run]) for wanted, run in runs if wanted]


def _keys(lines: Lines, level: int) -> dict[int, tuple[int, int]]:
    """Hashes of what ``lines`` say at a level, each with its length and the levels it covers.

    The text of the level is hashed alone, then with one more deeper level at a time;
    each paragraph is hashed alone and with the next level.
    """
    texts: dict[int, list[str]] = {}
    for at, line in lines:
        if at >= level:
            texts.setdefault(at, []).append(line)
    plain = {at: said for at in sorted(texts) if (said := _plain(texts[at]))}
    deeper = [(at - level, said) for at, said in plain.items() if at > level]
    keys: dict[int, tuple[int, int]] = {}

    def add(said: str, below: list[tuple[int, str]]) -> None:
        key = xxhash.xxh3_64_intdigest(said.encode("utf-8", "replace"))
        for covered, (offset, more) in enumerate([(0, ""), *below]):
            if covered:
                key = xxhash.xxh3_64_intdigest(f"{key} {offset} {more}".encode("utf-8", "replace"))
            if said or covered:
                keys.setdefault(key - (1 << 63), (len(said), covered))

    add(plain.get(level, ""), deeper)
    for paragraph in _paragraphs(lines, level):
        add(paragraph, deeper[:1])
    return keys


def said_keys(text: str | None) -> list[int]:
    """Hashes by which others may quote a message."""
    return [*_keys(levelled_lines(text), 0)]


def quoted_keys(text: str | None) -> list[tuple[int, int, int, int]]:
    """Key, level (negative), length and levels covered of each passage a message quotes."""
    lines = levelled_lines(text)
    blocks = [[*block] for quoted, block in itertools.groupby(lines, lambda line: line[0] > 0) if quoted]
    found: dict[int, tuple[int, int, int]] = {}
    for part in [[*itertools.chain(*blocks)], *(blocks if len(blocks) > 1 else [])]:
        for level in sorted({at for at, _ in part} | {1} if part else ()):
            # Below the first level, one more level is enough to tell threads apart.
            for key, (size, covered) in _keys(
                    part if level == 1 else [x for x in part if x[0] <= level + 1], level).items():
                found[key] = max(found.get(key, (-level, 0, 0)), (-level, size, covered))
    return [(key, *rank) for key, rank in found.items()]


def _passages(messages: DataFrame) -> DataFrame:
    """key, message_id and ``rank`` (NULL for what a message says itself) of all passages."""
    @F.pandas_udf("array<struct<key: long, level: int, size: int, covered: int>>")
    def keys(texts: pd.Series) -> pd.Series:
        names = ("key", "level", "size", "covered")
        return pd.Series([[dict(zip(names, k)) for k in (
            *((key, None, None, None) for key in said_keys(text)), *quoted_keys(text))]
            for text in texts], dtype=object)

    return (messages.select("message_id", F.explode(keys("text")).alias("k"))
            .select("k.key", "message_id", F.when(F.col("k.level").isNotNull(), F.struct(
                "k.level", "k.size", "k.covered")).alias("rank")))


def _parents(messages: DataFrame) -> DataFrame:
    """message_id and parent_id of each message that quotes an earlier one.

    The nearest earlier original of each passage is the last one before it in the order
    of key and message_id. Ranges of that order are searched on their own, so a passage
    that very many messages share is not one task's work.
    """
    passages = stored(_passages(messages).repartitionByRange("key", "message_id")
                      .withColumn("part", F.spark_partition_id()))
    said = F.when(F.col("rank").isNull(), F.col("message_id"))
    before = W.partitionBy("part", "key").orderBy("message_id").rangeBetween(W.unboundedPreceding, -1)
    near = passages.withColumn("near", F.max(said).over(before)).where("rank is not null")
    # Only keys that go on in a later range need the last original of the ranges before.
    ends = passages.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    lasts = passages.join(F.broadcast(ends), "part").where("key = last").groupBy("part", "key").agg(
        F.max(said).alias("said"))
    starts = ends.select(F.col("part").alias("later"), F.col("first").alias("key"))
    carried = (starts.join(lasts, "key").where("part < later").groupBy("later", "key")
               .agg(F.max("said").alias("carried")).withColumnRenamed("later", "part"))
    near = near.join(F.broadcast(carried), ["part", "key"], "left").withColumn(
        "near", F.coalesce("near", "carried")).where("near is not null")
    return near.groupBy("message_id").agg(F.max(F.struct("rank", "near"))["near"].alias("parent_id"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id long, text), in reply order.

    Returns message_id, parent_id (the message answered, NULL if none is found),
    conversation_id (the first message of the thread), position (replies that lead
    to the message, so the first has 0), quote_levels and text without quotes.

    The parent has a smaller message_id and said what is quoted: a whole message, what
    stands between two answers, or a paragraph. If several messages are quoted, the
    longest passage at the first level counts; deeper levels count only if no message
    said anything of the levels above. Among originals with equal texts, the one that
    quotes the same itself comes first, then the nearest earlier one. Repeated
    message_ids keep one row; those with NULL are left out, since nothing can refer to
    them. A NULL text is empty.
    """
    messages = stored(messages.where("message_id is not null").select("message_id", "text")
                      .groupBy("message_id").agg(F.min("text").alias("text")))
    parts = messages.select("message_id", quote_depth("text").alias("quote_levels"),
                            own_text("text").alias("text"))
    parents = stored(messages.select("message_id").join(_parents(messages), "message_id", "left"))
    # Each round doubles the distance that a message sees up its thread, until it sees the first.
    reach = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("up"),
                           F.col("parent_id").isNotNull().cast("int").alias("position"),
                           F.col("parent_id").isNotNull().alias("open"))
    while not reach.where("open").isEmpty():
        further = reach.select(F.col("message_id").alias("up"), F.col("up").alias("next"),
                               F.col("position").alias("more"), F.col("open").alias("still"))
        moved = reach.where("open").join(further, "up").select(
            "message_id", F.col("next").alias("up"), (F.col("position") + F.col("more"))
            .alias("position"), F.col("still").alias("open"))
        reach = stored(reach.where("not open").union(moved))
    return (parts.join(parents, "message_id").join(reach, "message_id")
            .select("message_id", "parent_id", F.col("up").alias("conversation_id"), "position",
                    "quote_levels", "text"))
