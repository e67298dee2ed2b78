"""Aligning two tokenizers: which tokens of one cover which tokens of the other.

The tokens of both sides are laid out by the bytes they cover. An as-of join per
batch, keyed by document, finds for each token's first byte the other side's token
that covers it; both directions together give all overlaps. Where tokens of both
sides end at the same byte, the text falls into groups that mean the same bytes.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.pieces import MODEL_FILE, SPACE
from geoheat.llm.tables import stored
from geoheat.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
# How a byte-level tokenizer cuts text into words, within which it merges bytes.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
# Chunks of text whose tokens a worker keeps before it starts afresh.
REMEMBERED_CHUNKS = 250_000
# Chunks that are tokenized as one text.
JOINED_CHUNKS = 200
# Characters of the texts whose new chunks are tokenized together, and chunks whose
# tokens are aligned together: few enough for a processor's cache.
BLOCK_CHARACTERS = 1_000_000
ALIGNED_CHUNKS = 30_000
# Pairs of tokens counted over the corpus that are sent to every worker, the most
# frequent ones (16 bytes each); rarer ones are joined.
BROADCAST_PAIRS = 1_000_000
# Bytes of texts or links that a worker gets at a time: a text's links take several
# times its own size.
BATCH_BYTES = 4_000_000
ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "groups_sha256 string, links binary")


class Side:
    """Tokens of chunks of text, as flat arrays of ids and lengths in bytes."""

    def __init__(self):
        self.ids, self.sizes, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, ids: list[np.ndarray], counts: list[np.ndarray], sizes: np.ndarray) -> None:
        """Add the tokens of new chunks, and how many each chunk has."""
        new = np.concatenate([self.ids[:0], *ids])
        self.ids, self.sizes = np.append(self.ids, new), np.append(self.sizes, sizes[new])
        ends = np.cumsum(np.concatenate([self.ids[:0], *counts])) + self.ends[-1]
        self.ends = np.append(self.ends, ends)

    def tokens(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and lengths of the tokens of some chunks, and how many each has."""
        counts = self.ends[chunks + 1] - self.ends[chunks]
        shift = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.ends[chunks] - shift, counts)
        return self.ids[at], self.sizes[at], counts


class Aligner:
    """Tokenizes and aligns texts in one worker, remembering the chunks it met."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The byte-level vocabulary writes a printable Latin-1 byte as its character,
        # the others from U+0100 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        byte = {chr(b if b in shown else next(others)): b for b in range(256)}
        names = {i: t for t, i in json.loads(definition)["model"]["vocab"].items()}
        self.space = self.b.piece_to_id(SPACE)
        special = {t["id"] for t in json.loads(definition)["added_tokens"]}
        self.a_bytes = [b"" if i in special else bytes(map(byte.__getitem__, names.get(i, "")))
                        for i in range(max(names) + 1)]
        # Ids are in the order of the merges, which is all that encoding needs to know.
        self.a = tiktoken.Encoding("byte level", pat_str=WORDS, special_tokens={},
                                   mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t})
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i)
                        else name.replace(SPACE, " ").encode()
                        for i, name in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes = [np.array([*map(len, spelled)]) for spelled in (self.a_bytes, self.b_bytes)]
        # Ids as text, followed by what stands after them in a list of groups.
        self.texts = [f"{i}{mark}" for spelled, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                      for i in range(len(spelled)) for mark in marks]
        # Neither side has tokens from a visible character into the space or line break after it.
        self.cut = re.compile(r"(?<=[!-~\w])(?=[ \n])").split
        self.closed = re.compile(r"[ \n].*[!-~\w]", re.DOTALL).fullmatch
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sides: tuple[Side, Side] = (Side(), Side())
        self.sound = bytearray()

    def learn(self, chunks: list[str]) -> None:
        """Tokenize new chunks, many in one go: no token reaches from one into the next."""
        joined: list[list[str]] = [[]]
        for chunk in chunks:
            if not self.closed(chunk):
                joined.insert(0, [chunk])
                continue
            joined[-1].append(chunk)
            if len(joined[-1]) == JOINED_CHUNKS:
                joined.append([])
        self.tokenize([part for part in joined if part])

    def tokenize(self, joined: list[list[str]]) -> None:
        texts = ["".join(part) for part in joined]
        a = [*map(self.a.encode_ordinary, texts)]
        # This tokenizer puts a space before what it reads: the text's own, or one to take off.
        b = [self.b.encode(text[1:], num_threads=1) if text[0] == " " and text != " "
             else [self.space] if text == " " else self.b.encode(text, num_threads=1)[1:]
             for text in texts]
        split, found = [], ([], [], [], [])
        for part, text, *ids in zip(joined, texts, a, b):
            spelled = [b"".join(map(names.__getitem__, i)) for names, i in zip((self.a_bytes, self.b_bytes), ids)]
            sound = spelled[0] == spelled[1] == text.encode()
            if not sound and len(part) > 1:
                split += [[chunk] for chunk in part]
                continue
            ends = np.cumsum([len(c.encode()) for c in part])
            for i, sizes in enumerate(self.sizes):
                own = np.array(ids[i], np.int64)
                reached = (np.searchsorted(np.cumsum(sizes[own]), ends, "right") if sound
                           else np.array([len(own)]))
                found[i].append(own)
                found[i + 2].append(np.diff(reached, prepend=0))
            self.sound += bytes([sound]) * len(part)
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
        for i, side in enumerate(self.sides):
            side.add(found[i], found[i + 2], self.sizes[i])
        if split:
            self.tokenize(split)

    def align(self, texts: Iterable[str | None]) -> Iterator[pd.DataFrame]:
        """Counts, groups and links of each text, some texts at a time."""
        for block in _blocks(texts, BLOCK_CHARACTERS):
            if len(self.known) > REMEMBERED_CHUNKS:
                self.forget()
            parts = [self.cut(f" {text}") if text else [] for text in block]
            self.learn([*set().union(*parts) - self.known.keys()])
            for some in _blocks(parts, ALIGNED_CHUNKS):
                yield self.lay_out(some)

    def lay_out(self, texts: list[list[str]]) -> pd.DataFrame:
        """Align texts given as known chunks."""
        lengths = [*map(len, texts)]
        chunks = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(texts)),
                             np.int64, sum(lengths))
        doc = np.repeat(np.arange(len(texts)), lengths)
        faulty = np.bincount(doc, ~np.frombuffer(self.sound, bool)[chunks], len(texts)) > 0
        chunks, doc = chunks[~faulty[doc]], doc[~faulty[doc]]
        tokens = []
        for side in self.sides:
            ids, sizes, counts = side.tokens(chunks)
            ends = np.cumsum(sizes)
            tokens.append(pd.DataFrame({"doc": np.repeat(doc, counts), "at": ends - sizes,
                                        "id": ids, "end": ends, "n": np.arange(len(ids))}))
        a, b = tokens

        # Bytes are counted through the whole batch, so both sides are in order already.
        keys = ["doc", "at"]
        over_a = pd.merge_asof(a[keys], b[[*keys, "n"]], on="at", by="doc")["n"].to_numpy()
        over_b = pd.merge_asof(b[keys], a[[*keys, "n"]], on="at", by="doc")["n"].to_numpy()
        new = a["at"].to_numpy()[over_b] != b["at"].to_numpy()  # equal starts are found twice
        links_a = np.append(a["id"], a["id"].to_numpy()[over_b[new]])
        links_b = np.append(b["id"].to_numpy()[over_a], b["id"][new])
        links_doc = np.append(a["doc"], b["doc"][new])
        order = links_doc.argsort(kind="stable")
        links = (links_a << 32 | links_b)[order]

        # The last tokens of each group, and from them every token's place in the list of groups.
        last_a = np.isin(a["end"], b["end"], kind="table")
        last_b = np.isin(b["end"], a["end"], kind="table")
        ends_a, ends_b = (np.append(-1, np.flatnonzero(last)) for last in (last_a, last_b))
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        listed = np.zeros(len(a) + len(b), np.int64)
        listed[a["n"] + ends_b[group_a] + 1] = a["id"] * 2 + last_a
        listed[b["n"] + ends_a[group_b + 1] + 1] = (b["id"] + len(self.a_bytes)) * 2 + last_b

        count = functools.partial(np.bincount, minlength=len(texts))
        found = pd.DataFrame({"n_a": count(a["doc"]), "n_b": count(b["doc"]),
                              "n_groups": count(a["doc"][last_a]), "n_links": count(links_doc)})
        bounds = np.append(0, np.cumsum(found["n_a"] + found["n_b"])).tolist()
        found["groups"] = ["".join(map(self.texts.__getitem__, listed[i:j].tolist()))[:-1]
                           for i, j in zip(bounds, bounds[1:])]
        bounds = np.append(0, np.cumsum(found["n_links"])).tolist()
        found["links"] = [links[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]
        return found


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _blocks(items: Iterable, size: int) -> Iterator[list]:
    """Texts, or lists, in blocks that end where their lengths add up to ``size``."""
    block, total = [], 0
    for item in items:
        block.append(item)
        total += len(item or "")
        if total > size:
            yield block
            block, total = [], 0
    if block:
        yield block


def load_tokenizers(spark: SparkSession, byte_path: str, piece_path: str) -> Broadcast:
    """Send both tokenizer files (a few MB whatever the corpus) to the executors."""
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def align_documents(docs: DataFrame, tokenizers: Broadcast, keep_groups: bool = True) -> DataFrame:
    """``docs`` with a struct ``alignment`` added or replaced.

    It holds the number of tokens of both sides (n_a, n_b), of groups and of links;
    ``groups``, written ``a1,a2|b1;a3|b2,b3`` in ids; its SHA-256; and ``links``, one
    packed little-endian 64-bit number per overlapping pair of tokens, the first id
    in the upper half. NULL and empty texts, and those that one side can't spell,
    have no tokens. Without ``keep_groups`` only the digest of the groups stays.
    """
    @F.pandas_udf(ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*tokenizers.value)
        for part in itertools.chain.from_iterable(map(aligner.align, batches)):
            groups = part.pop("groups")
            part.insert(4, "groups", groups if keep_groups else None)
            part.insert(5, "groups_sha256", [hashlib.sha256(g.encode()).hexdigest() if g else ""
                                             for g in groups])
            yield part
        aligner.forget()  # an idle worker would keep the tokens through all later steps

    return docs.withColumn("alignment", aligned.asNondeterministic()(docs["text"]))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids, and whether no other pair
    of the same second id has more: columns pair, n, best."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _aligner.cache_clear()  # this worker may have aligned texts before, and still hold their tokens
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch["links"]), "<i8"), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": n})

    pairs = (aligned.select("alignment.links").mapInPandas(counted, "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")))
    pairs = stored(pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), BATCH_BYTES)
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, pairs: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` with n_best, its links whose pair is a best one, and count_sum, the
    counts of all its links' pairs.

    The most frequent pairs, at most ``broadcast_pairs``, are looked up in a broadcast
    table; links of rarer ones are joined with their counts.
    """
    spark = aligned.sparkSession
    pairs, aligned = stored(pairs), aligned.withColumn("_row", F.monotonically_increasing_id())
    # The smallest count whose pairs, with all that have more, are few enough.
    by_count = pairs.groupBy(F.least("n", F.lit(1 << 20)).alias("n")).count().orderBy(F.desc("n"))
    least, room = None, broadcast_pairs
    for r in by_count.toLocalIterator():
        room -= r["count"]
        if room < 0:
            break
        least = r["n"]
    common = pairs.where(F.col("n") >= least if least is not None else F.lit(False))
    table = common.orderBy("pair").toPandas()
    sent = spark.sparkContext.broadcast((table["pair"].to_numpy(np.int64), table["n"].to_numpy(np.int64),
                                         table["best"].to_numpy(bool)))

    @F.pandas_udf("n_best bigint, count_sum bigint, rare array<bigint>")
    def weighed(links: pd.Series) -> pd.DataFrame:
        _aligner.cache_clear()
        keys, n, best = sent.value
        keys, n, best = np.append(keys, np.iinfo(np.int64).max), np.append(n, 0), np.append(best, False)
        out = []
        for packed in links:
            found = np.frombuffer(packed, "<i8")
            at = keys.searchsorted(found)
            known = keys[at] == found
            at = at[known]
            out.append((int(best[at].sum()), int(n[at].sum()), found[~known]))
        return pd.DataFrame(out, columns=["n_best", "count_sum", "rare"])

    found = stored(aligned.withColumn("_found", weighed.asNondeterministic()("alignment.links"))
                   .withColumn("alignment", F.col("alignment").dropFields("links")), BATCH_BYTES)
    rare = (found.select("_row", F.explode("_found.rare").alias("pair")).join(pairs, "pair")
            .groupBy("_row").agg(F.count_if("best").alias("_best"), F.sum("n").alias("_sum")))
    return found.join(rare, "_row", "left").select(
        *[c for c in aligned.columns if c != "_row"],
        (F.col("_found.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_found.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document.

    The tokenizer files are looked for in ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = load_tokenizers(spark, os.path.join(folder, BYTE_FILE), os.path.join(folder, MODEL_FILE))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = stored(align_documents(docs, tokenizers, keep_groups=False).drop("text"), BATCH_BYTES)
    return weigh_links(aligned, count_pairs(aligned)).select(
        "doc_id", *[f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")],
        "n_best", "count_sum", "alignment.groups_sha256")
