"""Byte-pair encoding and decoding with a public tokenizer file.

All new words of a batch are merged together through an index of pair
occurrences: every adjacent pair of symbols maps to its positions, the ranks
that occur are applied in ascending order, and each merge updates only the
lists of the pairs it touches.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from geoheat.sources.tables import read_table

# What the tokenizer counts as white space; text never merges across it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
TOKENIZER_FILE = "word_bpe_49k.json"
# Encodings of words kept in a worker before it starts afresh.
REMEMBERED_WORDS = 300_000
# Words of the texts that are encoded together.
BLOCK_WORDS = 500_000


class Merges:
    """The merge rules of a vocabulary, looked up for many pairs at once.

    ``rules`` lists (left symbol, right symbol, symbol they become) by rank. A
    symbol is made before any rule uses it, as in every trained vocabulary.
    """

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = rules
        left, right, _ = np.array(rules, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self.ranks = keys.argsort(kind="stable")
        self.keys = keys[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 for pairs that never merge."""
        if not len(self.keys):
            return np.full(len(left), -1)
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after every merge, and how many each word has.

        ``starts`` holds the first place of each word; no word is empty.
        """
        if not len(starts):
            return symbols, starts
        n = len(symbols)
        symbols = np.append(symbols, -1)  # place n stands for a word's edge
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[starts[1:] - 1] = after[n - 1:] = n
        before[starts] = n
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            """Add the pairs that begin at ``places`` to the lists of their ranks."""
            ranks = self.rank(symbols[places], symbols[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            order = ranks.argsort(kind="stable")
            places, ranks = places[order], ranks[order]
            edges = np.flatnonzero(np.diff(ranks, prepend=-1))
            ends = [*edges[1:].tolist(), len(ranks)]
            for rank, first, end in zip(ranks[edges].tolist(), edges.tolist(), ends):
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(places[first:end])

        enter(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            left, right, becomes = self.rules[rank]
            places = where.pop(rank)
            places = np.unique(np.concatenate(places)) if len(places) > 1 else places[0]
            # Earlier merges may have taken one of the two symbols.
            places = places[(symbols[places] == left) & (symbols[after[places]] == right)]
            if left == right and len(places) > 1:  # in a run such as "aaa" the first pair wins
                taken, kept = -1, []
                for place in places.tolist():
                    if place != taken:
                        kept.append(place)
                        taken = after[place]
                places = np.array(kept)
            gone = after[places]
            symbols[places], symbols[gone] = becomes, -1
            after[places] = after[gone]
            before[after[places]] = places
            touched = np.concatenate((before[places], places))
            touched = touched[touched < n]
            enter(touched[after[touched] < n])
        kept = symbols[:n] >= 0
        return symbols[:n][kept], np.add.reduceat(kept, starts, dtype=np.int64)


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Codec:
    """Encodes and decodes texts in one worker, remembering the words it met."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        vocabulary = dict(spec["model"]["vocab"])
        self.merges = Merges([(vocabulary[a], vocabulary[b], vocabulary[a + b])
                              for a, b in spec["model"]["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Symbols of single bytes: inside a word, and as its last one. The vocabulary
        # writes a printable Latin-1 byte as its character, the others from U+0100 on.
        end = spec["model"]["end_of_word_suffix"] or ""
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = [chr(b if b in shown else next(others)) for b in range(256)]
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + end] for c in letters])
        rules = Tokenizer.from_str(definition)
        self.normalise = rules.normalizer.normalize_str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.chunks = regex.compile(f"[^{SPACE}]+").findall
        # In Latin-1 the library's rules amount to lower case and this pattern.
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in "LN":
            pattern = pattern.replace(f"\\p{{{kind}}}", "".join(
                c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind))
        # Python's own \s also takes U+001C to U+001F for white space.
        self.latin_words = re.compile(pattern.replace(r"\s", SPACE)).findall
        names = "|".join(map(regex.escape, self.special))
        self.specials = regex.compile(f"({names})").split if names else lambda text: [text]
        self.words: dict[str, bytes] = {}
        self.known: dict[str, list[str]] = {}

    def parts(self, text: str) -> list[str]:
        """Words of a text, in the tokenizer's spelling, and special tokens named in it."""
        if _is_latin(text) and not any(name in text for name in self.special):
            return self.latin_words(text.lower())
        out = []
        for chunk in self.chunks(text):
            if chunk not in self.known:
                own = []
                for piece in self.specials(chunk):
                    if piece in self.special:
                        own.append(piece)
                    elif piece:
                        piece = self.normalise(piece)
                        own += [piece[a:b] for _, (a, b) in self.split(piece)]
                self.known[chunk] = own
            out += self.known[chunk]
        return out

    def learn(self, words: list[str]) -> None:
        """Encode words that are new."""
        spelled = [word.encode() for word in words]
        points = np.frombuffer(b"".join(spelled), np.uint8)
        ends = np.cumsum([*map(len, spelled)], dtype=np.int64)
        symbols = self.inner[points]
        symbols[ends - 1] = self.last[points[ends - 1]]
        ids, counts = self.merges.merge(symbols, np.append(0, ends)[:-1])
        packed, at = ids.astype("<u4").tobytes(), 0
        for word, count in zip(words, counts.tolist()):
            self.words[word] = packed[at:at + 4 * count]
            at += 4 * count

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        out: list[bytes] = []
        block: list[list[str]] = []
        n = 0
        for text in texts:
            block.append(self.parts(text or ""))
            n += len(block[-1])
            if n > BLOCK_WORDS:
                out += self.pack(block)
                block, n = [], 0
        return out + self.pack(block)

    def pack(self, block: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as words."""
        if len(self.known) + len(self.words) > REMEMBERED_WORDS:
            self.known.clear()
            self.words.clear()
        for name, i in self.special.items():
            self.words[name] = i.to_bytes(4, "little")
        self.learn([*set().union(*block) - self.words.keys()])
        return [b"".join(map(self.words.__getitem__, words)) for words in block]


def token_names(definition: str) -> list[str]:
    """Tokens by id, special ones included."""
    spec = json.loads(definition)
    names = {i: t for t, i in spec["model"]["vocab"].items()}
    names |= {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def unpack(names: list[str], ids: bytes | None) -> str:
    """Text of packed ids."""
    return " ".join(map(names.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def _codec(definition: str) -> Codec:
    return Codec(definition)


@functools.lru_cache(maxsize=1)
def _token_names(definition: str) -> list[str]:
    return token_names(definition)


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB whatever the corpus) to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(tokenizer: Broadcast, text: Column | str) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.

    A NULL or blank text has no tokens. The names of special tokens in a text
    become those tokens.
    """
    @F.pandas_udf(BinaryType())
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series(_codec(tokenizer.value).encode(texts), dtype=object)

    # Several columns use the ids; the mark keeps Spark from encoding for each.
    return packed.asNondeterministic()(text)


def decode(tokenizer: Broadcast, ids: Column | str) -> Column:
    """Text of packed token ids: the tokens joined by spaces, special ones included."""
    @F.pandas_udf(StringType())
    def text(packed: pd.Series) -> pd.Series:
        names = _token_names(tokenizer.value)
        return pd.Series([unpack(names, ids) for ids in packed], dtype=object)

    return text(ids)


def encode_and_decode(tokenizer: Broadcast, text: Column | str) -> Column:
    """Struct of ``ids`` as by ``encode`` and ``text`` as by ``decode``.

    Both steps run in the same worker process: two would each hold a vocabulary
    and a copy of the batch.
    """
    @F.pandas_udf("ids binary, text string")
    def both(texts: pd.Series) -> pd.DataFrame:
        packed = _codec(tokenizer.value).encode(texts)
        names = _token_names(tokenizer.value)
        return pd.DataFrame({"ids": packed, "text": [unpack(names, ids) for ids in packed]},
                            dtype=object)

    return both.asNondeterministic()(text)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``decoded_text`` added or replaced.

    Every row comes back once, repeated rows and NULL identifiers included; an
    empty table gives an empty one.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    return docs.withColumn("token_ids", encode_and_decode(tokenizer, docs["text"])).withColumns({
        "decoded_text": F.col("token_ids.text"), "token_ids": F.col("token_ids.ids")})


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, as a count and digests of the ids and the decoded text.

    The tokenizer file is looked for in ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, path).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
