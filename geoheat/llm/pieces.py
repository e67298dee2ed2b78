"""SentencePiece encoding and decoding by merge rounds over whole batches.

All new words of a batch lie behind each other in one flat array of symbols. In
every round each word merges its best pair, found as a segmented minimum over
ranks, wherever it occurs from the left; merged symbols are then squeezed out and
finished words leave, until no pair remains.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
NEVER = np.iinfo(np.int32).max
# Encodings of words kept in a worker before it starts afresh.
REMEMBERED_WORDS = 400_000
# Words of the texts that are encoded together.
BLOCK_WORDS = 500_000
# Characters of new words that are merged together.
BLOCK_CHARACTERS = 500_000
# Rounds take as long as the longest word; longer ones are merged pair by pair.
LONG_WORD = 500


class Merges:
    """Which neighbouring symbols become which piece, and in what order.

    Pieces are ranked by score, equal scores alike. A pair merges if its joined
    text is a piece. A piece is ``steady`` if all pieces made from it rank after
    it: then all its occurrences in a word can merge in the same round, as no new
    pair could have come in between.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], size: int):
        order = {s: r for r, s in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
        self.rank_of = np.full(size, NEVER, np.int32)
        self.steady = np.ones(size, bool)
        for i, score in pieces.values():
            self.rank_of[i] = order[score]
        found = []
        for text, (i, score) in pieces.items():
            for cut in range(1, len(text)):
                left, right = pieces.get(text[:cut]), pieces.get(text[cut:])
                if left and right:
                    found.append((left[0] << 32 | right[0], i))
                    for part, part_score in (left, right):
                        self.steady[part] &= part_score > score
        found.sort()
        self.keys, self.becomes = np.array(found or [(-1, 0)], np.int64).T

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; pairs that never merge rank ``NEVER``."""
        keys = left << 32 | right
        at = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        piece = self.becomes[at]
        return np.where(self.keys[at] == keys, self.rank_of[piece], NEVER), piece

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Merge all words, none of them empty. Words are given back when they are
        finished: their numbers, their symbols one after the other, and how many
        symbols each has."""
        words = np.arange(len(lengths))  # those still in the arrays
        while len(words):
            starts = np.cumsum(lengths) - lengths
            rank = np.full(len(symbols), NEVER, np.int32)
            piece = np.zeros(len(symbols), np.int64)
            rank[:-1], piece[:-1] = self.look_up(symbols[:-1], symbols[1:])
            rank[starts + lengths - 1] = NEVER  # no pair reaches into the next word
            while True:
                best = np.minimum.reduceat(rank, starts)
                if (best == NEVER).mean() > 0.3 or not len(best):
                    break  # enough words are finished to take them out
                owner = np.repeat(np.arange(len(starts)), lengths)
                at = np.flatnonzero((rank == best[owner]) & (rank < NEVER))
                first = np.diff(owner[at], prepend=-1) != 0
                # Of pairs that share a symbol, as in "aaaa", every second one merges.
                runs = first | (np.diff(at, prepend=-2) != 1)
                place = np.arange(len(at))
                even = (place - np.maximum.accumulate(np.where(runs, place, 0))) % 2 == 0
                at = at[first | (even & self.steady[piece[at]])]
                symbols[at] = piece[at]
                stay = np.ones(len(symbols), bool)
                stay[at + 1] = False
                lengths = lengths - np.bincount(owner[at], minlength=len(lengths))
                starts = np.cumsum(lengths) - lengths
                at = at - np.arange(len(at))
                symbols, rank, piece = symbols[stay], rank[stay], piece[stay]
                near = np.concatenate((at, at[at > 0] - 1))
                near = near[near < len(symbols) - 1]
                rank[near], piece[near] = self.look_up(symbols[near], symbols[near + 1])
                rank[starts + lengths - 1] = NEVER
            finished = best == NEVER
            ready = np.repeat(finished, lengths)
            yield words[finished], symbols[ready], lengths[finished]
            symbols = symbols[~ready]
            words, lengths = words[~finished], lengths[~finished]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one long word, pair by pair from a heap."""
        symbols, n = symbols.tolist(), len(symbols)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def enter(places: list[int]) -> None:
            places = [p for p in places if p >= 0 and after[p] < n]
            left = np.array([symbols[p] for p in places], np.int64)
            right = np.array([symbols[after[p]] for p in places], np.int64)
            for p, rank, piece in zip(places, *(x.tolist() for x in self.look_up(left, right))):
                if rank < NEVER:
                    heapq.heappush(heap, (rank, p, symbols[p], symbols[after[p]], piece))

        enter([*range(n)])
        while heap:
            _, p, left, right, piece = heapq.heappop(heap)
            if symbols[p] != left or after[p] >= n or symbols[after[p]] != right:
                continue  # an earlier merge took one of the two
            gone = after[p]
            symbols[p], symbols[gone] = piece, -1
            after[p] = after[gone]
            if after[p] < n:
                before[after[p]] = p
            enter([before[p], p])
        return np.array([s for s in symbols if s >= 0], np.int64)


class Codec:
    """Encodes and decodes texts in one worker, remembering the words it met."""

    def __init__(self, model: bytes):
        import sentencepiece

        rules = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [(i, rules.id_to_piece(i)) for i in range(rules.get_piece_size())]
        special = {i for i, _ in names if rules.is_control(i) or rules.is_unknown(i)}
        self.size = len(names)
        self.begin, self.end = rules.bos_id(), rules.eos_id()
        self.bytes = {int(name[1:-1], 16): i for i, name in names if rules.is_byte(i)}
        pieces = {name: (i, rules.get_score(i)) for i, name in names
                  if i not in special and not rules.is_byte(i)}
        self.merges = Merges(pieces, self.size)
        # A character that is no piece gets a number of its own, which never merges.
        self.letters = np.arange(0x110000, dtype=np.int64) + self.size
        for name, (i, _) in pieces.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        self.spelled = [b"" if i in special else bytes([int(name[1:-1], 16)]) if rules.is_byte(i)
                        else name.replace(SPACE, " ").encode() for i, name in names]
        # Pieces have spaces at their start only, so a word ends before the next space. White
        # space that no piece holds beside other characters stands for itself.
        joined = "".join(name for name in pieces if len(name) > 1)
        alone = "".join(re.escape(c) for c in "\n\r\t" if c not in joined)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")).findall
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in pieces):
            raise ValueError("the model joins words across spaces")
        self.words: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode words that are new."""
        block: list[str] = []
        size = 0
        for word in words:
            if len(word) > LONG_WORD:
                letters = self.letters[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
                merged = self.merges.merge_long(letters)
                self.remember([word], merged, np.array([len(merged)]))
                continue
            block.append(word)
            size += len(word)
            if size > BLOCK_CHARACTERS:
                self.learn_block(block)
                block, size = [], 0
        self.learn_block(block)

    def learn_block(self, words: list[str]) -> None:
        letters = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        lengths = np.array([*map(len, words)], np.int64)
        for numbers, symbols, sizes in self.merges.merge(letters, lengths):
            self.remember([words[i] for i in numbers.tolist()], symbols, sizes)

    def remember(self, words: list[str], symbols: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the packed ids of words; characters without a piece are written as
        their bytes."""
        ends = np.cumsum(sizes)
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            spelled = [[*map(self.bytes.__getitem__, chr(s - self.size).encode())]
                       for s in symbols[unknown].tolist()]
            longer = np.zeros(len(symbols) + 1, np.int64)
            longer[unknown + 1] = [len(ids) - 1 for ids in spelled]
            ends = ends + np.cumsum(longer)[ends]
            symbols = np.repeat(symbols, longer[1:] + 1)
            symbols[symbols >= self.size] = [i for ids in spelled for i in ids]
        packed, start = symbols.astype("<u4").tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.words[word] = packed[start:end]
            start = end

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of each text between the ids that begin and end it."""
        out: list[bytes] = []
        block: list[list[str]] = []
        n = 0
        for text in texts:
            block.append(self.parts(SPACE + text.replace(" ", SPACE)) if text else [])
            n += len(block[-1])
            if n > BLOCK_WORDS:
                out += self.join(block)
                block, n = [], 0
        return out + self.join(block)

    def join(self, block: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as words."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        self.learn([*set().union(*block) - self.words.keys()])
        begin, end = (i.to_bytes(4, "little") for i in (self.begin, self.end))
        return [b"".join((begin, *map(self.words.__getitem__, words), end)) for words in block]

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids; the space put before the first word is taken away."""
        spelled = b"".join(map(self.spelled.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
        return spelled.removeprefix(b" ").decode(errors="replace")


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def load_model(spark: SparkSession, path: str) -> Broadcast:
    """Send a model file (less than a MB whatever the corpus) to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_and_decode(model: Broadcast, text: Column | str) -> Column:
    """Struct of ``ids``, packed as little-endian unsigned 32-bit integers between
    the begin and end ids, and ``text``, what they decode to."""
    @F.pandas_udf("ids binary, text string")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(model.value)
        packed = codec.encode(texts)
        return pd.DataFrame({"ids": packed, "text": [*map(codec.decode, packed)]}, dtype=object)

    # Several columns use the ids; the mark keeps Spark from encoding for each.
    return both.asNondeterministic()(text)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``piece_ids`` (packed) and ``decoded_text`` added or replaced.

    NULL and empty texts have only the begin and end ids. Every row comes back
    once, repeated rows included; an empty table gives an empty one.
    """
    model = load_model(docs.sparkSession, model_path)
    return docs.withColumn("piece_ids", encode_and_decode(model, docs["text"])).withColumns({
        "decoded_text": F.col("piece_ids.text"), "piece_ids": F.col("piece_ids.ids")})


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of every document, as a count and digests of the ids and the decoded text.

    The model file is looked for in ``tokenizer_dir``, by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, path).select(
        "doc_id",
        F.expr("length(piece_ids) div 4").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
