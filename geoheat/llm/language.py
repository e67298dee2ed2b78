"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter triple is bound into one
vector by multiplying its letters' vectors, the first rotated by two places and
the second by one. The triples of a text are bundled by adding their vectors, a
language's prototype is the bundle of its labelled texts, and a text gets the
language whose prototype has the largest cosine with its own bundle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.sources.tables import read_table

DIMENSIONS = 512
SEED = 7
UNKNOWN = "und"
# Letters share this many vectors; those of one script never collide.
SYMBOLS = 4096
SLOTS = 1 << 15
# Triples whose vectors are made at a time, which bounds the memory of a long text.
TRIPLES = 1 << 12
# Texts whose triples are counted together while learning.
TEXTS = 200


@functools.cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 unless it is a letter."""
    return np.fromiter((1 + c % (SYMBOLS - 1) if chr(c).isalpha() else 0
                        for c in range(0x110000)), np.int64, 0x110000)


@functools.cache
def _letters() -> tuple[np.ndarray, ...]:
    """Letter vectors rotated by two, one and no places."""
    base = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return tuple(np.roll(base, places, axis=1) for places in (2, 1, 0))


def letter_triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter triples of a text, word edges included.

    Letters are taken in lower case; any run of other characters is one edge.
    A text without letters has none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    found = np.concatenate(([0], _symbols()[points], [0]))
    found = found[(found > 0) | (np.append(found[1:], 1) > 0)]
    if found[-1]:
        found = np.append(found, 0)
    if len(found) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique((found[:-2] * SYMBOLS + found[1:-1]) * SYMBOLS + found[2:],
                     return_counts=True)


def triple_vectors(codes: np.ndarray) -> np.ndarray:
    first, second, third = _letters()
    return (first[codes // SYMBOLS ** 2] * second[codes // SYMBOLS % SYMBOLS]
            * third[codes % SYMBOLS]).astype(np.float32)


class Bundler:
    """Bundles texts, remembering the vectors of the triples it met."""

    def __init__(self):
        self.codes = np.full(SLOTS, -1, np.int64)
        self.vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        slots = codes * 0x9E3779B1 % 0x7FFFFFFF % SLOTS
        new = self.codes[slots] != codes
        known = np.flatnonzero(~new)
        total = np.zeros(DIMENSIONS, np.float32)
        for first in range(0, len(known), TRIPLES):
            part = known[first:first + TRIPLES]
            total += counts[part].astype(np.float32) @ self.vectors[slots[part]]
        new = np.flatnonzero(new)
        for first in range(0, len(new), TRIPLES):
            at = new[first:first + TRIPLES]
            part, held = codes[at], slots[at]
            vectors = triple_vectors(part)
            total += counts[at].astype(np.float32) @ vectors
            held, which = np.unique(held, return_index=True)
            self.codes[held], self.vectors[held] = part[which], vectors[which]
        return total


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each language in ``labelled`` (lang, text).

    All rows count. Each task bundles its own texts and sends one vector per
    language, so the driver receives one row per language and dimension.
    Rows with a NULL language teach nothing.
    """
    def bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        bundler = Bundler()  # goes with the task, so that later work finds its memory free
        for lang, texts in (part for batch in batches for first in range(0, len(batch), TEXTS)
                            for part in batch[first:first + TEXTS].groupby("lang")["text"]):
            codes, counts = map(np.concatenate, zip(*map(letter_triples, texts)))
            codes, which = np.unique(codes, return_inverse=True)
            if len(codes):
                own = bundler.bundle(codes, np.bincount(which, counts))
                totals[lang] = totals.get(lang, 0) + own.astype(np.float64)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    rows = (labelled.where("lang is not null").select("lang", "text")
            .mapInPandas(bundles, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    return {lang: part.sort_values("place")["value"].to_numpy()
            for lang, part in rows.groupby("lang")}


def has_letters(text: Column | str) -> Column:
    """Whether a text has a letter; false for NULL. Only such texts have a language."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)

    return found(text)


def identify(prototypes: dict[str, np.ndarray], text: Column | str) -> Column:
    """Struct of ``lang`` and ``score``, the cosine (0 to 1) with its prototype.

    A NULL text, or one without letters, is 'und' with score 0; so is any text
    if no language was learned. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-300)
                       for n in names], np.float32)

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bundler = Bundler()
        for texts in batches:
            out = []
            for text in texts:
                codes, counts = letter_triples(text)
                if not len(codes) or not names:
                    out.append((UNKNOWN, 0.0))
                    continue
                own = bundler.bundle(codes, counts)
                cosines = matrix @ own / max(float(np.linalg.norm(own)), 1e-30)
                at = int(cosines.argmax())
                out.append((names[at], float(min(1.0, max(0.0, cosines[at])))))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return best.asNondeterministic()(text)  # one evaluation for both fields


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents that the prototypes never see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    prototypes = learn_prototypes(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        identify(prototypes, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
