"""Removal of repeated passages of words.

Windows of 20 words are grouped by identifiers made from those of their halves:
first whole runs of windows that share their smallest gram of six words, and one by
one only where runs with the same gram differ. The coordinates of each run in its
documents then tell the first occurrence from the repeats.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.repeats import covered, repeated_windows, with_version
from geoheat.sources.tables import read_table

WINDOW_WORDS = 20
PATH_WORDS = (6,)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_symbols(text: bytes) -> np.ndarray:
    return np.array([*map(xxhash.xxh3_64_intdigest, text.split())], np.uint64)


def _kept_text(text: Column | str, repeats: Column | str, window: int) -> Column:
    @F.pandas_udf("kept string, n_words long, n_removed long")
    def kept(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, repeats):
            if own is None or not len(own):
                out.append((text, len((text or "").encode().split()), 0))
                continue
            text = text.encode()
            starts = [m.start() for m in _WORD.finditer(text)]
            gone = covered(len(starts), own, window)
            # A removed word goes with the white space after it.
            changes = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0)).tolist()
            cuts = [0, *((starts + [len(text)])[c] for c in changes), len(text)]
            left = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            out.append((left.decode(), len(starts), int(gone.sum())))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    return kept.asNondeterministic()(text, repeats)  # one evaluation for all fields


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS,
                             paths: tuple[int, ...] = PATH_WORDS) -> DataFrame:
    """``docs`` with ``passages``: kept (text), n_words and n_removed.

    A word goes if it lies in a window of ``window`` words that also starts earlier:
    in a document with a smaller doc_id, or further left in the same one. Windows are
    judged on the texts as given. Text without repeats stays as it is; a NULL text
    stays NULL and has no words. Rows equal in doc_id and text are one document and
    all come back alike. A column named passages is replaced.
    """
    repeats = repeated_windows(with_version(docs.select("doc_id", "text")), word_symbols, window, paths)
    same = docs["doc_id"].eqNullSafe(repeats["doc_id"]) & (F.hash(docs["text"]) == repeats["version"])
    own = [docs[c] for c in docs.columns if c.lower() != "passages"]
    return docs.join(repeats, same, "left").select(
        *own, _kept_text(docs["text"], repeats["repeats"], window).alias("passages"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the remaining words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    words = F.array_join(F.array_remove(F.split("passages.kept", r"[\x20\x09-\x0D]+"), ""), " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "passages.n_words", "passages.n_removed",
        F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))
