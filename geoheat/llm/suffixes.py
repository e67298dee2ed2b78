"""Removal of long byte strings that occur earlier in the corpus.

Strings of 100 bytes are grouped by identifiers made from those of their halves:
first whole runs of them that share their smallest gram, and one by one only where
runs with the same gram differ. The first string of each group is the original.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.repeats import covered, repeated_windows, same_document, with_version
from geoheat.sources.tables import read_table

WINDOW_BYTES = 100
BUCKET_BYTES = (32, 88)


def byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.uint64)


def _kept_bytes(text: Column | str, repeats: Column | str, window: int) -> Column:
    @F.pandas_udf("kept binary, n_spans long")
    def kept(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, repeats):
            if own is None or not len(own):
                out.append((text, 0))
                continue
            gone = covered(len(text), own, window)
            left = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((left, int(gone[0]) + int((np.diff(gone.view(np.int8)) > 0).sum())))
        return pd.DataFrame(out, columns=["kept", "n_spans"])

    return kept.asNondeterministic()(text, repeats)  # one evaluation for both fields


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES,
                          buckets: tuple[int, ...] = BUCKET_BYTES) -> DataFrame:
    """doc_id, n_bytes, kept (bytes) and n_spans (removed stretches) of each row of ``docs``.

    A byte goes if it lies in a string of ``window`` bytes that also starts earlier:
    in a document with a smaller doc_id, or further left in the same one. Strings are
    judged on the texts as given. A NULL text is empty. Rows equal in doc_id and text
    are one document and all come back alike.
    """
    docs = with_version(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    repeats = repeated_windows(docs, byte_symbols, window, buckets)
    joined = docs.join(repeats, same_document(docs, repeats), "left").select(
        docs["doc_id"], F.octet_length("text").cast("long").alias("n_bytes"),
        _kept_bytes(F.col("text").cast("binary"), "repeats", window).alias("found"))
    return joined.select("doc_id", "n_bytes", "found.*")


def document_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
