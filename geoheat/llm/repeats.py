"""Windows of a document that also start earlier in a corpus, found exactly.

A document is a sequence of symbols (bytes or words). Every substring has an
identifier made from those of its two halves, so equal substrings get equal
identifiers in every task and longer ones build on shorter ones. What counts as
equal in the end agrees in a second value too, worked out in another way.

Consecutive windows whose smallest gram stands in the same place form a run. A repeated
window has a repeated gram, so runs with a unique gram are done. Runs that are
equal as a whole are settled together: all but the first are repeats. Only where
different runs share a gram are the first ones cut again, by longer grams into
shorter runs and at last into single windows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.llm.tables import stored

Symbols = Callable[[bytes], np.ndarray]

_LEFT, _SHIFT, _MIX = (np.uint64(c) for c in (
    0x9E3779B97F4A7C15, 0x632BE59BD9B4E019, 0xBF58476D1CE4E5B9))
_BASE = 0xD1342543DE82EF95
_BACK = pow(_BASE, -1, 1 << 64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of what two neighbouring or overlapping substrings cover."""
    out = (left * _LEFT) ^ (right + _SHIFT)
    out *= _MIX
    out ^= out >> np.uint64(31)
    return out


def identifiers(symbols: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of all substrings of a length, by starting place.

    Substrings of length h are told apart by their first half and by the
    identifier at a later offset, which earlier steps have already made.
    """
    current, width = symbols, 1
    while width < length:
        step = min(width, length - width)
        current = _joined(current[:-step], current[step:]) if len(current) > step else current[:0]
        width += step
    return current


@functools.cache
def _first_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(1 << 16, base, np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; only those for texts of usual length are remembered."""
    known = _first_powers(base)
    return known[:n] if n <= len(known) else np.cumprod(np.full(n, base, np.uint64))


def span_names(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Names of the substrings at ``starts``, from sums of all symbols times powers.

    They share nothing with ``identifiers``: two different substrings are taken for
    one only if both 64-bit values agree by chance.
    """
    mixed = (symbols + _SHIFT) * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= _powers(_BASE, len(symbols))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(mixed, out=sums[1:])
    return _joined((sums[starts + lengths] - sums[starts]) * _powers(_BACK, len(symbols))[starts],
                   lengths.astype(np.uint64))


def runs(symbols: np.ndarray, window: int, gram: int, opened: Iterable[dict] | None = None
         ) -> tuple[np.ndarray, ...]:
    """Gram, name, first window and number of windows of each run.

    With ``opened``, only for the windows of these runs of a shorter gram, each cut anew.
    """
    if len(symbols) < window:
        return (*np.empty((2, 0), np.uint64), *np.empty((2, 0), np.int32))
    grams = identifiers(symbols, gram)
    least, width = grams, 1
    while width < window - gram + 1:
        step = min(width, window - gram + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # A run ends where a smaller gram comes into the window or its own gram leaves it.
    n = len(least)
    begins = np.ones(n + 1, bool)
    begins[1:n] = (least[1:] != least[:-1]) | (grams[:n - 1] == least[:-1])
    wanted = np.full(n, opened is None)
    for run in opened if opened is not None else ():
        end = run["start"] + run["size"]
        begins[[run["start"], end]] = wanted[run["start"]:end] = True
    edges = np.flatnonzero(begins)
    starts, sizes = edges[:-1], np.diff(edges)
    starts, sizes = starts[wanted[starts]], sizes[wanted[starts]]
    names = span_names(symbols, starts, sizes - 1 + window)
    return least[starts], names, starts.astype(np.int32), sizes.astype(np.int32)


def _rows(batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]], names: list[str]
          ) -> pa.RecordBatch:
    """One output row for each element of ``parts``, beside its document's key."""
    owner = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    columns = [np.concatenate(c) for c in zip(*parts)]
    columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
    keys = batch.select(["doc_id", "version"]).take(pa.array(owner))
    return pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, columns)],
                                      ["doc_id", "version", *names])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            yield batch.slice(first, 500)


def with_version(docs: DataFrame) -> DataFrame:
    """``docs`` with a number that tells apart texts sharing a doc_id."""
    return docs.withColumn("version", F.hash("text"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    return (left["doc_id"].eqNullSafe(right["doc_id"])) & (left["version"] == right["version"])


def repeated_windows(docs: DataFrame, symbols: Symbols, window: int, grams: Iterable[int]
                     ) -> DataFrame:
    """doc_id, version and ``repeats``: (start, size) of runs of windows that start earlier.

    ``docs`` has doc_id, version and text. ``grams`` are the ascending lengths by which
    runs are cut before single windows are. Earlier means in a document with a
    smaller doc_id (NULL comes first, equal ones are ordered by version), or
    further left in the same one. Documents without repeats are left out, and
    rows equal in doc_id and text count as one document.
    """
    docs = docs.select("doc_id", "version", F.col("text").cast("binary").alias("text"))
    at = F.struct("doc_id", "version", "start")
    texts, found = docs.withColumn("opened", F.lit(None).cast("array<struct<start: int, size: int>>")), []
    for gram in (*grams, window):
        def list_runs(batches: Iterator[pa.RecordBatch], gram: int = gram) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                cut = [runs(symbols(text.as_py() or b""), window, gram, opened.as_py())
                       for text, opened in zip(batch["text"], batch["opened"])]
                yield _rows(batch, cut, ["gram", "run", "start", "size"])

        listed = texts.mapInArrow(
            list_runs, "doc_id long, version int, gram long, run long, start int, size int")
        shared = listed.groupBy("gram").count().where("count > 1").select("gram")
        if not found:  # from a table, the join can split a gram with very many runs
            shared = stored(shared)
        shared = stored(listed.join(shared, "gram", "left_semi"))
        first = stored(shared.groupBy("gram", "run").agg(
            F.min(at).alias("first"), F.first("size").alias("size")))
        found.append(shared.join(first.drop("size"), ["gram", "run"]).where(at != F.col("first"))
                     .select("doc_id", "version", "start", "size"))
        branching = first.groupBy("gram").count().where("count > 1").select("gram")
        opened = (first.join(branching, "gram", "left_semi").select("first.*", "size")
                  .groupBy("doc_id", "version")
                  .agg(F.collect_list(F.struct("start", "size")).alias("opened")))
        texts = (docs.join(opened, same_document(docs, opened))
                 .select(docs["doc_id"], docs["version"], "text", "opened"))
    return (functools.reduce(DataFrame.union, found).groupBy("doc_id", "version")
            .agg(F.collect_set(F.struct("start", "size")).alias("repeats")))


def covered(n: int, repeats: Iterable[dict], window: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a repeated window."""
    edges = np.zeros(n + 1, np.int32)
    for run in repeats:
        edges[run["start"]] += 1
        edges[run["start"] + run["size"] - 1 + window] -= 1
    return np.cumsum(edges[:n]) > 0
