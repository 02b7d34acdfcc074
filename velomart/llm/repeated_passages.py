"""Removing passages that occur earlier in the corpus.

A window is a run of consecutive words of one document. Every word covered by a window whose word
sequence also starts earlier (in a document with a smaller id, or further up in the same one) is removed.

Counting all windows would shuffle many times the input. Instead, each window is represented by its
anchor, the phrase inside it with the smallest hash; equal windows have equal anchors, and neighbouring
windows mostly share one. First the anchors are counted. Then only windows whose anchor occurs more than
once are compared, and of each distinct one the first occurrence is kept. Which anchors recur reaches the
tasks as a bitmap that grows with their number: an anchor set there by chance adds windows to compare, and
changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.bitmaps import hash_bits, may_hold
from velomart.llm.stages import stored
from velomart.llm.words import Slice, run_hashes, text_slices, word_hashes
from velomart.sources.tables import read_table

WINDOW_WORDS = 20
PHRASE_WORDS = 8
# Anchors or windows that a task holds before it sends the distinct ones on.
FLUSH = 1_000_000


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values, span = pick(values[:-span], values[span:]), span * 2
    rest = size - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(part: Slice, size: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, hashes of all phrases, and the anchor of the window at each word (0 if it leaves its text)."""
    hashes = word_hashes(part)
    anchors = np.zeros(len(hashes), np.uint64)
    phrases = run_hashes(hashes, phrase)
    if len(hashes) >= size:
        last = np.repeat(part.bounds[1:], np.diff(part.bounds))[: len(hashes) - size + 1]
        inside = np.arange(len(last)) + size <= last
        anchors[: len(last)] = np.where(inside, _sliding(phrases, size - phrase + 1, np.minimum), 0)
    return hashes, phrases, anchors


def _distinct_counts(held: list[np.ndarray]) -> pa.RecordBatch:
    found, times = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["anchor", "n"])


def _anchors(size: int, phrase: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, reach = [], 0, size - phrase
        for batch in batches:
            for part in text_slices(batch.column(0)):
                _, phrases, chosen = _windows(part, size, phrase)
                if not len(phrases):
                    continue
                # A phrase is an anchor where it equals the largest anchor of the windows around it.
                around = np.concatenate((np.zeros(reach, np.uint64), chosen[: len(phrases)]))
                held.append(phrases[(phrases == _sliding(around, reach + 1, np.maximum))])
                count += len(held[-1])
                if count >= FLUSH:
                    yield _distinct_counts(held)
                    held, count = [], 0
        if held:
            yield _distinct_counts(held)

    return anchors


def _marked(anchors: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which windows have an anchor in the bitmap."""
    return (anchors != 0) & may_hold(bitmap, anchors)


def _first_of_each(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The row with the smallest (id, place) of each distinct window."""
    order = np.lexsort(columns[::-1])
    window = columns[0][order]
    first = np.ones(len(window), bool)
    first[1:] = window[1:] != window[:-1]
    return [c[order[first]] for c in columns]


def _candidates(shared, size: int, phrase: int):
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def distinct() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _first_of_each([np.concatenate(c) for c in zip(*held)])], ["window", "id", "place"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1)):
                hashes, _, anchors = _windows(part, size, phrase)
                at = np.flatnonzero(_marked(anchors, shared.value))
                row = np.searchsorted(part.bounds, at, side="right") - 1
                held.append((run_hashes(hashes, size)[at].view(np.int64), ids[part.first + row], (at - part.bounds[row]).astype(np.int32)))
                count += len(at)
                if count >= FLUSH:
                    yield distinct()
                    held, count = [], 0
        if count:
            yield distinct()

    return candidates


def _firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First occurrences among all windows of a partition, which holds every occurrence of its windows."""
    found = None
    held, count = [], 0
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        count += batch.num_rows
        if count > 2 * FLUSH:
            found = _first_of_each([np.concatenate(c) for c in zip(*held, *([found] if found else []))])
            held, count = [], 0
    if held or found:
        _, ids, places = _first_of_each([np.concatenate(c) for c in zip(*held, *([found] if found else []))])
        for a in range(0, len(ids), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(ids[a : a + 100_000]), pa.array(places[a : a + 100_000])], ["id", "place"])


def _kept_texts(part: Slice, kept: np.ndarray) -> list[bytes]:
    """The kept words of each row, joined by single spaces."""
    word = np.flatnonzero(kept)
    row = np.searchsorted(part.bounds, word, side="right") - 1
    joined = np.append(row[1:] == row[:-1], False) if len(row) else np.zeros(0, bool)  # another kept word follows in the row
    data = np.append(part.data, np.uint8(0x20))
    data[part.ends[word[joined]]] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    edges[part.starts[word]] += 1
    np.subtract.at(edges, part.ends[word] + joined, 1)
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    ends = np.concatenate(([0], np.cumsum(inside)))[part.offsets]
    flat = data[inside].tobytes()
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _removed(shared, size: int, phrase: int, digest: bool):
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stays = batch.column("places")
            for part in text_slices(batch.column("text")):
                _, _, anchors = _windows(part, size, phrase)
                repeated = _marked(anchors, shared.value)
                own = stays.slice(part.first, part.rows)
                places, counts = own.flatten().to_numpy(), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                repeated[places + np.repeat(part.bounds[:-1], counts)] = False
                cover = np.zeros(len(repeated) + size + 1, np.int64)
                at = np.flatnonzero(repeated)
                cover[at] += 1
                cover[at + size] -= 1
                gone = np.cumsum(cover)[: len(repeated)] > 0
                total = np.concatenate(([0], np.cumsum(gone)))[part.bounds]
                texts = _kept_texts(part, ~gone)
                last = pa.array([hashlib.sha256(t).hexdigest() for t in texts] if digest else texts, pa.string())
                columns = [batch.column("id").slice(part.first, part.rows), pa.array(np.diff(part.bounds)), pa.array(np.diff(total)), last]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    return removed


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS, digest: bool = False
) -> DataFrame:
    """One row per input row: ``id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    space, or with ``digest`` the SHA-256 of that in hexadecimal.

    Words are compared as they are written. Null, empty and short texts lose nothing. Ids must be integers,
    and null ids count as the smallest of all; rows that repeat an id and text are one document, and each keeps
    what the document keeps. An empty table gives an empty result; other columns are ignored.
    """
    phrase = min(PHRASE_WORDS, window_words)
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    anchors = rows.select("text").mapInArrow(_anchors(window_words, phrase), "anchor long, n long")
    recurring = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    shared = context.broadcast(hash_bits(stored(recurring.select("anchor"), "repeated_passages"), "anchor"))

    found = rows.select("key", "text").mapInArrow(_candidates(shared, window_words, phrase), "window long, id long, place int")
    firsts = found.repartition("window").mapInArrow(_firsts, "id long, place int")
    stays = firsts.groupBy("id").agg(F.collect_list("place").alias("places")).withColumnRenamed("id", "key")
    stays = stored(stays, "repeated_passages")
    kind = dict(docs.dtypes)[id_col]
    joined = rows.join(stays, "key", "left").select("id", "text", "places")
    return joined.mapInArrow(_removed(shared, window_words, phrase, digest), f"id {kind}, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more that occur earlier."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"), digest=True)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("kept").alias("kept_sha256"))
