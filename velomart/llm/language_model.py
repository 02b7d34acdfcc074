"""Scoring documents by cross-entropy difference between a target and a background language model.

Both are bigram models mixed with unigrams over the same vocabulary, which is every word of the corpus: the
background is counted over all documents, the target over the wanted ones. A document's score is its mean
loss per word under the target model minus that under the background model, so low scores read like the
target.

Each document is scored by models without its own words; else a wanted document would look good just because
it was counted. Its words are simply taken off the counts, so both models use the whole rest of the corpus.

The models grow with the corpus, so no task holds them. A hash deals the texts to chunks of a few megabytes. Each
chunk lists its distinct words and pairs once, sorted by hash, and sends every range of hashes to the task that
adds up that range. The totals come back in the same order, so a chunk gets just the counts that its own texts
need. As a chunk names a word only once, frequent words make no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.bitmaps import with_listed
from velomart.llm.stages import stored
from velomart.llm.words import Slice, mix64, run_hashes, sums_by_row, text_slices, word_hashes
from velomart.sources.tables import read_table

# Mean size of a chunk's texts.
CHUNK_BYTES = 4 << 20
# Shares of a word's chance that follow from the word before it, from the word alone, and from being any word.
PAIR_WEIGHT, WORD_WEIGHT, ANY_WEIGHT = 0.6, 0.39, 0.01


class Models(NamedTuple):
    """``keys`` are sorted; ``counts`` and ``totals``, the number of all words, have the rows target and background."""

    keys: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    distinct: int


def _keys(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word, an even hash of 63 bits, and one for it with the word before, which is odd; -1 for the first
    word of a text."""
    hashes = word_hashes(part)
    pairs = np.full(len(hashes), -1, np.int64)
    pairs[1:] = (run_hashes(hashes, 2) >> np.uint64(1)).view(np.int64) | 1
    pairs[part.bounds[:-1][np.diff(part.bounds) > 0]] = -1
    return (hashes >> np.uint64(2)).view(np.int64) << 1, pairs


def _packed(values: np.ndarray) -> bytes:
    """Compressed long integers, with all first bytes first, then all second bytes and so on."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _slices(docs: pa.Table) -> Iterator[tuple[pa.RecordBatch, Slice]]:
    """The slices of a chunk, each with the rows that it covers."""
    for batch in docs.to_batches():
        for part in text_slices(batch.column("text"), lower=True):
            yield batch.slice(part.first, part.rows), part


def _counts(ranges: int):
    """A row for each range of the keys of a chunk: the sorted keys, and how often wanted texts and all texts have them."""

    def counts(docs: pa.Table) -> pa.Table:
        held = [np.zeros(0, np.uint64)]
        for rows, part in _slices(docs):
            own = np.repeat(rows.column("wanted").to_numpy(zero_copy_only=False).astype(np.uint64), np.diff(part.bounds))
            words, pairs = _keys(part)
            # The last bit tells wanted texts.
            held += [words.view(np.uint64) * np.uint64(2) + own, (pairs.view(np.uint64) * np.uint64(2) + own)[pairs >= 0]]
        found, times = np.unique(np.concatenate(held), return_counts=True)
        keys = (found >> np.uint64(1)).view(np.int64)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        running = np.cumsum([np.append(0, times), np.append(0, times * (found & np.uint64(1)).view(np.int64))], axis=1)
        n, target = np.diff(running[:, np.append(first, len(keys))], axis=1)
        keys = keys[first]
        owner = _range(keys, ranges)
        edges = np.flatnonzero(np.diff(owner, prepend=-1))
        spans = list(zip(edges, np.append(edges[1:], len(keys))))
        packed = [[_packed(np.diff(keys[a:b], prepend=0)) for a, b in spans], *([_packed(c[a:b]) for a, b in spans] for c in (target, n))]
        chunk = pa.array([docs["chunk"][0].as_py()] * len(spans), pa.int64())
        return pa.table([chunk, pa.array(owner[edges]), *(pa.array(c, pa.binary()) for c in packed)], ["chunk", "range", "keys", "target", "n"])

    return counts


def _range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of equal ranges of all keys each is in."""
    return (keys >> 32) * ranges >> 31


def _add_up(table: pa.Table) -> pa.Table:
    """Totals over all chunks of the keys in one range, in the order in which each chunk named them."""
    keys = [np.cumsum(_unpacked(k)) for k in table["keys"].to_pylist()]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    columns, sums = [table["chunk"], table["range"]], []
    for name in ("target", "n"):
        values = np.concatenate([_unpacked(v) for v in table[name].to_pylist()])
        sums.append(np.bincount(place, values, len(found)).astype(np.int64))
        columns.append(pa.array([_packed(v) for v in np.split(sums[-1][place], ends)]))
    word = found & 1 == 0
    once = np.arange(len(keys)) == 0  # what holds for the range as a whole stands in its first row
    columns += [pa.array(once * int(x)) for x in (word.sum(), sums[0][word].sum(), sums[1][word].sum())]
    return pa.table(columns, ["chunk", "range", "target", "n", "distinct", "target_words", "words"])


def losses(models: Models, part: Slice, wanted: np.ndarray) -> np.ndarray:
    """Summed loss in nats of each row (columns: target, background) under models without that row."""
    sizes = np.diff(part.bounds)
    row = np.repeat(np.arange(part.rows), sizes)
    own = np.stack((wanted, np.ones(part.rows))).astype(np.float64)  # how much of a row each model has counted

    def elsewhere(keys: np.ndarray) -> np.ndarray:
        _, which, times = np.unique(mix64(keys.view(np.uint64) + mix64(row.astype(np.uint64))), return_inverse=True, return_counts=True)
        return models.counts[:, np.searchsorted(models.keys, keys)] - times[which] * own[:, row]

    words, pairs = _keys(part)
    alone, after = elsewhere(words), np.zeros((2, len(words)))
    follows = pairs >= 0
    after[:, follows] = elsewhere(pairs)[:, follows]
    before = np.ones_like(alone)
    before[:, 1:] = np.maximum(alone[:, :-1], 1)
    totals = np.maximum(models.totals[:, None] - sizes * own, 1)[:, row]
    loss = -np.log(PAIR_WEIGHT * after / before + WORD_WEIGHT * alone / totals + ANY_WEIGHT / max(models.distinct, 1))
    return np.stack([sums_by_row(one, part.bounds) for one in loss], axis=1)


def _scores(totals: np.ndarray, distinct: int, schema: pa.Schema):
    def scores(docs: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("range")
        target, n = (np.concatenate([np.zeros(0, np.int64), *map(_unpacked, found[c].to_pylist())]) for c in ("target", "n"))
        texts = list(_slices(docs))
        keys = np.unique(np.concatenate([np.zeros(0, np.int64), *(k for _, part in texts for k in _keys(part))]))
        models = Models(keys[keys >= 0], np.stack((target, n)), totals, distinct)
        done = []
        for rows, part in texts:
            counts = np.diff(part.bounds)
            none = counts == 0
            wanted = rows.column("wanted").to_numpy(zero_copy_only=False)
            total = losses(models, part, wanted) if len(part.starts) else np.zeros((part.rows, 2))
            mean = total / np.maximum(counts, 1)[:, None]
            values = [pa.array(x, mask=none) for x in (mean[:, 0], mean[:, 1], mean[:, 0] - mean[:, 1])]
            done.append(pa.RecordBatch.from_arrays([rows.column("id"), pa.array(counts), *values], schema=schema))
        return pa.Table.from_batches(done, schema)

    return scores


def score_documents(docs: DataFrame, wanted: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per input row: ``id``, ``n_words``, ``target_loss`` and ``background_loss`` per word, and their ``difference``.

    ``wanted`` lists the ids, integers, of the target documents; ids that repeat there count once. Texts without words
    have null losses. Rows that repeat an id or a text are documents of their own, and each sees the others' words.
    An empty table gives an empty result, and other columns are ignored. ``chunk_bytes`` bounds the memory of a task
    and changes no result.
    """
    kind = dict(docs.dtypes)[id_col]
    marked = with_listed(docs.select(id_col, text_col), id_col, wanted, "_wanted")
    marked = marked.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col("_wanted").cast("int").alias("wanted"))
    # As many ranges as chunks, so that adding up a range takes about as much memory as a chunk.
    chunks = (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // chunk_bytes + 1
    # Texts come to the same chunk each time they are read. Empty ones have no counts to meet and may go anywhere.
    spread = F.when(F.octet_length("text") > 0, F.xxhash64("id", "text")).otherwise(F.xxhash64(F.monotonically_increasing_id()))
    rows = marked.withColumn("chunk", F.pmod(spread, F.lit(chunks)))
    counts = rows.groupBy("chunk").applyInArrow(_counts(chunks), "chunk long, range long, keys binary, target binary, n binary")
    schema = "chunk long, range long, target binary, n binary, distinct long, target_words long, words long"
    totals = stored(counts.groupBy("range").applyInArrow(_add_up, schema), "language_model")
    sums = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "target_words", "words"))).first()

    fields = [("id", pa.int64()), ("n_words", pa.int64()), *((c, pa.float64()) for c in ("target_loss", "background_loss", "difference"))]
    scores = _scores(np.array(sums[1:], np.float64), sums[0], pa.schema(fields))
    both = rows.groupBy("chunk").cogroup(totals.select("chunk", "range", "target", "n").groupBy("chunk"))
    found = both.applyInArrow(scores, "id long, n_words long, target_loss double, background_loss double, difference double")
    return found.withColumn("id", F.col("id").cast(kind))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents against those labelled good and not toxic."""
    labels = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return score_documents(read_table(spark, tables_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
