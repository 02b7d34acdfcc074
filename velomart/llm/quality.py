"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector; a pair of features interacts by the product of their
vectors. The sum over all pairs is half of (square of the sum minus sum of the squares), so scoring
takes linear time. Features of a text are its distinct words, hashed, and one bin for each statistic of
its structure (length, repetition, letter case, digits, symbols, lines) and each metadata column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.stages import bound_batches
from velomart.llm.words import Slice, shingle_sets, text_slices
from velomart.sources.tables import read_table

WORD_CELLS = 1 << 16
BINS = 64
STATISTICS = 10
FACTORS = 8
# Most labelled rows that training reads; the rows are chosen by a hash of their id.
TRAINING_ROWS = 8_000
ACCEPT = 0.7

# Classes of bytes: upper-case, lower-case, digit, symbol, line end, part of a character beyond ASCII.
_KINDS = np.zeros((256, 6), bool)
_KINDS[65:91, 0] = _KINDS[97:123, 1] = _KINDS[48:58, 2] = _KINDS[10, 4] = _KINDS[128:, 5] = True
_KINDS[33:127, 3] = ~_KINDS[33:127, :3].any(axis=1)


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.minimum(part / np.maximum(whole, 1), 1) * (BINS - 1)


def _structure(words: Slice, distinct: np.ndarray) -> np.ndarray:
    """One bin (0 to BINS - 1) of each statistic for each row of a slice."""
    size, count = np.diff(words.offsets), np.diff(words.bounds)
    kinds = np.zeros((words.rows, _KINDS.shape[1]))
    for k in range(_KINDS.shape[1]):
        hits = np.flatnonzero(_KINDS[words.data, k])
        kinds[:, k] = np.diff(np.searchsorted(hits, words.offsets))
    upper, lower, digits, symbols, lines, wide = kinds.T
    columns = [
        4 * np.log2(count + 1),
        _share(distinct, count),
        _share(upper, upper + lower),
        _share(digits, size),
        _share(symbols, size),
        _share(symbols, count),
        _share(wide, size),
        4 * np.log2(size / np.maximum(count, 1) + 1),
        4 * np.log2(lines + 1),
        4 * np.log2(count / (lines + 1) + 1),
    ]
    return np.minimum(np.stack(columns, axis=1), BINS - 1).astype(np.int64)


def features(batch: pa.RecordBatch) -> Iterator[tuple[Slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: the slice, word cells of all its rows with their bounds, and the other features (rows x columns).

    The column ``text`` holds the texts; columns from the third on are metadata numbers.
    """
    for part in text_slices(batch.column("text")):
        hashes, bounds = shingle_sets(part, 1)
        rest = [_structure(part, np.diff(bounds))]
        for column in batch.columns[2:]:
            value = column.slice(part.first, part.rows).cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            bin_ = np.clip(2 * np.log2(np.abs(np.nan_to_num(value, posinf=2.0**30, neginf=0)) + 1), 0, BINS - 2)
            rest.append(np.where(np.isnan(value), BINS - 1, bin_).astype(np.int64)[:, None])
        rest = np.concatenate(rest, axis=1)
        yield part, (hashes % np.uint64(WORD_CELLS)).astype(np.int64), bounds, rest + WORD_CELLS + BINS * np.arange(rest.shape[1])


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out


def margins(model: Model, cells: np.ndarray, bounds: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each row, the scale of its words and its vector sum. Words count together as one feature of length 1."""
    scale = (1 / np.sqrt(np.maximum(np.diff(bounds), 1))).astype(np.float32)
    vectors, others = model.vectors[cells], model.vectors[rest]
    total = _row_sums(vectors, bounds) * scale[:, None] + others.sum(axis=1)
    squares = _row_sums((vectors**2).sum(axis=1), bounds) * scale**2 + (others**2).sum(axis=(1, 2))
    linear = _row_sums(model.weights[cells], bounds) * scale + model.weights[rest].sum(axis=1)
    return model.bias + linear + 0.5 * ((total**2).sum(axis=1) - squares), scale, total


def probabilities(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(rows: Sequence[np.ndarray], rest: np.ndarray, labels: np.ndarray, steps: int = 1200, batch: int = 32, rate: float = 0.1) -> Model:
    """Fit by AdaGrad on the logistic loss. ``rows`` holds the word cells of each text, ``rest`` its other features."""
    rng = np.random.default_rng(5)
    size = WORD_CELLS + BINS * rest.shape[1]
    weights, vectors = np.zeros(size, np.float32), rng.normal(0, 0.01, (size, FACTORS)).astype(np.float32)
    weight_steps, vector_steps = np.full(size, 1e-2, np.float32), np.full((size, FACTORS), 1e-2, np.float32)
    mean = np.clip(labels.mean(), 0.01, 0.99)
    bias = float(np.log(mean / (1 - mean)))
    for _ in range(-(-steps * batch // len(rows))):
        order = rng.permutation(len(rows))
        for chosen in np.split(order, range(batch, len(order), batch)):
            cells = np.concatenate([rows[i] for i in chosen])
            bounds = np.concatenate(([0], np.cumsum([len(rows[i]) for i in chosen])))
            margin, scale, total = margins(Model(bias, weights, vectors), cells, bounds, rest[chosen])
            error = ((probabilities(margin) - labels[chosen]) / len(chosen)).astype(np.float32)
            owner = np.concatenate((np.repeat(np.arange(len(chosen)), np.diff(bounds)), np.repeat(np.arange(len(chosen)), rest.shape[1])))
            used = np.concatenate((cells, rest[chosen].ravel()))
            x = np.concatenate((scale[owner[: len(cells)]], np.ones(len(used) - len(cells), np.float32)))
            touched, place = np.unique(used, return_inverse=True)
            slope = error[owner] * x
            step = np.bincount(place, slope) + 1e-5 * weights[touched]
            weight_steps[touched] += step**2
            weights[touched] -= rate * step / np.sqrt(weight_steps[touched])
            slopes = slope[:, None] * (total[owner] - vectors[used] * x[:, None])
            step = np.stack([np.bincount(place, slopes[:, f]) for f in range(FACTORS)], axis=1) + 1e-4 * vectors[touched]
            vector_steps[touched] += step**2
            vectors[touched] -= rate * step / np.sqrt(vector_steps[touched])
            bias -= rate * float(error.sum())
    return Model(bias, weights, vectors)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The label comes first and the text second, as scoring has the id first.
        for part, cells, bounds, rest in features(batch):
            label = batch.column(0).slice(part.first, part.rows)
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cells, pa.int32()))]
            lists.append(pa.ListArray.from_arrays(np.arange(0, rest.size + 1, rest.shape[1], dtype=np.int32), pa.array(rest.ravel(), pa.int32())))
            yield pa.RecordBatch.from_arrays([label, *lists], ["label", "cells", "rest"])


def _columns(first: str, text_col: str, metadata: Sequence[str]) -> list[Column]:
    return [F.col(first), F.col(text_col).alias("text"), *(F.col(c).cast("double").alias(f"meta{i}") for i, c in enumerate(metadata))]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_rows: int = TRAINING_ROWS,
) -> Model:
    """Fit on at most ``max_rows`` labelled rows (0 or 1), chosen by a hash of their id. Null labels are left
    out. Without any labelled row every score is even odds."""
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    rows = docs.join(F.broadcast(chosen), id_col).select(*_columns("_label", text_col, metadata))
    bound_batches(docs.sparkSession)
    found = rows.mapInArrow(_extract, "label int, cells array<int>, rest array<int>").toArrow()
    width = STATISTICS + len(metadata)
    if not found.num_rows:
        size = WORD_CELLS + BINS * width
        return Model(0.0, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32))
    cells = found["cells"].combine_chunks()
    flat, bounds = cells.flatten().to_numpy(), cells.offsets.to_numpy()
    texts = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    rest = found["rest"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    # A fixed order, however the rows were spread over tasks.
    order = sorted(range(len(texts)), key=lambda i: (rest[i].tobytes(), len(texts[i]), texts[i][:8].tobytes()))
    return fit([texts[i] for i in order], rest[order], found["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", metadata: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``id`` and ``score``, the probability of label 1.

    Null and empty texts are scored by their statistics; a null metadata value has a bin of its own;
    rows that repeat are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells, bounds, rest in features(batch):
                found = probabilities(margins(shared.value, cells, bounds, rest)[0])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(found.astype(np.float64))], ["id", "score"])

    rows = docs.select(*_columns(id_col, text_col, metadata))
    kind = dict(rows.dtypes)[id_col]
    bound_batches(docs.sparkSession)
    return rows.mapInArrow(score, f"id {kind}, score double")


def accept_quality(docs: DataFrame, model: Model, text_col: str = "text", metadata: Sequence[str] = (), threshold: float = ACCEPT) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score reaches ``threshold``. Nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [batch.column("_first"), *(batch.column(c) for c in ("_text", *(f"_meta{i}" for i in range(len(metadata)))))]
            read = pa.RecordBatch.from_arrays(named, ["first", "text", *(f"meta{i}" for i in range(len(metadata)))])
            scores = [probabilities(margins(shared.value, *rest)[0]) for _, *rest in features(read)]
            if scores:
                yield batch.select(range(width)).filter(pa.array(np.concatenate(scores) >= threshold))

    width = len(docs.columns)
    read = [F.lit(0).alias("_first"), F.col(text_col).alias("_text"), *(F.col(c).cast("double").alias(f"_meta{i}") for i, c in enumerate(metadata))]
    bound_batches(docs.sparkSession)
    return docs.select("*", *read).mapInArrow(accept, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: a quarter of all, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = train_quality(docs, labels, metadata=["n_chars"])
    scored = score_quality(docs, model, metadata=["n_chars"])
    return scored.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
