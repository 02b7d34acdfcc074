"""Aligning the tokens of two tokenizers over the same bytes.

Both encodings of a text are lists of token ends, sorted byte offsets. Offsets in both lists are found by
galloping: each end of the shorter list is looked for in the longer one from where its neighbour was found, in
steps that double until they pass it, then by halving the last step. Common offsets cut the text into groups of
tokens that cover the same bytes, and differences of their ranks tell how many tokens of each side a group has.

Texts are encoded once. The ids of tokens that end together are stored beside each document, counted over the
corpus by Spark, and the counts are looked up for every document: the most frequent pairs of ids in a table of
bounded size that each task holds, all others by a join.
"""

from __future__ import annotations

import gc
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.frequencies import most_frequent
from velomart.llm.stages import stored
from velomart.llm.token_files import ByteLevelEncoder
from velomart.llm.words import sums_by_row
from velomart.sources.tables import read_table

# Bytes of text that are aligned together.
BLOCK_BYTES = 1 << 19
# Every 512th end is looked for first, from the start. Then every 64th, from the one before it that was found, and so on.
STRIDES = (512, 64, 8, 1)
# Pairs of ids that a task gathers before it sends their counts on, and different ones in a row of counts.
FLUSH_PAIRS, PAIRS_PER_ROW = 2_000_000, 10_000
# Words that each encoder remembers at most, apart from those of the texts at hand.
REMEMBERED_WORDS = 200_000
# Documents whose links are looked up together.
LOOK_UP_ROWS = 500
# Pairs of ids whose counts each task holds.
COMMON_PAIRS = 500_000


class Spellings:
    """The bytes of every id of a vocabulary, side by side."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these ids, one after the other."""
        sizes = self.sizes[ids]
        shift = np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes[shift + np.arange(len(shift))]


class ByteTokenizer:
    """A byte-level BPE file of the tokenizers library. Special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.encoder = ByteLevelEncoder(path)
        self.encoder.added = []
        letters = {chr(letter): byte for byte, letter in self.encoder.letters.items()}
        names = self.encoder.tokenizer.get_vocab()
        tokens = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            tokens[i] = bytes(letters.get(c, ord(c) & 255) for c in name)
        self.spellings = Spellings(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.encoder) >= REMEMBERED_WORDS // 2:  # words met before the last time count as well
            self.encoder.older = dict(self.encoder)
            self.encoder.clear()
        return [np.frombuffer(self.encoder.encode(" " + text), self.encoder.dtype) for text in texts]


class PieceTokenizer(dict):
    """A SentencePiece model, which puts a space before the text by itself.

    Where no piece has a space after another character, pieces never reach from one word into the next. Words are
    then encoded on their own and remembered, as packed ids.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.by_word = not any("▁" in self.model.id_to_piece(i).lstrip("▁") for i in ids)
        self.spellings = Spellings([self._bytes(i) for i in ids])

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def _packed(self, texts: list[str]) -> Iterator[bytes]:
        return (array("i", ids).tobytes() for ids in self.model.encode(texts, num_threads=1))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [text.split(" ") for text in texts]
        # An empty word stands for a space too many. Such texts are encoded whole.
        whole = [not self.by_word or "" in own for own in words]
        new = list({w for own, odd in zip(words, whole) if not odd for w in own}.difference(self))
        self.update(zip(new, self._packed(new)))
        odd = self._packed([text for text, odd in zip(texts, whole) if odd])
        found = [np.frombuffer(next(odd) if o else b"".join(map(self.__getitem__, own)), np.int32) for own, o in zip(words, whole)]
        for word in new:
            if len(word) >= 64:
                del self[word]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        return found


def gallop(longer: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted value its place in the sorted ``longer``: the first one from ``start`` on that isn't smaller.

    All values advance together. Each doubles its step until it has reached its value, then halves it.
    """
    last = len(longer) - 1
    low, step = start.copy(), np.ones(len(wanted), np.int64)  # all before ``low`` are smaller
    moving = np.flatnonzero(longer[np.minimum(low, last)] < wanted)
    while len(moving):
        ahead = np.minimum(low[moving] + step[moving], last)
        moving = moving[(longer[ahead] < wanted[moving]) & (ahead < last)]
        low[moving] += step[moving]
        step[moving] *= 2
    high = np.minimum(low + step, last)
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) >> 1
        smaller = longer[middle] < wanted[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``a`` and ``b`` of the values that both hold."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    place = np.zeros(len(shorter), np.int64)
    for stride in STRIDES:
        wanted = shorter[::stride]
        place = gallop(longer, wanted, np.repeat(place, 8)[: len(wanted)])
    found = np.flatnonzero(longer[place] == shorter)
    return (found, place[found]) if len(a) <= len(b) else (place[found], found)


def _group_texts(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, spelled: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;``, and where in it each group ends. ``at_a`` and ``at_b`` are the last tokens of each group."""
    ids, marks = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    before_a, before_b = np.concatenate(([0], at_b[:-1] + 1)), at_a + 1  # tokens of the other side that come before a group's own
    where_a = np.arange(len(a)) + np.repeat(before_a, np.diff(at_a, prepend=-1))
    where_b = np.arange(len(b)) + np.repeat(before_b, np.diff(at_b, prepend=-1))
    ids[where_a], ids[where_b] = a, b
    marks[where_a[at_a]], marks[where_b[at_b]] = 1, 2
    width = sizes[ids]
    text = spelled[ids]
    text[np.arange(len(ids)), width] = np.frombuffer(b",|;", np.uint8)[marks]
    kept = np.arange(text.shape[1]) <= width[:, None]
    return text[kept], np.cumsum(width + 1)[where_b[at_b]]


def _decimals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of all numbers below ``count``, left-aligned with room for one more byte, and how many each has."""
    names = [str(i).encode() for i in range(count)]
    width = len(names[-1]) + 1
    return np.frombuffer(b"".join(n.ljust(width) for n in names), np.uint8).reshape(count, width), np.array([len(n) for n in names])


def _aligned(a_path: str, b_path: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokenizer(a_path), PieceTokenizer(b_path)
        spelled, sizes = _decimals(max(len(first.spellings.sizes), len(second.spellings.sizes)))
        gc.disable()  # nothing here is cyclic, and collections would walk through all remembered words

        def block(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            sides = []
            for tokenizer in (first, second):
                tokens = tokenizer.encode(texts)
                counts = np.array([len(t) for t in tokens])
                flat = np.concatenate(tokens).astype(np.int64) if len(tokens) else np.zeros(0, np.int64)
                sides.append([flat, counts, tokenizer.spellings])
            raw = [b" " + t.encode() if t else b"" for t in texts]
            whole = np.ones(len(texts), bool)
            for flat, counts, spellings in sides:
                found, bounds = spellings.spell(flat).tobytes(), np.concatenate(([0], np.cumsum(counts)))
                ends = np.concatenate(([0], np.cumsum(spellings.sizes[flat])))[bounds]
                whole &= [found[s:e] == r != b"" for s, e, r in zip(ends[:-1].tolist(), ends[1:].tolist(), raw)]
            for side in sides:
                keep = np.repeat(whole, side[1])
                side[0], side[1] = side[0][keep], side[1] * whole
            (a, n_a, spell_a), (b, n_b, spell_b) = sides
            at_a, at_b = common_ends(np.cumsum(spell_a.sizes[a]), np.cumsum(spell_b.sizes[b]))
            # Both lists end each text at the same offset, so groups never span two texts.
            bounds = np.searchsorted(at_a, np.concatenate(([0], np.cumsum(n_a))))
            text, ends = _group_texts(a, b, at_a, at_b, spelled, sizes)
            text, ends = text.tobytes(), np.concatenate(([0], ends))[bounds].tolist()
            digests = [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:])]
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x.astype(np.int32))) for x in (a[at_a], b[at_b])]
            return pa.RecordBatch.from_arrays([ids, pa.array(n_a), pa.array(n_b), pa.array(np.diff(bounds)), *lists, pa.array(digests)], ["id", "n_a", "n_b", "n_links", "a", "b", "groups"])

        held, waiting = [], 0
        for batch in batches:
            texts, size, start = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size < BLOCK_BYTES and i + 1 < batch.num_rows:
                    continue
                documents = block(batch.column(0).slice(start, len(texts)), texts)
                yield _with_counts(documents)
                held.append(_pairs(documents))
                waiting += len(held[-1])
                if waiting >= FLUSH_PAIRS:
                    yield _pair_counts(held, documents.schema)
                    held, waiting = [], 0
                texts, size, start = [], 0, i + 1
        if held:
            yield _pair_counts(held, documents.schema)
        gc.enable()

    return align


def _pairs(documents: pa.RecordBatch) -> np.ndarray:
    """The two ids of every link as one number."""
    return (documents.column("a").flatten().to_numpy().astype(np.int64) << 32) | documents.column("b").flatten().to_numpy()


def _with_counts(documents: pa.RecordBatch) -> pa.RecordBatch:
    none = pa.nulls(documents.num_rows, pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([*documents.columns, none, none], [*documents.schema.names, "pairs", "times"])


def _pair_counts(held: list[np.ndarray], documents: pa.Schema) -> pa.RecordBatch:
    """Rows that aren't documents but hold different pairs and how often each was met."""
    found = np.unique(np.concatenate(held), return_counts=True)
    bounds = pa.array(np.append(np.arange(0, len(found[0]), PAIRS_PER_ROW), len(found[0])), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in found]
    return pa.RecordBatch.from_arrays([*(pa.nulls(len(bounds) - 1, kind) for kind in documents.types), *lists], [*documents.names, "pairs", "times"])


def _looked_up(shared):
    """Sums over the links of each document whose pair is in the shared table, and the pairs of all others."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in (whole.slice(at, LOOK_UP_ROWS) for whole in batches for at in range(0, whole.num_rows, LOOK_UP_ROWS)):
            pairs, sizes = _pairs(batch), batch.column("a").value_lengths().to_numpy(zero_copy_only=False)
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            place = np.searchsorted(known[:-1], pairs)
            other = known[place] != pairs
            place[other] = len(known) - 1
            sums = [pa.array(sums_by_row(x[place].astype(np.int64), bounds)) for x in (best, counts)]
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(other)))[bounds], pa.int32()), pa.array(pairs[other]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums, rest], ["row", "n_best", "count_sum", "rest"])

    return look_up


def align_tokens(
    docs: DataFrame, byte_bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """One row per input row: ``id``, tokens ``n_a`` of the byte-level tokenizer and ``n_b`` of the SentencePiece model,
    ``n_groups``, ``n_links`` (pairs of tokens that end together), ``n_best`` (links whose pair of ids is the most
    frequent of its second id), ``count_sum`` (how often the pairs of all links occur in the corpus), the linked ids
    ``a`` and ``b``, and ``groups``, a SHA-256 of all groups written as ``a1,a2|b1;a3|b2,b3``.

    A space is put before every text. Null and empty texts, and texts that either tokenizer doesn't give back byte for
    byte, have no tokens: all numbers are 0 and ``groups`` is ''. Rows that repeat an id or a text are all counted. An
    empty table gives an empty result; other columns are ignored.
    """
    context, kind = docs.sparkSession.sparkContext, dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, n_a long, n_b long, n_links long, a array<int>, b array<int>, groups string, pairs array<long>, times array<long>"
    aligned = rows.mapInArrow(_aligned(byte_bpe_path, piece_path), schema).withColumn("row", F.monotonically_increasing_id())
    aligned = stored(aligned, "alignment")

    counts = aligned.where("pairs is not null").select(F.inline(F.arrays_zip("pairs", "times")))
    aligned = aligned.where("pairs is null").drop("pairs", "times")
    counts = stored(counts.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n")), "alignment").withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # a row for each id of the vocabulary at most
    counts = stored(counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "alignment")

    table = most_frequent(counts, "pair", common_pairs).toArrow().sort_by("pair")
    # The place after the last pair stands for all others and adds nothing.
    known = [np.append(table[c].to_numpy(), none) for c, none in (("pair", -1), ("n", 0), ("best", False))]
    looked_up = aligned.select("row", "a", "b").mapInArrow(_looked_up(context.broadcast(known)), "row long, n_best long, count_sum long, rest array<long>")
    looked_up = stored(looked_up, "alignment")
    rest = looked_up.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times")).join(counts, "pair")
    more = rest.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    sums = looked_up.drop("rest").join(more, "row", "left")
    return aligned.join(sums, "row").select(
        "id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "a", "b", "groups",
    )


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(read_table(spark, tables_dir, "documents"), *files)
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
