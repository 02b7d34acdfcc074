"""Mining phrases whose words occur together far more often than apart.

Phrases grow by set-oriented mining. The occurrences of all frequent words are stored once, sorted by text, piece
and position. Joining that relation with itself at adjacent positions gives the occurrences of longer phrases; they
are counted, and only occurrences of frequent phrases take part in the next length. A text's occurrences lie side by
side, so each join is a merge within a task, and only counts are shuffled.

Words are numbered per language. Frequent ones get small numbers, which keeps the shuffled counts narrow; the others
are known by a 63-bit hash. Should two words of the corpus share a hash, words are hashed anew in another way, so all
counts are exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm.bitmaps import BITS, bitmap_of
from velomart.llm.frequencies import most_frequent
from velomart.llm.stages import stored
from velomart.llm.words import Slice, byte_sums, mix64, span_hashes, text_slices
from velomart.session import run_folder
from velomart.sources.tables import read_table

LONGEST = 3
LEAST = 10
TOP = 2000
# A phrase goes if a longer one that holds it has this percentage of its occurrences.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"
SCALE = 1_000_000

# Words with small numbers. Each task holds their list.
NUMBERED_WORDS = 1_000_000
# Words or occurrences that a task counts together before it sends the counts on.
FLUSH = 1_000_000
# Parts of a language that are ranked on their own first.
RANKED_PARTS = 256

# Bytes that end a piece become line feeds, so that these alone tell where pieces end.
_PIECE_ENDS = np.arange(256, dtype=np.uint8)
_PIECE_ENDS[list(b".,;:!?\x0b\x0c\r")] = 0x0A


def _pieces(texts: pa.Array) -> Iterator[Slice]:
    validity, offsets, data = texts.buffers()
    data = pa.py_buffer(_PIECE_ENDS[np.frombuffer(data, np.uint8)] if data else b"")
    return text_slices(pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, data], offset=texts.offset), lower=True)


def _word_ids(part: Slice, languages: np.ndarray, attempt: int) -> np.ndarray:
    """A negative number for each word, from a hash of the word and of its text's language."""
    hashes = span_hashes(byte_sums(part.data ^ np.uint8(attempt)), part.starts, part.ends)
    own = np.repeat(languages[part.first : part.first + part.rows].view(np.uint64), np.diff(part.bounds))
    return (mix64(hashes ^ own) | np.uint64(1 << 63)).view(np.int64)


def _distinct_words(attempt: int):
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            ids, first, group = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
            times = np.bincount(group, np.concatenate([h[1] for h in held])).astype(np.int64)
            names = [pa.concat_arrays([h[i] for h in held]).take(pa.array(first)) for i in (2, 3)]
            whole = pa.RecordBatch.from_arrays([pa.array(ids), *names, pa.array(times)], ["id", "lang", "word", "n"])
            return (whole.slice(at, 100_000) for at in range(0, len(ids), 100_000))

        for batch in batches:
            languages = batch.column("hash").to_numpy()
            for part in _pieces(batch.column("text")):
                ids, first, times = np.unique(_word_ids(part, languages, attempt), return_index=True, return_counts=True)
                row = part.first + np.searchsorted(part.bounds, first, side="right") - 1
                sizes = part.ends[first] - part.starts[first]
                ends = np.cumsum(sizes)
                letters = part.data[np.repeat(part.starts[first] - ends + sizes, sizes) + np.arange(sizes.sum())]
                offsets = np.concatenate(([0], ends)).astype(np.int32)
                words = pa.StringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(letters))
                held.append((ids, times, batch.column("lang").take(pa.array(row)), words))
                size += len(ids)
                if size >= FLUSH // 2:
                    yield from counted()
                    held, size = [], 0
        if held:
            yield from counted()

    return distinct


def count_words(texts: DataFrame) -> tuple[DataFrame, int]:
    """(``id``, ``lang``, ``word``, ``n``) for every word of every language, and how its words must be hashed."""
    for attempt in itertools.count():
        found = texts.mapInArrow(_distinct_words(attempt), "id long, lang string, word string, n long")
        found = stored(found.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "phrases")
        if found.groupBy("id").count().where("count > 1").isEmpty():
            return found, attempt


def _bits(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of ``BITS`` bits in which those of all hashes are set."""
    bits = np.zeros(BITS // 8, np.uint8)
    for part in bitmap_of(hashes, column).toLocalIterator():
        start = (part["_part"] - 1) * 4096
        bits[start : start + 4096] = np.frombuffer(part["_bits"], np.uint8)
    return bits


def _may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.uint64) % np.uint64(BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _occurrences(shared, attempt: int):
    """Per text the numbers of its words in order. 0 stands before each piece and for every rare word."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, numbers, others = shared.value
        for batch in batches:
            languages = batch.column("hash").to_numpy()
            for part in _pieces(batch.column("text")):
                own = _word_ids(part, languages, attempt)
                place = np.searchsorted(ids[:-1], own)
                own = np.where(ids[place] == own, numbers[place], np.where(_may_hold(others, own), own, 0))
                piece = np.cumsum(part.data == 0x0A)[part.starts]
                opens = np.ones(len(own), bool)
                opens[1:] = piece[1:] != piece[:-1]
                opens[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
                ends = np.concatenate(([0], np.cumsum(1 + opens)))
                words = np.zeros(ends[-1], np.int64)
                words[ends[1:] - 1] = own
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends[part.bounds], pa.int32()), pa.array(words))], ["words"])

    return occurrences


def _hash(words: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(words[0]), np.uint64)
    for word in words:
        total = mix64(total + word.view(np.uint64))
    return total.view(np.int64)


def _phrase_counts(size: int, shared):
    """Occurrences of phrases of ``size`` words whose shorter phrases are frequent, counted within the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            words = [np.concatenate(w) for w in zip(*held)]
            order = np.argsort(_hash(words))
            words = [w[order] for w in words]
            fresh = np.ones(len(order), bool)
            fresh[1:] = np.logical_or.reduce([w[1:] != w[:-1] for w in words])
            at = np.flatnonzero(fresh)
            names, times = np.stack([w[at] for w in words], axis=1).astype(">i8"), np.diff(at, append=len(order))
            for i in range(0, len(at), 100_000):
                some = np.ascontiguousarray(names[i : i + 100_000])
                ends = np.arange(len(some) + 1, dtype=np.int32) * np.int32(8 * size)
                phrases = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(some)])
                yield pa.RecordBatch.from_arrays([phrases, pa.array(times[i : i + 100_000])], ["phrase", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                words = batch.column(0).slice(at, 1000).flatten().to_numpy()
                if len(words) < size:
                    continue
                runs = [words[i : len(words) - size + 1 + i] for i in range(size)]
                found = np.logical_and.reduce([w != 0 for w in runs])
                if shared:
                    shorter = _may_hold(shared.value, _hash([words[i : len(words) - size + 2 + i] for i in range(size - 1)]))
                    found &= shorter[:-1] & shorter[1:]
                held.append([w[found] for w in runs])
                waiting += len(held[-1][0])
                if waiting >= FLUSH:
                    yield from counted()
                    held, waiting = [], 0
        if waiting:
            yield from counted()

    return count


def _phrase_hashes(size: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.frombuffer(b"".join(batch.column(0).to_pylist()), ">i8").astype(np.int64).reshape(-1, size)
            yield pa.RecordBatch.from_arrays([pa.array(_hash(list(np.ascontiguousarray(names.T))))], ["hash"])

    return hashes


def _part_of(phrase: Column | str, start: int | Column, size: int | Column) -> Column:
    """``size`` words of a phrase from its ``start``-th on, counted from 0. Each word takes 8 bytes."""
    return F.substring(phrase, F.lit(start) * 8 + 1, F.lit(size) * 8)


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(``phrase``, ``size``, ``n``) of all phrases of up to ``longest`` words found ``least`` times or more in a language,
    and all words with the ``phrase`` that stands for each frequent one."""
    context = texts.sparkSession.sparkContext
    words, attempt = count_words(texts)
    frequent = words.where(F.col("n") >= least)
    numbered = most_frequent(frequent, "id", NUMBERED_WORDS)
    numbered = stored(numbered.select("id", F.row_number().over(Window.orderBy(F.desc("n"), "id")).cast("long").alias("number")), "phrases")
    number = F.coalesce("number", F.when(F.col("n") >= least, F.col("id")))
    words = stored(words.join(numbered, "id", "left").select("id", "lang", "word", "n", F.unhex(F.lpad(F.hex(number), 16, "0")).alias("phrase")), "phrases")

    table = numbered.toArrow().sort_by("id")
    # No word has the number 0, with which the list ends.
    known = [np.append(table[c].to_numpy(), 0) for c in ("id", "number")]
    others = _bits(frequent.join(numbered, "id", "left_anti"), "id")
    path = f"{run_folder(texts.sparkSession, 'phrases')}/occurrences"
    found = texts.mapInArrow(_occurrences(context.broadcast((*known, others)), attempt), "words array<long>")
    found.write.option("parquet.dictionary.page.size", 1 << 24).parquet(path)  # room for the numbers of most words
    occurrences = texts.sparkSession.read.schema(found.schema).parquet(path)

    phrases, shared = words.where("phrase is not null").select("phrase", F.lit(1).alias("size"), "n"), None
    for size in range(2, longest + 1):
        counts = occurrences.mapInArrow(_phrase_counts(size, shared), "phrase binary, n long").repartition("phrase")
        counts = counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        counts = stored(counts.select("phrase", F.lit(size).alias("size"), "n"), "phrases")
        phrases = phrases.union(counts)
        if size < longest:
            shared = context.broadcast(_bits(counts.select("phrase").mapInArrow(_phrase_hashes(size), "hash long"), "hash"))
    return phrases, words


def _scored(phrases: DataFrame) -> DataFrame:
    """Candidates with the score of their weakest cut, and the counts ``l`` and ``r`` of its two sides."""
    candidates = phrases.where("size > 1").select("phrase", "size", F.col("n").alias("a"))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", _part_of("phrase", 0, F.col("cut"))).withColumn("right", _part_of("phrase", F.col("cut"), F.col("size") - F.col("cut")))
    cuts = cuts.join(phrases.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(phrases.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    cuts = cuts.withColumn("above", (a * a).cast("decimal(31,0)") * F.lit(SCALE).cast("decimal(7,0)")).withColumn("below", l * r)
    # An integral division: a quotient of decimals would be rounded.
    cuts = cuts.withColumn("score", F.expr("above div below"))
    return cuts.groupBy("phrase", "size", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("phrase", "size", "a", "weakest.*")


def _uncovered(candidates: DataFrame, longest: int, percent: int) -> DataFrame:
    """Candidates without those that mostly occur within one longer candidate."""
    places = [(start, size) for size in range(2, longest) for start in range(longest - size + 1)]
    if not places:
        return candidates
    inner = F.array(*[F.when(F.col("size") >= start + size, F.when(F.col("size") > size, _part_of("phrase", start, size))) for start, size in places])
    longer = candidates.select(F.explode(inner).alias("phrase"), "a").where("phrase is not null").groupBy("phrase").agg(F.max("a").alias("longer"))
    return candidates.join(longer, "phrase", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent))


def mine_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP, percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of its two sides at the weakest cut), ``n`` (all words of the language) and ``score``.

    Texts are lower-cased (A-Z only) and split into pieces at ``.,;:!?`` and line ends, and phrases lie within a piece.
    A cut scores a * a / (l * r) in millionths, rounded down; the score of a phrase is that of its lowest cut, the first
    of them if equal. Phrases with ``percent`` or more of their occurrences inside one longer frequent phrase are left
    out. Ties in score go to the more frequent phrase, then by the bytes of the phrase.

    Null and empty texts have no words; a null language is ``und``. Repeated rows count each time. An empty table gives
    an empty result; other columns are ignored.
    """
    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("lang"))
    phrases, words = frequent_phrases(texts, longest, least)
    found = _uncovered(stored(_scored(phrases), "phrases"), longest, percent)

    names = words.where("phrase is not null").select(F.col("phrase").alias("_at"), "word", F.col("lang").alias("_lang"))
    for i in range(longest):
        one = names.withColumnRenamed("word", f"_word{i}").withColumnRenamed("_lang", f"_lang{i}")
        found = found.withColumn("_at", _part_of("phrase", i, 1)).join(one, "_at", "left").drop("_at")
    named = found.select(F.col("_lang0").alias("lang"), F.concat_ws(" ", *[f"_word{i}" for i in range(longest)]).alias("phrase"), "a", "l", "r", "score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    best = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words of every language among all documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
