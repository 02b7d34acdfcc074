"""Near duplicates by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its 5-word shingles. All signature coordinates come from two permutations of
the ring of 32-bit integers: the first scatters the shingles, the second is applied again and again
after a circular shift by one more place, and each application's minimum is a coordinate. Documents
that agree in all coordinates of a band are candidates.

Copies with the same set are folded into their smallest id first. Candidates are grouped into
connected groups, and the links inside a group are confirmed on full shingle sets, which travel once
per group and not once per pair. Each task walks its group from document to document and compares
only with those not reached yet, so a large group of near copies costs about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.bitmaps import join_found
from velomart.llm.components import connected_components
from velomart.llm.stages import stored
from velomart.llm.words import mix64, shingle_sets, sums_by_row, text_slices
from velomart.sources.tables import read_table

SHINGLE_WORDS = 5
# 8 coordinates per band and 32 bands: a pair at similarity 0.85 is missed once in 26,000 times, at 0.8 once in 360.
# At 0.5, where links would chain unrelated texts into large groups of candidates, one pair in eight becomes a candidate.
BAND_ROWS = 8
BANDS = 32
# Shingles that one verification task holds; larger groups are cut into parts.
GROUP_SHINGLES = 2_000_000


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(items: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """``size`` circulant MinHash coordinates (columns) of each non-empty set (rows)."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    scattered = (mix64(items) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), size), np.uint32)
    for shift in range(size if len(starts) else 0):
        out[:, shift] = np.minimum.reduceat(_second_permutation(scattered + np.uint32(shift)), starts)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1), lower=True):
            items, bounds = shingle_sets(part, SHINGLE_WORDS)
            sizes = np.diff(bounds)
            coordinates = signatures(items, bounds, BAND_ROWS * BANDS).astype(np.uint64)
            keys = np.zeros((part.rows, BANDS), np.uint64)
            for band in range(BANDS):
                key = np.full(len(coordinates), band + 1, np.uint64)
                for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                    key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, k])
                keys[sizes > 0, band] = key
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.reshape(-1).view(np.int64))
            digests = [sums_by_row(mix64(items ^ np.uint64(salt)), bounds).view(np.int64) for salt in (0x5BD1E995, 0xC6A4A793)]
            ids = batch.column(0).slice(part.first, part.rows)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), *map(pa.array, digests), bands], ["id", "size", "set1", "set2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text"), lower=True):
            items, bounds = shingle_sets(part, SHINGLE_WORDS)
            packed = pa.Array.from_buffers(pa.large_binary(), part.rows, [None, pa.py_buffer(bounds * 8), pa.py_buffer(items)])
            rest = batch.select(["id", "part"]).slice(part.first, part.rows)
            yield pa.RecordBatch.from_arrays([*rest.columns, packed.cast(pa.binary())], ["id", "part", "items"])


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one it is connected to by links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    member = np.zeros(flat.max() + 1, bool)
    roots = np.full(len(sets), -1)
    left = np.arange(len(sets))
    while len(left):
        root, left = left[0], left[1:]
        roots[root], queue = root, [root]
        while queue and len(left):
            own = flat[bounds[queue[-1]] : bounds[queue[-1] + 1]]
            size = sizes[queue.pop()]
            near = left[(sizes[left] * 100 >= size * percent) & (size * 100 >= sizes[left] * percent)]
            if len(near):
                member[own] = True
                common = np.array([np.count_nonzero(member[flat[bounds[i] : bounds[i + 1]]]) for i in near])
                member[own] = False
                reached = near[common * 100 >= (sizes[near] + size - common) * percent]
                roots[reached] = root
                queue.extend(reached)
                left = left[roots[left] < 0]
    return roots


def _confirm(percent: int):
    def confirm(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["items"]]
        ids = group["id"].to_numpy()
        roots = linked_roots(sets, percent)
        linked = roots != np.arange(len(roots))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    return confirm


def _links(texts: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Confirm links among the rows that ``parts`` (``id``, ``part``) puts together."""
    rows = texts.join(parts, "id").select("id", "text", "part").mapInArrow(_sets, "id long, part string, items binary")
    return rows.groupBy("part").applyInArrow(_confirm(percent), "a long, b long")


def near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text", group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per input row: ``id``, ``size`` of its shingle set, ``component`` (the smallest id reachable
    by links of at least ``percent`` Jaccard similarity) and ``kept`` (whether that is the row itself).

    A-Z are lower-cased first. Null, empty and blank texts have no shingles and link with nothing. Rows that
    repeat an id count as one document when their texts are equal. Ids must be integers; a null id links
    with nothing. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "id long, size long, set1 long, set2 long, bands array<long>"), "near_copies")
    linkable = sketches.where("size > 0 and id is not null")

    # One row per band and distinct set, then links from each to the smallest id of its bucket. Equal sets have equal
    # bands, so copies are folded while a document is still one row.
    folded = linkable.groupBy("set1", "set2").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    buckets = stored(folded.select(F.explode("bands").alias("band"), "id"), "near_copies")
    heads = buckets.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = join_found(buckets, stored(heads, "near_copies"), "band").where("id != first")
    groups = connected_components(candidates.select(F.col("id").alias("a"), F.col("first").alias("b")))

    weights = linkable.groupBy("id").agg(F.max("size").alias("size"))
    members = stored(groups.join(weights, groups.node == weights.id).select("id", "component", "size"), "near_copies")
    links = _verified(texts, members, percent, group_shingles)
    found = connected_components(links)

    sets = linkable.groupBy("set1", "set2").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    sets = sets.join(found, sets["first"] == found.node, "left").where("n > 1 or component is not null")
    sets = stored(sets.select("set1", "set2", F.coalesce("component", "first").alias("component")), "near_copies")
    # Rows without shingles have the set (0, 0), which the table of linked sets never holds.
    return sketches.join(sets, ["set1", "set2"], "left").select(
        "id", "size", F.coalesce("component", "id").alias("component"), F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")
    )


def _verified(texts: DataFrame, members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links that connect what is truly connected within each candidate group.

    A group over ``limit`` shingles is cut into parts twice, by two hashes, which joins nearly all of it.
    What stays apart from the group's largest connected piece then meets every part.
    """
    totals = members.groupBy("component").agg(F.ceil(F.sum("size") / limit).alias("parts"))
    members = stored(members.join(totals, "component"), "near_copies")
    rounds = F.explode(F.when(F.col("parts") > 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))
    cut = members.withColumn("round", rounds)
    name = F.concat_ws(":", "component", "round", F.pmod(F.xxhash64("id", "round"), "parts"))
    links = stored(_links(texts, cut.select("id", name.alias("part")), percent), "near_copies")

    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    pieces = connected_components(links)
    large = large.join(pieces.select(F.col("node").alias("id"), F.col("component").alias("piece")), "id", "left")
    large = stored(large.withColumn("piece", F.coalesce("piece", "id")), "near_copies")
    main = large.groupBy("component", "piece").agg(F.sum("size").alias("n")).groupBy("component").agg(F.max_by("piece", F.struct("n", "piece")).alias("main"))
    large = large.join(main, "component").withColumn("apart", F.col("piece") != F.col("main"))
    rest = large.where("apart").groupBy("component").agg(F.ceil(F.sum("size") / limit).alias("rest_parts"))
    large = large.join(rest, "component")
    own = F.pmod(F.xxhash64("id", F.lit(3)), "parts")
    every = large.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1)))
    every = every.select("id", F.concat_ws(":", "component", own, "with").alias("part"))
    apart = large.where("apart").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    apart = apart.select("id", F.concat_ws(":", "component", "with", F.pmod(F.xxhash64("id", F.lit(4)), "rest_parts")).alias("part"))
    more = _links(texts, every.union(apart).distinct(), percent)
    return links.union(stored(more, "near_copies"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents at a similarity of 0.85."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), "kept")
