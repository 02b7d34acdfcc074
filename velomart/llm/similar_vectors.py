"""Near-duplicate embeddings by random-hyperplane sign hashing, exact cosine and connected components.

The signs of a vector's products with a table's hyperplanes name its bucket in that table. Vectors that
share a bucket in any table are compared by their exact cosine in double precision. Equal vectors are
folded into their smallest id first. Buckets are compared block by block in matrix products, which yield
counts and a spanning forest, never a list of all pairs; a bucket over ``BLOCK_ROWS`` vectors is cut into
parts and every pair of parts is a unit of work of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.components import connected_components
from velomart.llm.stages import stored
from velomart.sources.tables import read_table

# Chance that a pair exactly at the threshold shares no bucket; closer pairs are missed far less often.
MISSED = 1e-4
BLOCK_ROWS = 2_000
# Rows, of many buckets, that one unit of work holds.
SHARD_ROWS = 20_000


def table_shape(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per table and number of tables for ``rows`` vectors: buckets hold a few vectors at every size."""
    bits = min(30, max(4, math.ceil(math.log2(max(rows, 2))) - 5))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - shared))


def _sign(bits: int, tables: int, seed: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, signatures = [], []
            for vector in batch.column("vector"):
                x = np.array(vector.as_py() or [], np.float64)  # null components become NaN
                if not np.isfinite(x).all() or not x.any():
                    keys.append(None)
                    signatures.append(None)
                    continue
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).normal(size=(len(x), tables * bits))
                signs = (x / np.abs(x).max() @ planes[len(x)] > 0).reshape(tables, bits)
                signatures.append((signs @ (1 << np.arange(bits))).astype(np.int32))
                keys.append(hashlib.blake2b((x + 0.0).tobytes(), digest_size=16).digest())
            columns = [*batch.columns, pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "same", "signature"])

    return sign


def _compare(threshold: float):
    def block(x: np.ndarray, norms: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return x[a] @ x[b].T >= threshold * (norms[a, None] * norms[None, b])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("bucket", "ascending"), ("id", "ascending")])
        ids, copies, buckets, table, side = (group[c].to_numpy() for c in ("id", "n", "bucket", "table", "side"))
        vectors, signatures = group["vector"].combine_chunks(), group["signature"].combine_chunks()
        places, values = vectors.offsets.to_numpy(), vectors.values.to_numpy(zero_copy_only=False)
        signatures = signatures.flatten().to_numpy().reshape(len(ids), -1)
        edges = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1], [True])))
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first < 2:
                continue
            x = values[places[first] : places[last]].reshape(last - first, -1).astype(np.float64)
            norms = np.sqrt((x * x).sum(axis=1))
            everyone = np.arange(last - first)
            for some in np.array_split(everyone, len(everyone) // 256 + 1):
                near = block(x, norms, some, everyone)
                near[np.arange(len(some)), some] = False
                if side[first:last].any():  # two parts of a bucket: count only pairs across them
                    near &= side[first + some][:, None] != side[first:last][None, :]
                one, two = np.nonzero(near)
                # A pair counts in the first table in which it shares a bucket.
                earlier = signatures[first + some[one], : table[first]] == signatures[first + two, : table[first]]
                fresh = ~earlier.any(axis=1)
                links[first:last] += np.bincount(some[one[fresh]], copies[first + two[fresh]], last - first).astype(np.int64)
            left = everyone
            while len(left):
                front, left = left[:1], left[1:]
                root = ids[first + front[0]]
                while len(front) and len(left):
                    reached = np.zeros(len(left), bool)
                    for some in np.array_split(front, len(front) // 256 + 1):
                        reached |= block(x, norms, some, left).any(axis=0)
                    front, left = left[reached], left[~reached]
                    roots[first + front] = root
        found = (links > 0) | (roots != ids)
        return pa.table({"id": ids[found], "root": roots[found], "links": links[found]})

    return compare


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    block_rows: int = BLOCK_ROWS, seed: int = 3,
) -> DataFrame:
    """One row per input row: ``id``, ``n_links`` (other vectors at a cosine of at least ``threshold``),
    ``component`` (the smallest id reachable by links) and ``kept`` (whether that is the row itself).

    Only vectors with equal, non-null labels and equal length are compared. Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing. Ids must be integers. Rows that repeat an
    id are separate vectors with one component. An empty table gives an empty result; other columns are ignored.
    """
    bits, tables = table_shape(vectors.count(), threshold)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    signed = stored(rows.mapInArrow(_sign(bits, tables, seed), f"{kinds}, same binary, signature array<int>"), "similar_vectors")

    usable = signed.where("same is not null and label is not null and id is not null")
    folded = usable.groupBy("label", "same").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.min_by(F.struct("vector", "signature"), "id").alias("one")
    )
    folded = stored(folded.select("id", "n", "label", "same", "one.vector", "one.signature"), "similar_vectors")

    spread = folded.select("id", "n", "vector", "signature", "label", F.posexplode("signature").alias("table", "key"))
    spread = spread.withColumn("bucket", F.xxhash64("label", F.size("vector"), "table", "key"))
    sizes = spread.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    spread = spread.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("size") / block_rows))
    own = F.pmod(F.xxhash64("id"), "parts")
    spread = spread.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    # Within a part all pairs count (side 0); between two parts only those across (sides 1 and 2).
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    work = spread.select("id", "n", "vector", "signature", F.col("table").cast("long"), side.cast("long").alias("side"), pair.alias("bucket"))
    shards = max(1, vectors.count() * tables // SHARD_ROWS)
    found = work.groupBy(F.pmod("bucket", F.lit(shards))).applyInArrow(_compare(threshold), "id long, root long, links long")
    found = stored(found, "similar_vectors")

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    one = folded.select("label", "same", "id", "n").join(links, "id", "left").join(groups, F.col("id") == groups.node, "left")
    one = one.where("n > 1 or links is not null").select(
        "label", "same", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    result = signed.select("id", "label", "same").join(stored(one, "similar_vectors"), ["label", "same"], "left")
    component = F.coalesce("component", "id")
    return result.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings at a cosine of 0.98."""
    found = similar_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
