"""Telling tasks which of many hashes another stage found, by a bitmap of bounded size.

Answers are exact for hashes that were found and may be wrong for a few others, so a bitmap of hashes serves
to leave out most rows before a shuffle or an expensive step, never to decide a result. Bitmaps of integer ids are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.stages import stored

# Rows of 4 KiB, each for 32,768 bits: 4 MiB in all, whatever the input.
PARTS = 1024
BITS = PARTS * 32768
# A bitmap for numpy grows with the hashes, up to 64 MiB.
MOST_BITS = 1 << 29


def _place(hashed: Column, bits: int = BITS) -> Column:
    """Bits are counted from 1, as the bitmap functions do."""
    return F.pmod(hashed, F.lit(bits)) + 1


def bitmap_of(hashes: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """A bitmap with the bit of every hash (a long) in ``column`` set."""
    bit = _place(F.col(column), bits)
    return hashes.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))


def hash_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """The same as packed bytes for ``may_hold``, with 16 bits or more for each row of ``hashes`` as far as
    ``MOST_BITS`` allows. ``hashes`` is read twice, so it should be stored."""
    bits = min(max(1 << (16 * hashes.count()).bit_length(), BITS), MOST_BITS)
    packed = np.zeros(bits // 8, np.uint8)
    for part in bitmap_of(hashes, column, bits).toLocalIterator():
        start = (part["_part"] - 1) * 4096
        packed[start : start + 4096] = np.frombuffer(part["_bits"], np.uint8)
    return packed


def may_hold(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the bitmap."""
    # pmod of a signed long and of the same unsigned bits agree, since the number of bits is a power of two.
    bit = hashes.view(np.uint64) & np.uint64(len(packed) * 8 - 1)
    return (packed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def with_membership(rows: DataFrame, hashed: Column, bitmap: DataFrame, out: str) -> DataFrame:
    """Add ``out``: whether the hash may be in the bitmap. A null hash is not."""
    placed = rows.withColumn("_bit", _place(hashed)).withColumn("_part", F.bitmap_bucket_number("_bit"))
    placed = placed.withColumn("_at", F.bitmap_bit_position("_bit")).join(F.broadcast(bitmap), "_part", "left")  # at most PARTS rows
    return placed.withColumn(out, _has_bit()).drop("_bit", "_part", "_at", "_bits")


def join_found(rows: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """The inner join of ``rows`` and ``found`` by the hash in ``column``. Only rows that may have a match are shuffled.
    ``found`` is read twice, so it should be stored."""
    return with_membership(rows, F.col(column), bitmap_of(found, column), "_near").where("_near").drop("_near").join(found, column)


def _has_bit() -> Column:
    """Whether the bitmap ``_bits`` has the bit ``_at``; false without a bitmap."""
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (F.col("_at") % 8).cast("int")) == 1, F.lit(False))


def with_listed(rows: DataFrame, id_col: str, ids: DataFrame, out: str) -> DataFrame:
    """Add ``out``: whether the integer in ``id_col`` is among those of the same column of ``ids``. A null is not.

    This is exact. Ids are listed as bitmaps, one bit each where they are dense, so Spark can broadcast the
    list for far longer than the ids themselves and need not shuffle ``rows``; beyond that it joins by shuffle.
    """
    part, at = F.bitmap_bucket_number(F.col(id_col).cast("long")), F.bitmap_bit_position(F.col(id_col).cast("long"))
    listed = ids.where(F.col(id_col).isNotNull()).groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    placed = rows.withColumn("_part", part).withColumn("_at", at).join(stored(listed, "listed_ids"), "_part", "left")
    return placed.withColumn(out, _has_bit()).drop("_part", "_at", "_bits")
