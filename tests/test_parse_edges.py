"""Records that only look complete, and station times far out of range, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from velomart.functions.timestamps import epoch_to_iso
from velomart.operators.parse import is_complete_json


@pytest.mark.parametrize("tail,complete", [("", True), (" \n", True), (", 1,2,3,4,5,6,7] x", False), (", 1,2] x", False), ("] x", False), (", 1, 2", False), (" x", False), ("}", False)])
def test_trailing_text_is_never_part_of_a_record(spark, tail, complete):
    text = F.lit('{"payload": {"network": {"stations": [{"id": "a ] b"}]}}}' + tail)
    assert spark.range(1).select(is_complete_json(text)).first()[0] is complete


def test_epochs_out_of_range_have_no_text(spark):
    values = [0, 1717372800, -62135596800, 253402300799, 253402300800, 1_700_000_000_000_000, -(2**63), 2**63 - 1, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long").select("i", epoch_to_iso("v").alias("t")).orderBy("i")
    assert [r.t for r in rows.collect()] == ["1970-01-01T00:00:00Z", "2024-06-03T00:00:00Z", "0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"] + [None] * 5
