"""How rows reach Python functions."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velomart.llm import quality, stages
from velomart.llm.segmentations import default_model, sample_segmentations

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    docs = spark.newSession().range(0, 300, 1, 1).select("id", F.repeat(F.lit("word "), 20_000).alias("text"))
    found = stages.stored(docs.mapInArrow(sizes, "rows long, bytes long"), "batches").collect()
    assert sum(r.rows for r in found) == 300
    assert max(r.bytes for r in found) <= stages.BATCH_BYTES + 200_000


@pytest.mark.parametrize("own", [None, "1000000"])
def test_a_limit_of_the_session_is_kept(spark, own):
    def operators(docs):
        yield lambda: sample_segmentations(docs, default_model())
        yield lambda: quality.score_quality(docs, model)
        yield lambda: quality.accept_quality(docs, model)

    model = quality.Model(0.0, None, None)
    for at in range(3):
        session = spark.newSession()
        if own:
            session.conf.set(LIMIT, own)
        list(operators(session.createDataFrame([(1, "a text")], "doc_id long, text string")))[at]()
        assert session.conf.get(LIMIT) == (own or str(stages.BATCH_BYTES))
