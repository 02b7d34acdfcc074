"""The pipeline's stages on rows made up for the tests, and the whole pipeline on the smallest tables."""

import collections
import os

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from support import shuffled_rows
from velomart.llm import near_copies
from velomart.llm.segmentations import default_model
from velomart.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, found):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in found], SCHEMA)


def test_line_stage_drops_documents_of_which_nothing_is_left(spark):
    footer = "Subscribe to our weekly letter for more of this"
    docs = rows(spark, [(1, footer, "a"), (2, footer, "a"), (3, "own words\n" + footer, "a"), (4, None, "a"), (5, "", "a"), (None, "alone", "a")])
    found = corpus_pipeline.lines(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in found if r.text) == [(0, "alone", 5), (1, footer, len(footer)), (3, "own words", 9)]
    assert {r.doc_id for r in found if not r.text} == {4, 5}


def test_mix_stage_repeats_and_drops_whole_documents(spark):
    made = [(i, f"word{i} " * 40, "big" if i % 10 else "small") for i in range(400)] + [(None, "no id", "big"), (900, "", "big"), (901, None, None)]
    docs = rows(spark, made)
    found = corpus_pipeline.mix(spark, docs, "")
    assert found.columns == docs.columns
    times = collections.Counter(r.doc_id for r in found.collect())
    assert times[None] == 1 and not times[900] and not times[901]
    assert set(times.values()) <= {1, 2}
    sizes = collections.Counter()
    for i, text, source in made[:400]:
        sizes[source] += times[i] * 40
    whole = 400 * 40
    # 'big' has five parts of seven of one and a half times all words; 'small' stops at twice its size.
    assert abs(sizes["small"] - 2 * 40 * 40) <= 80 and abs(sum(sizes.values()) - 1.5 * whole) <= 0.02 * whole


def test_near_duplicate_stage_folds_copies_while_they_are_one_row(spark, monkeypatch):
    shuffled, stored = [], near_copies.stored

    def watched(df, *args, **kwargs):
        if df.columns == ["band", "id"]:
            shuffled.append(shuffled_rows(df))
        return stored(df, *args, **kwargs)

    monkeypatch.setattr(near_copies, "stored", watched)
    texts = [" ".join(f"w{i // 2}x{k}" for k in range(30)) for i in range(20)]
    found = corpus_pipeline.near_duplicates(spark, rows(spark, [(i, t, "a") for i, t in enumerate(texts)]), "")
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 20, 2))
    assert len(shuffled) == 1 and shuffled[0] <= 20


def test_whole_pipeline(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    found = corpus_pipeline.run(spark, tables)
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_model())
    documents = read_table(spark, tables, "documents")
    texts = {r.doc_id: r.text for r in documents.collect()}
    good = {r.doc_id for r in read_table(spark, tables, "labels").where("quality = 1 and toxic = 0").collect()}
    whole = 0
    for r in found.collect():
        text = pieces.decode(list(r.pieces))
        assert set(text.split()) <= set(texts[r.doc_id].split())
        whole += text == texts[r.doc_id]
    assert whole > 0
    accepted = corpus_pipeline.quality(spark, documents, tables)
    assert accepted.columns == documents.columns
    assert accepted.where(F.col("doc_id").isin(list(good))).count() >= 0.9 * documents.where(F.col("doc_id").isin(list(good))).count()


def test_segmentation_stage_returns_several_samples(spark):
    texts = {1: "several words to cut into pieces", 2: "another text with other words"}
    found = corpus_pipeline.segmentations(spark, rows(spark, [(i, t, "a") for i, t in texts.items()]), "").collect()
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert all(pieces.decode(list(r.pieces)) == texts[r.doc_id] for r in found)
    assert collections.Counter(r.doc_id for r in found) == {1: 2, 2: 2} and len({tuple(r.pieces) for r in found}) == 4
