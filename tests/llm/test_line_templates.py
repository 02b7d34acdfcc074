"""Line templates on edge cases made up for the tests."""

from support import shuffled_rows
from velomart.llm import line_templates
from velomart.llm.line_templates import drop_recurring_lines

FOOTER = "All rights reserved by the example company since 1999"


def test_empty_table_keeps_its_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, _row int")
    assert drop_recurring_lines(empty).columns == ["doc_id", "text", "_row", "_n_lines", "_n_dropped"]
    assert drop_recurring_lines(empty).count() == 0


def test_repeated_ids_count_as_one_document_and_clashing_columns_stay(spark):
    schema = "doc_id long, text string, _row int, row string, marks int"
    one = [(1, f"own line {w}\n{FOOTER}", 7, "r", i) for i, w in enumerate(("a", "b", "c"))]
    kept = drop_recurring_lines(spark.createDataFrame(one + [(2, FOOTER, 7, "r", 9)], schema)).collect()
    assert all(r._n_dropped == 0 and (r._row, r.row) == (7, "r") for r in kept)
    rows = drop_recurring_lines(spark.createDataFrame(one + [(2, FOOTER, 7, "r", 9), (3, "x\n" + FOOTER, 7, "r", 9)], schema)).collect()
    assert sorted((r.doc_id, r.text, r._row, r.row, r.marks) for r in rows) == sorted(one + [(2, "", 7, "r", 9), (3, "x", 7, "r", 9)])


def test_a_text_of_many_lines_loses_exactly_the_recurring_ones(spark):
    many = [f"{FOOTER}" if i % 3 == 0 else "" if i % 3 == 1 else "word" + chr(97 + i % 26) * (i // 26) for i in range(1200)]
    docs = spark.createDataFrame([(1, FOOTER), (2, FOOTER), (3, "\n".join(many))], "doc_id long, text string")
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}[3]
    assert (found._n_lines, found._n_dropped, found.text) == (1200, 400, "\n".join(line for line in many if line != FOOTER))


def test_lines_of_their_own_are_not_shuffled_to_look_up_templates(spark, monkeypatch):
    shuffled, stored = [], line_templates.stored

    def watched(df, *args, **kwargs):
        if df.columns == ["id", "row", "place", "template"]:
            shuffled.append(shuffled_rows(df))
        return stored(df, *args, **kwargs)

    monkeypatch.setattr(line_templates, "stored", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        own = "\n".join(f"line{chr(97 + i % 26) * (i // 26 + 1)} stands alone" for i in range(200))
        docs = spark.createDataFrame([(i, f"{own}\nPosted by {name} in Sports") for i, name in enumerate(["Anna", "Bert", "Cleo"])], "doc_id long, text string")
        assert sorted((r.doc_id, r._n_dropped) for r in drop_recurring_lines(docs).collect()) == [(0, 0), (1, 201), (2, 201)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(shuffled) == 1 and shuffled[0] < 100
