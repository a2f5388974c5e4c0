"""Each stage of the corpus pipeline, and all of them, on rows built here.

All texts and credentials are made up for the tests.
"""

import random

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, number long, row string"
random.seed(11)
PLAIN = [" ".join(random.choices([f"word{i}" for i in range(900)], k=120)) for _ in range(12)]


def table(spark, texts):
    """Rows of ``(doc_id, text)`` with further columns named like those that the stages use."""
    rows = [(i, text, "en", "web", None if text is None else len(text), "i", 7, "r") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def left(df):
    return sorted(((row.doc_id, row.text) for row in df.collect()), key=repr)


def test_rejected_documents_go(spark):
    docs = table(spark, [(1, PLAIN[0]), (1, PLAIN[0]), (2, "too short"), (3, None), (4, ""), (5, "same three words " * 40)])
    kept = pipeline.keep_good_documents(spark, docs, "")
    assert left(kept) == [(1, PLAIN[0])] * 2 and kept.columns == docs.columns


def test_repeated_lines_stay_in_one_document(spark):
    line = "This line is found in three documents."
    docs = table(spark, [*[(i, f"{PLAIN[i]}\n{line}") for i in range(3)], (3, None), (None, line)])
    cleaned = pipeline.drop_repeated_lines(spark, docs, "")
    expected = [(0, PLAIN[0]), (1, PLAIN[1]), (2, f"{PLAIN[2]}\n{line}"), (3, None), (None, line)]
    assert left(cleaned) == sorted(expected, key=repr) and cleaned.columns == docs.columns
    assert all(row.n_chars == (None if row.text is None else len(row.text)) for row in cleaned.collect())


def test_near_copies_are_judged_row_by_row(spark):
    near = PLAIN[1] + " end"
    docs = table(
        spark,
        [(5, PLAIN[0]), (5, PLAIN[0]), (6, near), (2, PLAIN[1]), (6, PLAIN[2]), (None, PLAIN[3]), (None, PLAIN[3]), (7, None), (8, None), (9, "")],
    )
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    expected = [(5, PLAIN[0]), (2, PLAIN[1]), (6, PLAIN[2]), (None, PLAIN[3]), (7, None), (8, None), (9, "")]
    assert left(kept) == sorted(expected, key=repr) and kept.columns == docs.columns


def test_secrets_are_replaced(spark):
    docs = table(spark, [(1, "password=hunter22x ok"), (2, None), (3, "")])
    clean = pipeline.redact_secrets(spark, docs, "")
    assert left(clean) == [(1, "[secret] ok"), (2, None), (3, "")] and clean.columns == docs.columns


def test_all_stages_on_a_table(spark, tmp_path):
    line = "This line is found in many documents of the table."
    texts = [(i, f"{text}\n{line}\ntoken=abcdef{i}") for i, text in enumerate(PLAIN)]
    table(spark, [*texts, (90, texts[4][1] + " copy"), (91, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == set(range(12))
    places = {}
    for row in packed:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in places.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:], strict=False))
        assert pieces[0][0] == 0 and sum(pieces[-1]) <= 1024


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stages_take_empty_tables(spark, stage):
    assert stage(spark, table(spark, [(1, "")]).limit(0), "").count() == 0
