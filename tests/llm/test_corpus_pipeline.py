"""What the stages of the corpus pipeline keep."""

import corpus_pipeline
from cohortscore.llm import quality


def test_one_row_of_each_document_stays_also_without_an_id(spark):
    # Texts are made up for the test.
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, a + " more"), (None, b), (None, b), (None, c + " more"), (3, c)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (None, b), (3, c)], key=str)


def test_without_labels_all_documents_stay(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, "other text"), (3, None)], "doc_id long, text string")
    for labels in ([], [(9, 1), (10, 0)]):
        model = quality.fit_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert quality.keep_good(documents, model).count() == 3


def test_a_text_stays_when_only_another_text_of_its_id_has_a_copy(spark):
    # Texts are made up for the test.
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    documents = spark.createDataFrame([(1, a), (2, a + " more"), (2, b), (3, b)], "doc_id long, text string").selectExpr(
        "doc_id", "text", "'x' AS _id", "1 AS _new")
    got = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert got.columns == documents.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, a), (2, b)]
