"""Training files and listing pages come back exactly, and broken pages end the query."""

import pytest
from pyspark.sql import types as T

from cohortscore.operators.exemplars import typed_exemplars
from cohortscore.sources.files import exact_csv_scan, exact_csv_sink, listing_pages_scan

ODD_TEXTS = [None, "", " ", "\\N", "\\", "\\\\n", "a\\", 'say "hi"', '"', "a,b", "line\nbreak", "cr\r\nlf", "\r", " padded\t",
             "\\\n", "ünï 💡", "x" * 5000]


def test_exact_csv_keeps_every_text(spark, tmp_path):
    rows = [(i, t, u) for i, (t, u) in enumerate(zip(ODD_TEXTS, reversed(ODD_TEXTS)))]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("a b", T.StringType()),
                           T.StructField("c", T.StringType())])
    exact_csv_sink(spark.createDataFrame(rows, schema), str(tmp_path / "file"))
    assert sorted(map(tuple, exact_csv_scan(spark, str(tmp_path / "file"), schema).collect())) == rows


def test_typed_exemplars_tell_null_from_blank(spark, data_dir):
    exemplars = spark.read.parquet(str(data_dir / "odd" / "exemplars.parquet"))
    texts = {r.row_ord: r for r in exemplars.collect()}
    typed = typed_exemplars(exemplars).collect()
    assert len(typed) == len(texts) and any(r.blank_columns for r in typed) and any(r.stage is None for r in typed)
    for r in typed:
        source = texts[r.row_ord].asDict()
        assert r.null_columns == [c for c in exemplars.columns if source[c] is None]
        assert r.blank_columns == [c for c in exemplars.columns if isinstance(source[c], str) and not source[c].strip()]


def _page(root, number, text):
    (root / f"page_no={number}").mkdir(parents=True)
    (root / f"page_no={number}" / "page.json").write_text(text)


def test_listing_pages_keep_their_order(spark, tmp_path):
    entry = '{"id": %d, "entity": {"id": null, "name": "", "fields": [{"id": "f", "value": "{\\"data\\": 1}"}]}}'
    _page(tmp_path, 10, '{"data": [%s], "pagination": {"nextUrl": null}}' % (entry % 7))
    _page(tmp_path, 9, '{"data": [], "pagination": {"nextUrl": "10"}}')
    _page(tmp_path, 2, '{"data": [%s,\n %s], "pagination": {"nextUrl": "9"}}' % (entry % 5, entry % 5))
    rows = sorted(map(tuple, listing_pages_scan(spark, str(tmp_path)).collect()))
    fields = [("f", '{"data": 1}')]
    assert [(*r[:6], [tuple(f) for f in r[6]]) for r in rows] == [
        (0, 2, 5, None, "", None, fields), (1, 2, 5, None, "", None, fields), (2, 10, 7, None, "", None, fields)]


def test_broken_page_ends_the_query(spark, tmp_path):
    _page(tmp_path, 1, '{"data": [], "pagination": {"nextUrl": "2"}}')
    _page(tmp_path, 2, '{"data": [{"id": 1, ')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        listing_pages_scan(spark, str(tmp_path)).collect()
