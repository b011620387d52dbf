"""Every stage of the corpus pipeline on small made-up tables."""

import pytest

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("name,stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_keeps_clean_documents_and_takes_odd_ones(spark, sf001, name, stage):
    rows = [(1, "Plain words of one short text.", "en", "a", 30), (2, "More of them, but in another order!", "en", "a", 35),
            (3, None, None, None, None), (4, "", "en", None, 0), (5, "words " * 3000, None, "a", 18000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, sf001)
    assert {1, 2} <= {r["doc_id"] for r in kept.select("doc_id").collect()}
    if (name, stage) != STAGES[-1]:
        assert kept.columns == docs.columns
    assert stage(spark, docs.limit(0), sf001).count() == 0
