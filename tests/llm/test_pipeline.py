"""The whole corpus pipeline on a small corpus."""

import corpus_pipeline
from tests.llm.helpers import folder


def test_pipeline_encodes_what_its_stages_keep(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder('sf0.001')}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder("sf0.001")).collect()
    assert 0.5 * len(docs) < len({r.doc_id for r in rows}) == len(rows) < len(docs)
    assert {r.doc_id for r in rows} < set(docs)
    assert all(len(r.token_ids) <= len((docs[r.doc_id] or "").encode()) for r in rows)
    assert sum(len(r.token_ids) > 0 for r in rows) > 0.9 * len(rows)
