"""The corpus pipeline end to end on the smallest tables."""

import corpus_pipeline
from plie.llm.corpus import read_table


def test_every_stage_keeps_the_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2


def test_run_packs_what_is_left(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    assert pieces.count() > 0 and {"doc_id", "sequence_id", "offset"} <= set(pieces.columns)
