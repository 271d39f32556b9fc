"""Test the effect of each pipeline stage. The credential and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    token_ids,
)
from tidemark.scratch import materialize_as_table

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(n, generate_text(n, 200)) for n in range(20)]
UPPERCASE_DOC = (20, generate_text(20, 200).upper())
DUPLICATE_DOCS = [
    (21, CLEAN_DOCS[0][1]),
    (22, replace_random_words(CLEAN_DOCS[1][1], 0, 2)),
]
CONTAMINATED_DOC = (23, f"{generate_text(23, 100)} {BENCHMARK_ITEM}")
DOC_WITH_SECRET = (24, f"{generate_text(24, 200)} password = not-a-real-one")
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS[:7], 30),
    (None, generate_text(40, 200)),
    CLEAN_DOCS[5],
]
ROWS = [
    *CLEAN_DOCS,
    UPPERCASE_DOC,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    DOC_WITH_SECRET,
    *EDGE_CASE_DOCS,
]
EXPECTED_DOCS = [*CLEAN_DOCS, (24, f"{generate_text(24, 200)} [SECRET]")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs, dropped_ids = documents(spark, ROWS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_as_table(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs, result)
        )
        dropped_ids.append(input_ids - output_ids)
        docs = result
    assert dropped_ids == [{20, *range(30, 37)}, {21, 22, None}, {23}, set()]
    assert sorted(docs.collect()) == documents(spark, EXPECTED_DOCS).collect()


def test_run_packs_exactly_the_retained_documents(spark, data_dir):
    segments = corpus_pipeline.run(spark, data_dir)
    token_counts = dict(segments.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in EXPECTED_DOCS
    }


@pytest.mark.parametrize(
    "name, n_rows", [*zip(dict(corpus_pipeline.STAGES), [0, 1, 3, 3, 3])]
)
def test_stages_handle_empty_input_and_null_rows(spark, data_dir, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    empty_docs = documents(spark, [])
    assert stage(spark, empty_docs, data_dir).collect() == []
    null_docs = spark.createDataFrame(
        [{"doc_id": 1}, {"doc_id": 1}, {}], empty_docs.schema.toNullable()
    )
    assert len(stage(spark, null_docs, data_dir).collect()) == n_rows
