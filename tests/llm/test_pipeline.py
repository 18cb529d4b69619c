"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.made_up import DOCUMENTS_SCHEMA


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in df.select("doc_id").collect()}


def test_each_stage_removes_its_injected_document(
    spark, build, data_dir, corpus, tmp_path
):
    labelled_df = corpus.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    original = (
        labelled_df.filter("quality = 1").orderBy("n_chars", ascending=False).first()
    )
    # Inject a corrupted text, a duplicate with one space removed, and one with an extra word.
    injected_texts = [
        original.text.replace(" ", "### "),
        original.text.replace(" ", "", 1),
    ]
    injected_texts += [original.text + " again"]
    docs_df = corpus.union(
        build.table(DOCUMENTS_SCHEMA, enumerate(injected_texts, start=10_000))
    )
    stage_ids = [collect_doc_ids(docs_df)]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs_df.schema == corpus.schema
        stage_ids.append(collect_doc_ids(docs_df))
    remaining_injected = [
        sorted(n - 10_000 for n in ids if n >= 10_000) for ids in stage_ids[1:4]
    ]
    assert remaining_injected == [[1, 2], [2], []]
    assert (
        stage_ids[0]
        > stage_ids[1]
        > stage_ids[2]
        > stage_ids[3]
        > stage_ids[4]
        == stage_ids[5]
    )
    assert len(stage_ids[3]) > 0.7 * len(stage_ids[0])


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, build, request, tmp_path, table
):
    docs_df = request.getfixturevalue(table)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    build.table("doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pieces_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert collect_doc_ids(pieces_df) <= collect_doc_ids(docs_df) - {1, 2, 6}
    token_totals_df = pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    assert_rows_equal(
        token_totals_df.drop("doc_tokens"), token_totals_df.drop("sum(length)")
    )
