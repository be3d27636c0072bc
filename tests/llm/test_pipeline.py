from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm import corpus
from skyledger.sources.workspace import stage_as_parquet
from tests.comparison import assert_same_rows, new_staged_tables
from tests.llm.samples import (
    make_edge_case_documents,
    generate_words,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def write_folder(
    spark, folder, documents: list, labels: list, benchmark_items: list
) -> str:
    with_conflicting_columns(table(spark, documents, DOCUMENT_SCHEMA)).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = {100 + i: " ".join(generate_words(i, 60 + i)) for i in range(40)}
    # Synthetic low-quality text.
    noisy_texts = {
        200 + i: "### ".join(generate_words(("junk", i), 60 + 4 * i)) for i in range(10)
    }
    question = " ".join(generate_words("question", 12))
    injected_texts = {
        300: clean_texts[100],
        301: clean_texts[101] + " postscript",
        302: " ".join(generate_words("leak", 50)) + f" {question}",
    }
    rows = [
        (doc_id, text, None, f"source {doc_id % 4}")
        for doc_id, text in (clean_texts | noisy_texts | injected_texts).items()
    ]
    rows += [(doc_id, text, None, None) for doc_id, text in make_edge_case_documents()]
    labels = [
        (doc_id, int(doc_id in clean_texts)) for doc_id in clean_texts | noisy_texts
    ]
    data_dir = write_folder(spark, tmp_path, rows, labels, [(1, question)])

    docs, removed_by_stage = corpus.read_documents(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage_as_parquet(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        before, after = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (docs, output_df)
        )
        removed_by_stage[name], docs = before - after, output_df
    assert removed_by_stage == {
        "quality": Counter(noisy_texts.keys()),
        "exact_dedup": Counter([1, 2, 6, 6, None, 100]),
        "near_dedup": Counter([5, 7, 13, 15, 301]),
        "decontamination": Counter([302]),
    }

    mixed_rows = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    total_words = sum(
        len(row.text.encode().split()) for row in docs.collect() if row.text
    )
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        1.5 * total_words, abs=3
    )
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2


def test_rerun_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    with new_staged_tables(spark) as remaining_tables:
        full_run_df = corpus_pipeline.run(spark, sample_dir)
    assert len(remaining_tables) == 1

    completed_stages = corpus_pipeline.STAGES[:3]
    pending_stages = corpus_pipeline.STAGES[3:]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages)
    corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    failing_stubs = [
        (name, lambda *_: pytest.fail("a finished stage ran again"))
        for name, _ in completed_stages
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stubs + pending_stages)
    assert_same_rows(corpus_pipeline.run(spark, sample_dir, str(tmp_path)), full_run_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [], [])).collect()
        == []
    )
