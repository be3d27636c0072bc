"""Tests for physical plan properties that affect scalability, and for recovery from task failures."""

import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from skyledger.llm import corpus, mixing, quality, reports
from skyledger.llm.decontamination import BenchmarkIndex
from skyledger.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from skyledger.llm.near_dedup import find_near_duplicates
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.text_features import FEATURES
from skyledger.session import session_settings
from tests.comparison import assert_same_rows, get_physical_plan, recorded_plans
from tests.test_task_failures import fail_first_task_attempt


@pytest.mark.parametrize("report", [reports.source_mix, reports.license_findings])
def test_mixing_and_license_scans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, report
):
    with recorded_plans(spark) as plans:
        report(spark, sample_dir).collect()
    assert (
        plans
        and re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)) == []
    )


def test_block_scheduling_does_not_broadcast_expanded_slots(spark, sample_dir):
    sizes_df = mixing.compute_document_sizes(corpus.read_documents(spark, sample_dir))
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, [1])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        plan = get_physical_plan(
            mixing.schedule_blocks(sizes_df, targets_df, block_words=4)
        )
    assert set(re.findall(r"BroadcastHashJoin \[(?:coalesce\()?(\w+)", plan)) == {
        "source"
    }


def test_mixing_shuffles_text_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            corpus_pipeline.mix_sources(
                spark, corpus.read_documents(spark, sample_dir), sample_dir
            )
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_filters_process_text_once_without_shuffle(spark, sample_dir):
    docs = corpus.read_documents(spark, sample_dir)
    model = quality.QualityModel((1.0,) * len(FEATURES), 0.0, 0.0)
    for filtered_df in (
        model.keep_good(docs),
        BenchmarkIndex(corpus.read_benchmark(spark, sample_dir)).drop_contaminated(
            docs
        ),
    ):
        assert len(
            re.findall(r"_texts\(", get_physical_plan(filtered_df))
        ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_frequent_duplicates_are_removed_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        drop_exact_duplicates(corpus.read_documents(spark, sample_dir))
    )
    assert re.search(
        r"Exchange hashpartitioning.*Filter \(isnull\(winner.*BroadcastHashJoin",
        plan,
        re.DOTALL,
    )


def test_passage_removal_shuffles_text_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = remove_repeated_passages(corpus.read_documents(spark, sample_dir))
        deduped_df.collect()
    assert (
        get_physical_plan(deduped_df).count(
            "ReadSchema: struct<doc_id:bigint,text:string>"
        )
        == 1
    )


@pytest.mark.parametrize("in_one_file", [True, False])
def test_repartitions_corpus_only_when_cores_would_be_idle(
    spark, sample_dir, tmp_path, in_one_file
):
    num_cores = spark.sparkContext.defaultParallelism
    data_dir = str(tmp_path)
    input_df = reduce(
        DataFrame.union, [corpus.read_documents(spark, sample_dir)] * 2
    ).repartition(1 if in_one_file else num_cores)
    input_df.write.parquet(f"{data_dir}/documents.parquet", compression="none")
    repartitioned_df = corpus.read_repartitioned_documents(spark, data_dir)
    assert ("Exchange" in get_physical_plan(repartitioned_df)) == (
        in_one_file and num_cores >= 4
    )
    assert_same_rows(repartitioned_df, input_df)


@pytest.mark.parametrize(
    "operator", [find_exact_copies, find_near_duplicates, remove_repeated_passages]
)
def test_task_retries_do_not_change_results(spark, sample_dir, operator):
    docs = corpus.read_documents(spark, sample_dir)
    assert_same_rows(operator(fail_first_task_attempt(docs)), operator(docs))
