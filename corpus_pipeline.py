"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir`` is the
data directory containing the labels and the benchmark. The four filters return input rows unchanged, regardless of
column names, and every stage returns an empty DataFrame for empty input. Texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import corpus, mixing, quality
from skyledger.llm.decontamination import BenchmarkIndex
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.near_dedup import drop_near_duplicates
from skyledger.llm.reports import SOURCE_WEIGHTS
from skyledger.session import build_session
from skyledger.sources.workspace import stage_resumable_result, stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the labels. Null text is scored as empty text."""
    labels = corpus.read_labels(spark, sf_dir).filter(~corpus.is_held_out())
    return quality.train_from_labels(quality.extract_features(docs), labels).keep_good(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null matches empty text, and identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark passage. Rows with null or empty text are kept."""
    return BenchmarkIndex(corpus.read_benchmark(spark, sf_dir)).drop_contaminated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Null counts as a source; texts with no words are dropped.

    Returns one row per sampled occurrence of a document, with ``epoch``, ``taken`` and ``slot`` added or replaced.
    """
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.mix_documents(docs, mixing.schedule_blocks(sizes, targets))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, progress_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage to read.

    Each output is deleted once the next is written, so the working directory holds at most two. If ``progress_dir``
    is set, all are checkpointed there instead, and a rerun on the same data resumes after the last completed stage.
    """
    return _run_stages(STAGES, spark, sf_dir, progress_dir)


def _run_stages(
    stages: Sequence[tuple], spark: SparkSession, sf_dir: str, progress_dir: str | None
) -> DataFrame:
    if not stages:
        return corpus.read_repartitioned_documents(spark, sf_dir)
    *upstream_stages, (name, stage) = stages

    def compute() -> DataFrame:
        return stage(
            spark, _run_stages(upstream_stages, spark, sf_dir, progress_dir), sf_dir
        )

    return (
        stage_resumable_result(spark, compute, progress_dir, name)
        if progress_dir
        else stage_result(spark, compute)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with the documents, the labels and the benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--progress",
        help="folder that keeps each stage's result, so that a rerun can go on from it",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.progress).write.parquet(args.output)
