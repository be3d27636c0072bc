from pyspark.sql import functions as F

from skyledger.llm import corpus, reports
from skyledger.llm.__main__ import main
from skyledger.llm.chat_trees import read_chat_trees
from tests.comparison import assert_same_rows
from tests.llm.samples import generate_words, table


def test_written_chat_trees_can_be_read_back(spark, sample_dir, tmp_path):
    main(["formatted_chats", "--data", sample_dir, "--output", str(tmp_path / "trees")])
    conversations = read_chat_trees(spark.read.parquet(str(tmp_path / "trees")))
    assert (
        sum(len(row.turns) for row in conversations.collect())
        == corpus.conversations(spark, sample_dir).count()
    )


def test_written_texts_exclude_duplicate_passages(spark, tmp_path):
    passage = " ".join(generate_words("passage", 60))
    table(spark, [(1, passage), (2, f"Before\n{passage} after")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "texts_without_repeats",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "texts"),
        ]
    )
    deduplicated = spark.read.parquet(str(tmp_path / "texts"))
    assert dict(deduplicated.select("doc_id", "text").collect()) == {
        1: passage,
        2: "Before\nafter",
    }


def test_written_schedule_matches_report_word_counts(spark, sample_dir, tmp_path):
    main(["mix_schedule", "--data", sample_dir, "--output", str(tmp_path / "schedule")])
    sampled_counts = (
        spark.read.parquet(str(tmp_path / "schedule"))
        .groupBy("key.doc_id")
        .agg(F.sum("n_words"))
    )
    assert_same_rows(
        sampled_counts,
        reports.source_mix(spark, sample_dir)
        .filter("taken > 0")
        .select("doc_id", "taken"),
    )
