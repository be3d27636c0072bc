"""Reports that run each operator on a full table with its production settings.

Long outputs are reported as SHA-256 digests, so that two runs or two corpora can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
)

from skyledger.llm import corpus, mixing, quality
from skyledger.llm.chat_digests import digest_conversations
from skyledger.llm.chat_trees import build_chat_trees, read_chat_trees
from skyledger.llm.decontamination import BenchmarkIndex
from skyledger.llm.exact_dedup import find_exact_copies
from skyledger.llm.language_id import train_language_model
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.near_dedup import find_near_duplicates
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.token_counts import length_histogram

SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate group."""
    return find_near_duplicates(corpus.read_repartitioned_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    held_out = corpus.is_held_out().alias("held_out")
    docs = corpus.read_repartitioned_documents(spark, data_dir).select(
        "doc_id", held_out, "text", "lang"
    )
    predictions = train_language_model(docs.filter(~col("held_out"))).predict(docs)
    return predictions.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the passages found in earlier documents, plus the removed spans."""
    return remove_repeated_passages(
        corpus.read_repartitioned_documents(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document duplicate earlier documents, with a digest of the remaining words."""
    remaining_words = array_join(
        regexp_extract_all("text", lit(corpus.WORD_REGEX), 0), " "
    )
    deduped_df = texts_without_repeats(spark, data_dir)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_words).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    copies = find_exact_copies(corpus.read_documents(spark, data_dir))
    return copies.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format the turns as prefix trees, read them back and digest each conversation."""
    return digest_conversations(read_chat_trees(build_chat_trees(turns)))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations as token prefix trees."""
    return build_chat_trees(corpus.conversations(spark, data_dir))


def mix_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix schedule for a data loader: the document word ranges assigned to each slot."""
    return mixing.schedule_blocks(*_compute_sizes_and_targets(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for the training mix."""
    sizes, targets = _compute_sizes_and_targets(spark, data_dir)
    return mixing.count_sampled_words(
        sizes, targets, mixing.schedule_blocks(sizes, targets)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    index = BenchmarkIndex(corpus.read_benchmark(spark, data_dir))
    docs = corpus.read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    overlaps = index.mark(docs).select("doc_id", "overlap.*")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    features_df = quality.extract_features(
        corpus.read_repartitioned_documents(spark, data_dir)
    )
    model = quality.train_from_labels(
        features_df, corpus.read_labels(spark, data_dir).filter(~corpus.is_held_out())
    )
    score = model.score(col("features"))
    scored_df = features_df.select(
        "doc_id", corpus.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(corpus.read_repartitioned_documents(spark, data_dir))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with the corpus size after truncating at each length."""
    return length_histogram(corpus.read_repartitioned_documents(spark, data_dir))


def _compute_sizes_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sizes = mixing.compute_document_sizes(
        corpus.read_repartitioned_documents(spark, data_dir)
    )
    return sizes, mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
