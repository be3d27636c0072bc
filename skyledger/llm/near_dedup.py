"""Cluster near-duplicate documents using HyperMinHash.

1. Sketch every text and deduplicate identical word sequences, keeping one representative.
2. Apply LSH banding to the sketch registers. Documents with the same band key go into the same bucket.
3. Pair each bucket member with the bucket's hub only, so the number of pairs is linear in the bucket size.
4. Filter pairs by the collision-corrected similarity estimate, then fetch their texts and compare full shingle sets.
5. Non-hub members of a bucket that end up in different components may still be similar, for example when thousands
   share a boilerplate passage. Find those pairs with an exact prefix filter and verify them as in step 4. Large
   candidate sets are processed in rounds, skipping comparisons between components that have already merged.

No step collects a whole bucket or component in one task: buckets are aggregated, and Spark splits skewed joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.corpus import limit_arrow_batches
from skyledger.llm.shingles import JaccardSimilarity
from skyledger.operators.components import connected_components
from skyledger.operators.shaping import as_lookup
from skyledger.sources.workspace import stage_as_parquet, stage_result

_INITIAL_LEADERS = 32
_PREFIX_COLUMNS = ("shingle", "doc_id", "size", "reach")


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) input row.

    ``component_id`` is the smallest id in the connected component of similar texts, and that document is kept.
    There are no false-positive edges. A pair exactly at the default threshold is missed about once in a million.

    Null or blank texts have no shingles and form singleton components. Texts are never truncated. Rows with a null id
    are never linked and are kept with a null ``component_id``. Duplicate input rows each produce an output row. Each
    id is a single node, so different texts with the same id may merge their components. Extra columns are ignored, and
    empty input returns an empty result.
    """
    limit_arrow_batches(docs.sparkSession)
    return stage_result(
        docs.sparkSession,
        lambda: _group_near_duplicates(docs.select("doc_id", "text"), similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Filter ``docs`` to the documents that ``find_near_duplicates`` keeps, preserving all columns.

    Rows with the same id are treated as one document, so all are retained if any of them is kept.
    """
    keep_flags = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    return docs.join(
        stage_as_parquet(keep_flags.filter(~col("kept")).select("doc_id")),
        "doc_id",
        "left_anti",
    )


def _group_near_duplicates(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    sketches = stage_as_parquet(_compute_sketches(texts, similarity).drop("text"))
    can_link = col("doc_id").isNotNull() & (col("size") > 0)
    by_digest = sketches.filter(can_link).groupBy("digest")
    representatives = by_digest.agg(
        F.min("doc_id").alias("node"), first("registers").alias("sketch")
    )
    bucket_members = stage_as_parquet(
        _find_candidate_buckets(representatives, similarity)
    )
    candidate_texts = texts.join(
        bucket_members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    candidate_docs = stage_as_parquet(
        _compute_sketches(candidate_texts, similarity).drop("digest")
    )
    components = _build_components(bucket_members, candidate_docs, similarity)

    digest_components = representatives.select("digest", "node").join(
        components, "node", "left"
    )
    component_id = when(can_link, coalesce("component", "node")).otherwise(
        col("doc_id")
    )
    return sketches.join(as_lookup(digest_components), "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    return texts.select("*", similarity.sketch("text").alias("sketch")).select(
        "doc_id", "text", "sketch.*"
    )


def _find_candidate_buckets(
    representatives: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``company`` for LSH buckets with at least two members.

    ``company`` is the total size of a document's buckets. It is highest for the text that the others derive from.
    """
    bands = representatives.select(
        col("node").alias("doc_id"), explode(similarity.bands("sketch")).alias("bucket")
    )
    # Count ids rather than rows so that both join branches read the same columns and reuse the sketch shuffle.
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(count("doc_id").alias("count"))
        .filter(col("count") > 1)
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    return bands.join(as_lookup(shared_buckets), "bucket").select(
        "bucket", "doc_id", total_bucket_size.alias("company")
    )


def _build_components(
    bucket_members: DataFrame, candidate_docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute connected components of similar documents, returning ``node`` and ``component`` for each linked one."""
    hubs = bucket_members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id"))["doc_id"].alias("other_id")
    )
    hub_pairs = stage_as_parquet(
        bucket_members.join(as_lookup(hubs), "bucket")
        .filter(col("doc_id") != col("other_id"))
        .drop("company")
    )
    components = stage_as_parquet(
        connected_components(_verify_pairs(hub_pairs, candidate_docs, similarity))
    )

    prefix_index = stage_as_parquet(
        _build_prefix_index(
            _find_unresolved_documents(hub_pairs, components).join(
                candidate_docs, "doc_id"
            ),
            similarity,
        )
    )
    n_leaders = _INITIAL_LEADERS
    has_pending = not prefix_index.isEmpty()
    while has_pending:
        prefix_candidates = _filter_prefix_candidates(
            prefix_index, similarity, n_leaders
        )
        edges = _verify_pairs(
            _pair_with_leaders(prefix_candidates, similarity),
            candidate_docs,
            similarity,
        )
        if not edges.isEmpty():
            components = stage_as_parquet(connected_components(components.union(edges)))
        pending = prefix_candidates.filter(~col("leads"))
        prefix_index = _with_component(pending.select(*_PREFIX_COLUMNS), components)
        n_leaders = 4 * n_leaders
        has_pending = not pending.filter("is_stray").isEmpty()
    return components


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs that pass both the estimated and exact similarity checks."""

    def join_both_sides(id_pairs: DataFrame, *columns: str) -> DataFrame:
        lookup = candidate_docs.select("doc_id", *columns)
        return id_pairs.join(lookup, "doc_id").join(
            lookup.toDF("other_id", *(f"other_{name}" for name in columns)), "other_id"
        )

    with_sketches = join_both_sides(
        pairs.select("doc_id", "other_id").distinct(), "registers", "size"
    )
    likely_pairs = with_sketches.filter(
        similarity.seems_to_hold("registers", "size", "other_registers", "other_size")
    )
    verified_pairs = join_both_sides(
        likely_pairs.select("doc_id", "other_id"), "text"
    ).filter(similarity.holds("text", "other_text"))
    return stage_as_parquet(verified_pairs.select("doc_id", "other_id"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, col("doc_id") == col("node"), "left")
    return joined.select(
        *df.columns, coalesce("component", "doc_id").alias("component")
    )


def _find_unresolved_documents(
    hub_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return documents, with their ``component``, that share a bucket with a non-hub member of another component."""
    members = _with_component(hub_pairs.select("bucket", "doc_id"), components)
    return (
        members.join(_find_cross_component_keys(members, "bucket"), "bucket")
        .select("doc_id", "component")
        .distinct()
    )


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component, with their ``frequency``."""
    spans_components = F.min("component") < F.max("component")
    key_stats = df.groupBy(key).agg(
        count("*").alias("frequency"), spans_components.alias("spans_groups")
    )
    return as_lookup(key_stats.filter("spans_groups").drop("spans_groups"))


def _build_prefix_index(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Index each shingle that could be the rarest one a document shares with a similar document in another component.

    ``reach`` is an upper bound on that overlap: the number of the document's cross-component shingles that are at least
    as frequent. Documents with enough unique content produce no rows, however common the rest is. See Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    shingles = docs.select(
        "doc_id",
        "component",
        "size",
        explode(similarity.hashed_set("text")).alias("shingle"),
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("frequency"), "shingle"))
        .cast("long")
    )
    ranked = shingles.join(
        _find_cross_component_keys(shingles, "shingle"), "shingle"
    ).withColumn("reach", max_overlap)
    return ranked.filter(
        similarity.is_enough(col("reach"), col("size"), col("reach"))
    ).drop("frequency")


def _filter_prefix_candidates(
    prefix_index: DataFrame, similarity: JaccardSimilarity, n_leaders: int
) -> DataFrame:
    """Keep prefix rows whose overlap bound meets the threshold against the smallest set indexed under their shingle.

    ``is_stray`` flags rows outside the component with the most documents for that shingle. About ``n_leaders`` of these
    are sampled per shingle (all, if there are fewer) and flagged as ``leads``. Sampling hashes the document id, so the
    same few documents are chosen as leaders across shingles.
    """
    component_stats = prefix_index.groupBy("shingle", "component").agg(
        count("*").alias("count"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("main"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.min("size").alias("smallest"),
    )
    can_meet_threshold = similarity.is_enough(
        col("reach"), col("size"), col("smallest")
    )
    candidates = prefix_index.join(
        as_lookup(shingle_stats.filter(col("strays") > 0)), "shingle"
    ).filter(can_meet_threshold)
    is_outside_main = col("component") != col("main")
    hash_fraction = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    is_leader = is_outside_main & (hash_fraction * col("strays") < n_leaders)
    return stage_as_parquet(
        candidates.select(
            *_PREFIX_COLUMNS,
            "component",
            is_outside_main.alias("is_stray"),
            is_leader.alias("leads"),
        )
    )


def _pair_with_leaders(
    prefix_candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Join leaders to other components' documents on shingle, keeping pairs whose overlap bounds meet the threshold."""
    leaders = prefix_candidates.filter("leads").select(
        "shingle", struct("*").alias("other")
    )
    component = col("component")
    other_component = col("other.component")
    is_unique_pair = when(col("leads"), component < other_component).otherwise(
        component != other_component
    )
    can_meet_threshold = similarity.is_enough(
        least("reach", "other.reach"), col("size"), col("other.size")
    )
    pairs = prefix_candidates.join(leaders, "shingle").filter(
        is_unique_pair & can_meet_threshold
    )
    return pairs.select("doc_id", col("other.doc_id").alias("other_id"))
