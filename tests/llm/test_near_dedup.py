import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import corpus, hyperminhash, reports
from skyledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from skyledger.llm.shingles import JaccardSimilarity
from tests.llm.samples import (
    lower_ascii,
    make_edge_case_documents,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)


def brute_force(
    rows: list[tuple], width: int = 5, threshold_percent: int = 75
) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = split_words(lower_ascii(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and clusters[a] is not clusters[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    cluster_ids = {None: None} | {
        doc_id: min(members) for doc_id, members in clusters.items()
    }
    return Counter(
        (
            doc_id,
            len(get_shingles(text)),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


def collect_near_duplicates(spark, rows: list[tuple], *similarity_args) -> Counter:
    return Counter(
        map(
            tuple,
            find_near_duplicates(
                table(spark, rows), JaccardSimilarity(*similarity_args)
            ).collect(),
        )
    )


def assign_doc_ids(texts: list[list[str]]) -> list[tuple]:
    return list(
        zip(random.Random(1).sample(range(10_000), len(texts)), map(" ".join, texts))
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = corpus.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert Counter(
        map(tuple, reports.near_duplicate_groups(spark, sample_dir).collect())
    ) == brute_force(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    groups_df = find_near_duplicates(
        with_conflicting_columns(table(spark, make_edge_case_documents()))
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force(
        make_edge_case_documents()
    )


def test_finds_all_matches_at_threshold_in_chains_and_in_skewed_buckets(spark):
    texts = []
    for num_shingles in (4, 8, 40, 400, 4000):
        for num_shared in (num_shingles * 3 // 4, num_shingles * 3 // 4 - 1):
            words = generate_words((num_shingles, num_shared), num_shingles + 4)
            texts += [words, words[: num_shared + 4]]
    chain_words = generate_words("chain", 400)
    texts += [chain_words[start : start + 100] for start in range(0, 120, 10)]
    # The boilerplate is the hub of every LSH bucket, but its similarity to the texts containing it is below the threshold.
    boilerplate = generate_words("boilerplate", 100)
    texts += [boilerplate] + [
        boilerplate + generate_words(("own", i), 40) for i in range(150)
    ]
    texts += [
        boilerplate
        + generate_words(("own", i), 40)[:21]
        + generate_words(("end", i), 19)
        for i in range(0, 150, 3)
    ]
    rng = random.Random(2)
    original = generate_words("original", 200)
    for mutation_rate in np.linspace(0, 0.06, 150):
        texts.append(
            [
                word if rng.random() > mutation_rate else f"{word}{rng.randrange(3)}"
                for word in original
            ]
        )
    assert collect_near_duplicates(spark, assign_doc_ids(texts)) == brute_force(
        assign_doc_ids(texts)
    )


def test_resolves_large_bucket_with_few_similar_pairs_iteratively(spark):
    rng = random.Random(4)
    original = generate_words("absent original", 100)
    mutations = [rng.sample(range(5, 95), 3) for _ in range(300)]
    texts = [
        [
            f"{word}{positions}" if i in positions else word
            for i, word in enumerate(original)
        ]
        for positions in mutations
    ]
    assert collect_near_duplicates(spark, assign_doc_ids(texts)) == brute_force(
        assign_doc_ids(texts)
    )


def test_shared_passages_with_custom_shingle_width_and_threshold(spark):
    rng = random.Random(3)
    passages = [generate_words(("part", i), 12) for i in range(14)]
    rows = assign_doc_ids(
        [sum(rng.sample(passages, rng.randint(3, 7)), []) for _ in range(120)]
    )
    assert collect_near_duplicates(spark, rows, 2, 70) == brute_force(rows, 2, 70)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words("kept", 100))
    docs = with_conflicting_columns(
        table(
            spark, [(3, text + " more"), (5, text), (7, None), (8, None), (None, text)]
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 7, 8, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_near_duplicates(spark, []) == Counter()


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    return hyperminhash.build_registers(np.sort(hashes))


def test_register_encodes_leading_zeros_and_mantissa_of_bucket_minimum():
    min_hash = (3 << 56) | (0b0001_1000000001 << 42)
    registers = build_sketch(np.array([min_hash, (3 << 56) | (1 << 55)], np.uint64))
    assert registers[3] == (3 + 1) << 10 | 0b1000000001
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize(
    "size, shared", [(20, 15), (700, 600), (5000, 2000), (5000, 0)]
)
def test_jaccard_estimates_are_unbiased(size, shared):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (1500, 2 * size - shared), np.uint64
    )
    left, right = (
        np.array([build_sketch(row) for row in side])
        for side in (hashes[:, :size], hashes[:, -size:])
    )
    sizes = np.full(len(hashes), size)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert abs(
        estimates.mean() - shared / (2 * size - shared)
    ) < 3 * estimates.std() / np.sqrt(len(estimates))


def test_empty_buckets_do_not_cause_band_key_collisions_for_short_texts():
    sketches = np.array(
        [
            build_sketch(row)
            for row in np.random.default_rng(0).integers(0, 2**64, (300, 6), np.uint64)
        ]
    )
    keys = hyperminhash.band_keys(sketches, hyperminhash.band_width(0.75))
    assert len(np.unique(keys)) == keys.size == 300 * 51
