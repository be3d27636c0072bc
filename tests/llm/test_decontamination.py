import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm import corpus, reports
from skyledger.llm.decontamination import BenchmarkIndex
from tests.llm.samples import (
    lower_ascii,
    make_edge_case_documents,
    generate_words,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        results.append(
            (doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids)))
        )
    return results


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = corpus.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force(
            rows, corpus.read_benchmark(spark, sample_dir).collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert Counter(
        map(tuple, reports.benchmark_contamination(spark, sample_dir).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("block_bytes", [150, 1 << 19])
def test_handles_edge_case_rows_with_single_or_multiple_automata(spark, block_bytes):
    question = generate_words("question", 25)
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:20])),
        (10, "one"),
        (None, "éa éa"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (5, "la la"),
        (5, "la la"),
        (6, " ".join(generate_words("ending", 100)[-10:])),
    ]
    rows = make_edge_case_documents() + [
        (20, " ".join(question[:9])),
        (21, "so: " + ",\n".join(question[:10]).upper() + "!"),
        (22, "x" + " ".join(question[:10])),
        (23, " ".join(question[:16] + ["gap"] + question[12:])),
        (24, "someone_one"),
    ]
    index = BenchmarkIndex(table(spark, items, ITEM_SCHEMA), block_bytes=block_bytes)
    docs = with_conflicting_columns(table(spark, rows))
    overlaps = index.mark(docs).select("doc_id", "overlap.*").collect()
    expected = brute_force(rows, items)
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in overlaps
    ) == Counter(expected)

    decontaminated = index.drop_contaminated(docs)
    assert decontaminated.columns == docs.columns
    assert Counter(row.doc_id for row in decontaminated.collect()) == Counter(
        row[0] for row in expected if not row[2]
    )


def test_matches_brute_force_for_all_excerpt_lengths_and_offsets(spark):
    rng = random.Random(0)
    texts = [generate_words(length, length) for length in range(1, 24)] + [
        rng.choices("ab", k=14) for _ in range(8)
    ]
    excerpts = [
        words[start:end]
        for words in texts
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    excerpts += [["before", *words, "after"] for words in excerpts] + [
        rng.choices("ab", k=40) for _ in range(50)
    ]
    items, rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, excerpts)
    )
    overlaps = (
        BenchmarkIndex(table(spark, items, ITEM_SCHEMA))
        .mark(table(spark, rows))
        .select("doc_id", "overlap.*")
    )
    assert sorted(
        (*row[:3], tuple(row.item_ids)) for row in overlaps.collect()
    ) == brute_force(rows, items)


def test_question_and_answer_hit_offsets_refer_to_original_text(spark):
    items = table(
        spark,
        [("q1", "Où est la gare?", "Tout droit.")],
        "item_id string, question string, answer string",
    )
    text = "\U0001f600 Été -- Où  EST\nla (gare) ... et puis TOUT-droit!"
    overlap = (
        BenchmarkIndex(items, ["question", "answer"])
        .mark(table(spark, [(1, text)]))
        .first()
        .overlap
    )
    assert [text[hit.start : hit.end] for hit in overlap.hits] == [
        "Où  EST\nla (gare",
        "TOUT-droit",
    ]
    assert overlap.item_ids == ["q1"]


def test_handles_empty_inputs(spark):
    assert (
        BenchmarkIndex(table(spark, [], ITEM_SCHEMA))
        .drop_contaminated(table(spark, [(1, "a")]))
        .count()
        == 1
    )
    assert (
        BenchmarkIndex(table(spark, [(1, "a")], ITEM_SCHEMA))
        .mark(table(spark, []))
        .collect()
        == []
    )
