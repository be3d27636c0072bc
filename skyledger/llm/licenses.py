"""Detect license notices in documents by matching word bigrams against templates with the Dice coefficient.

A notice may be a sentence, line, paragraph or whole file, so passages at all four levels are compared. It may also
start and end anywhere in a longer text, so each template is compared with every sliding window of the same word count.
Words are lowercased alphanumeric runs; whitespace, punctuation, comment markers and the "licence"/"license" spelling
are ignored.

Two exact filters prune the candidate templates for each passage. A coefficient of at least ``d`` requires an overlap
of at least ``d / (2 - d)`` of either set. This bounds the ratio of the set sizes (length filter), and the passage must
contain a bigram from any subset of the template larger than the number of bigrams it may miss (prefix filter). Only
built-in Spark functions are used, and only ids and matches are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.corpus import row_key, text_or_empty
from skyledger.llm.license_templates import build_standard_templates
from skyledger.llm.running_totals import with_exclusive_prefix_sums
from skyledger.operators.shaping import evaluate_once
from skyledger.sources.workspace import stage_as_parquet

_WORD = r"[\p{L}\p{N}]+"
# A line with no words ends a paragraph, except before a numbered clause, which stays with its introductory text.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n(?![^\p{L}\p{N}]{0,16}\d[.)]\s)"
_SENTENCE_BREAK = r"[.!?]\s"
# Bigrams per broadcast block (about 30 MB), exceeded by at most one template. Each block requires a corpus scan.
_BLOCK_BIGRAMS = 1_000_000
# Bin size in words for the range join between matches. Avoids an all-pairs comparison in texts with many notices.
_BIN_WORDS = 64
_RANK_FIELDS = ("weakness", "distance", "license")
# Tolerance so that floating-point rounding cannot tighten a bound.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, best ``license``, its ``dice`` score and a sorted list of all ``licenses``.

    ``templates`` has ``license`` and ``text`` columns. Each passage is matched to its closest template, and each window
    to the template it was sized for, provided the score reaches ``min_dice``. When similar templates match at the same
    location, only the match with the highest count of shared minus differing bigrams is kept. This prevents a license
    from being misidentified as a shorter one that it contains. Ties are broken by license name. If nothing matches, as
    for null or blank text, ``license`` and ``dice`` are null and ``licenses`` is empty.

    Texts are never truncated. Rows with the same id and text are treated as one document, and a null id is treated as
    a regular id. Templates with a null field or fewer than two words are ignored, as are extra columns. Empty input
    returns an empty result.
    """
    templates = (
        build_standard_templates(docs.sparkSession) if templates is None else templates
    )
    texts = docs.select(row_key().alias("key"), "text")
    template_bigrams = _build_template_bigrams(templates)
    last_block = template_bigrams.agg(F.max("block")).first()[0] or 0
    blocks = [template_bigrams.filter(col("block") == n) for n in range(last_block + 1)]
    matches = reduce(
        DataFrame.union,
        (stage_as_parquet(_find_matches(texts, block, min_dice)) for block in blocks),
    )
    windows, passages = (
        matches.filter(col("is_window") == is_window).drop("is_window")
        for is_window in (True, False)
    )
    resolved_matches = _resolve_overlapping_matches(
        windows.unionByName(_best_match_per_span(passages)), template_bigrams
    )
    all_docs = resolved_matches.unionByName(
        texts.select("key"), allowMissingColumns=True
    )
    doc_licenses = all_docs.groupBy("key").agg(
        F.min("match").alias("best"),
        sort_array(collect_set("match.license")).alias("licenses"),
    )
    return doc_licenses.select(
        "key.doc_id", "best.license", (-col("best.distance")).alias("dice"), "licenses"
    )


def _best_match_per_span(matches: DataFrame) -> DataFrame:
    return matches.groupBy("key", "start", "end").agg(F.min("match").alias("match"))


def _resolve_overlapping_matches(
    matches: DataFrame, template_bigrams: DataFrame
) -> DataFrame:
    """Drop matches outranked by an overlapping match of the same template or of a related license.

    A competing match is related if its template contains most of this template's bigrams. Unrelated notices are all
    kept. Only a retained match can suppress a related one, so suppression is iterated until convergence.
    """
    ranked = matches.select(
        "*",
        "match.template",
        struct(*(f"match.{name}" for name in _RANK_FIELDS)).alias("rank"),
    )
    remaining = stage_as_parquet(
        _drop_outranked_matches(
            ranked, ranked, col("template") == col("rival.template")
        )
    )
    is_related = 2 * F.size(array_intersect("wanted", "rival.wanted")) > F.size(
        "wanted"
    )
    is_conflict = (col("match.license") != col("rival.match.license")) & is_related
    prev_count = 0
    while (count := remaining.count()) != prev_count:
        with_bigrams = remaining.join(
            template_bigrams.select("template", "wanted"), "template"
        )
        top_matches = _drop_outranked_matches(with_bigrams, with_bigrams, is_conflict)
        remaining = stage_as_parquet(
            _drop_outranked_matches(with_bigrams, top_matches, is_conflict).drop(
                "wanted"
            )
        )
        prev_count = count
    return remaining.select("key", "match")


def _drop_outranked_matches(
    matches: DataFrame, other_matches: DataFrame, is_conflict: Column
) -> DataFrame:
    """Drop matches whose midpoint lies inside a conflicting match (aliased ``rival``) with a lower ``rank`` value."""
    bins = sequence(floor(col("start") / _BIN_WORDS), floor(col("end") / _BIN_WORDS))
    binned_others = other_matches.select(
        struct(*other_matches.columns).alias("rival"), explode(bins).alias("cell")
    )
    midpoint = (col("start") + col("end")) / 2
    is_same_bin = (col("key") == col("rival.key")) & (
        floor(midpoint / _BIN_WORDS) == col("cell")
    )
    is_covered = (col("rival.start") < midpoint) & (midpoint < col("rival.end"))
    return matches.join(
        binned_others,
        is_same_bin & is_covered & (col("rival.rank") < col("rank")) & is_conflict,
        "left_anti",
    )


def _find_matches(
    texts: DataFrame, template_bigrams: DataFrame, min_dice: float
) -> DataFrame:
    """Return a ``match`` and word span [``start``, ``end``) for each passage and window that matches a template."""
    min_overlap = min_dice / (2 - min_dice) - _EPSILON
    max_set_size, max_length = (
        value or 1
        for value in template_bigrams.agg(
            F.max(F.size("wanted")), F.max("length")
        ).first()
    )
    anchors = _select_anchor_bigrams(template_bigrams, min_overlap)
    passages = _best_match_per_span(
        _score_candidates(
            _find_candidate_passages(
                texts, template_bigrams, anchors, min_overlap, max_set_size
            ),
            min_dice,
        )
    )
    windows = _score_candidates(
        _find_candidate_windows(
            texts, template_bigrams, anchors, min_overlap, max_length
        ),
        min_dice,
    )
    return passages.withColumn("is_window", lit(False)).union(
        windows.withColumn("is_window", lit(True))
    )


def _score_candidates(candidates: DataFrame, min_dice: float) -> DataFrame:
    """Keep candidates whose ``bigrams`` reach ``min_dice`` against ``wanted``. The best ``match`` sorts first."""
    with_overlap = evaluate_once(
        candidates, "shared", F.size(array_intersect("bigrams", "wanted"))
    )
    n_shared = col("shared")
    n_total = F.size("bigrams") + F.size("wanted")
    dice = 2 * n_shared / n_total
    n_differing = n_total - 2 * n_shared
    match = struct(
        (-dice).alias("distance"),
        "license",
        (n_differing - n_shared).alias("weakness"),
        "template",
    )
    return with_overlap.filter(dice >= min_dice).select(
        "key", "start", "end", match.alias("match")
    )


def _find_candidate_passages(
    texts: DataFrame,
    template_bigrams: DataFrame,
    anchors: DataFrame,
    min_overlap: float,
    max_set_size: int,
) -> DataFrame:
    """Return the passage-template pairs that pass the length and prefix filters."""
    size = F.size("bigrams")
    passages = evaluate_once(
        _split_passages(texts), "bigrams", _distinct_bigrams(col("words"))
    ).filter(size * min_overlap <= max_set_size)
    within_bounds = (size >= col("wanted_size") * min_overlap) & (
        size * min_overlap <= col("wanted_size")
    )
    probes = passages.withColumn("end", col("start") + F.size("words")).withColumn(
        "bigram", explode("bigrams")
    )
    return (
        probes.join(broadcast(anchors), "bigram")
        .filter(within_bounds)
        .join(broadcast(template_bigrams), "template")
    )


def _find_candidate_windows(
    texts: DataFrame,
    template_bigrams: DataFrame,
    anchors: DataFrame,
    min_overlap: float,
    max_length: int,
) -> DataFrame:
    """Generate each template's sliding windows over the text chunks that contain an anchor and enough of its bigrams.

    Chunks are twice ``max_length`` long and overlap by half, so every window fits in the chunk where it starts.
    """
    tokenized = evaluate_once(texts, "words", _hash_words(_normalize_text())).filter(
        F.size("words") > 1
    )
    with_bigrams = evaluate_once(tokenized, "in_order", _hash_bigrams(col("words")))
    with_offsets = with_bigrams.withColumn(
        "offset", explode(sequence(lit(0), F.size("in_order") - 1, lit(max_length)))
    )
    chunks = evaluate_once(
        with_offsets, "stretch", F.slice("in_order", col("offset") + 1, 2 * max_length)
    )
    probes = chunks.select(
        "key", "offset", "stretch", explode(array_distinct("stretch")).alias("bigram")
    )
    with_anchors = template_bigrams.join(
        anchors.groupBy("template").agg(collect_list("bigram").alias("anchors")),
        "template",
    )
    hits = probes.join(broadcast(anchors), "bigram").join(
        broadcast(with_anchors), "template"
    )
    max_shift = least(F.size("stretch") - col("length"), lit(max_length - 1))
    has_min_overlap = (
        F.size(array_intersect("stretch", "wanted")) >= col("wanted_size") * min_overlap
    )
    is_first_hit = col("bigram").eqNullSafe(
        array_min(array_intersect("stretch", "anchors"))
    )
    candidate_chunks = hits.filter((max_shift >= 0) & has_min_overlap & is_first_hit)
    windows = candidate_chunks.withColumn("shift", explode(sequence(lit(0), max_shift)))
    start = col("offset") + col("shift")
    with_spans = windows.withColumns({"start": start, "end": start + col("length") + 1})
    return evaluate_once(
        with_spans,
        "bigrams",
        array_distinct(F.slice("stretch", col("shift") + 1, col("length"))),
    )


def _build_template_bigrams(templates: DataFrame) -> DataFrame:
    """Return each template's ``license``, bigram set (``wanted``), ``length`` in bigrams and broadcast ``block``."""
    valid_templates = templates.select("license", "text").dropna().distinct()
    tokenized = evaluate_once(
        valid_templates.withColumn("template", xxhash64("license", "text")),
        "words",
        _hash_words(_normalize_text()),
    )
    length = greatest(F.size("words") - 1, lit(0)).alias("length")
    bigram_sets = tokenized.select(
        "template", "license", _distinct_bigrams(col("words")).alias("wanted"), length
    )
    with_offsets = with_exclusive_prefix_sums(
        bigram_sets,
        {"before": F.size("wanted")},
        [],
        shiftright("template", 56),
        ["template"],
    )
    return stage_as_parquet(
        with_offsets.withColumn("block", floor(col("before") / _BLOCK_BIGRAMS))
    )


def _select_anchor_bigrams(
    template_bigrams: DataFrame, min_overlap: float
) -> DataFrame:
    """Select each template's rarest bigrams for the prefix filter, taking one more than a match is allowed to miss."""
    bigrams = template_bigrams.select(
        "template",
        F.size("wanted").alias("wanted_size"),
        explode("wanted").alias("bigram"),
    )
    with_frequency = bigrams.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("bigram"))
    )
    rarest_first = Window.partitionBy("template").orderBy("sharers", "bigram")
    ranked = with_frequency.withColumn("place", row_number().over(rarest_first))
    return ranked.filter(
        col("place") <= col("wanted_size") * (1 - min_overlap) + 1
    ).drop("sharers", "place")


def _split_passages(texts: DataFrame) -> DataFrame:
    """Return the ``start`` offset and ``words`` of each sentence and of each multi-part line, paragraph and text."""

    def split_sentences(line: Column) -> Column:
        return transform(split(line, _SENTENCE_BREAK), _hash_words)

    def split_lines(paragraph: Column) -> Column:
        return transform(split(paragraph, "\n"), split_sentences)

    def build_passages(segments: Column, depth: int) -> Column:
        words = segments
        for _ in range(depth):
            words = transform(words, flatten)
        part_counts = transform(segments, lambda segment: F.size(segment))
        passages = arrays_zip(
            _passage_offsets(words).alias("start"),
            words.alias("words"),
            part_counts.alias("parts"),
        )
        return F.filter(passages, lambda passage: passage.parts > 1)

    with_paragraphs = evaluate_once(
        texts,
        "paragraphs",
        transform(split(_normalize_text(), _PARAGRAPH_BREAK), split_lines),
    )
    paragraphs = col("paragraphs")
    lines = flatten(paragraphs)
    all_passages = concat(
        build_passages(flatten(lines), 0),
        build_passages(lines, 1),
        build_passages(paragraphs, 2),
        build_passages(array(paragraphs), 3),
    )
    return with_paragraphs.select("key", inline(all_passages)).drop("parts")


def _passage_offsets(passages: Column) -> Column:
    """Compute each passage's word offset. Avoids appending to an accumulator array, which would take quadratic time."""
    all_but_last = F.slice(passages, 1, F.size(passages) - 1)
    countdowns = flatten(
        transform(all_but_last, lambda words: sequence(F.size(words), lit(0)))
    )
    zero_indices = array_compact(
        transform(countdowns, lambda remaining, index: when(remaining == 0, index))
    )
    return concat(
        array(lit(0)),
        transform(zero_indices, lambda index, zeros_before: index - zeros_before),
    )


def _normalize_text() -> Column:
    return replace(lower(text_or_empty()), lit("licenc"), lit("licens"))


def _hash_words(text: Column) -> Column:
    """Tokenize the text and return a 64-bit hash of each word."""
    return transform(
        regexp_extract_all(text, lit(_WORD), 0), lambda word: xxhash64(word)
    )


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_hash_bigrams(words))


def _hash_bigrams(words: Column) -> Column:
    n_bigrams = greatest(F.size(words) - 1, lit(0))
    first_words = F.slice(words, 1, n_bigrams)
    second_words = F.slice(words, 2, n_bigrams)
    return zip_with(
        first_words, second_words, lambda first, second: xxhash64(first, second)
    )
