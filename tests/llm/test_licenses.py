import random
import re
import textwrap
from collections import Counter
from itertools import accumulate, pairwise
from typing import NamedTuple

import pytest
from pyspark.sql.functions import xxhash64

from skyledger.llm import corpus, licenses, reports
from skyledger.llm.license_templates import LICENSE_TEXTS
from skyledger.llm.licenses import scan_licenses
from tests.llm.samples import (
    make_edge_case_documents,
    generate_words,
    table,
    with_conflicting_columns,
)

TEMPLATE_SCHEMA = "license string, text string"


class Match(NamedTuple):
    distance: float
    name: str
    weakness: int
    template: int
    start: int
    end: int


def brute_force(text: str, templates: list[tuple], min_dice: float) -> tuple:
    words = re.findall(r"\w+", text)
    bigrams_by_template = {
        template_id: set(pairwise(template_text.split()))
        for _, template_text, template_id in templates
    }

    def score_span(name: str, template_id: int, start: int, end: int) -> Match:
        bigrams = set(pairwise(words[start:end]))
        template_bigrams = bigrams_by_template[template_id]
        overlap = len(bigrams & template_bigrams)
        return Match(
            -2 * overlap / (len(bigrams) + len(template_bigrams)),
            name,
            len(bigrams ^ template_bigrams) - overlap,
            template_id,
            start,
            end,
        )

    def rank(match: Match) -> tuple:
        return match.weakness, match.distance, match.name

    def suppresses(other: Match, match: Match) -> bool:
        return (
            rank(other) < rank(match)
            and other.start < (match.start + match.end) / 2 < other.end
        )

    def is_related(other: Match, match: Match) -> bool:
        bigrams = bigrams_by_template[match.template]
        return (
            other.name != match.name
            and len(bigrams & bigrams_by_template[other.template]) > len(bigrams) / 2
        )

    scores = []
    for passages in [
        [text],
        text.split("\n\n"),
        text.split("\n"),
        re.split(r"\n|\. ", text),
    ]:
        for span in pairwise(
            accumulate(
                (len(re.findall(r"\w+", passage)) for passage in passages), initial=0
            )
        ):
            scores.append(
                min(
                    score_span(name, template_id, *span)
                    for name, _, template_id in templates
                )
            )
    for name, template_text, template_id in templates:
        length = len(template_text.split())
        scores += [
            score_span(name, template_id, start, start + length)
            for start in range(len(words) - length + 1)
        ]
    candidates = [match for match in scores if -match.distance >= min_dice]
    aligned = [
        match
        for match in candidates
        if not any(
            other.template == match.template and suppresses(other, match)
            for other in candidates
        )
    ]
    selected = []
    for match in sorted(aligned, key=rank):
        selected += [match] * (
            not any(
                suppresses(other, match) and is_related(other, match)
                for other in selected
            )
        )
    best_matches = [match[:2] for match in selected]
    if not best_matches:
        return None, None, []
    return (
        min(best_matches)[1],
        -min(best_matches)[0],
        sorted({name for _, name in best_matches}),
    )


@pytest.mark.parametrize("min_dice, block_bigrams", [(0.5, 100), (0.8, 1000)])
def test_pruning_preserves_all_matches(spark, monkeypatch, min_dice, block_bigrams):
    monkeypatch.setattr(licenses, "_BLOCK_BIGRAMS", block_bigrams)
    rng = random.Random(0)

    def generate_text(n_words: int, separators: list[str]) -> str:
        return "".join(
            rng.choice("abcde") + rng.choice(separators) for _ in range(n_words)
        )

    templates = [
        (f"licence {index % 20}", generate_text(rng.randint(2, 25), [" "]))
        for index in range(30)
    ]
    rows = [
        (doc_id, generate_text(rng.randint(1, 40), [" "] * 20 + [". ", "\n", "\n\n"]))
        for doc_id in range(400)
    ]
    invalid_templates = [(None, "a b"), ("x", None), ("y", "a")]
    findings = scan_licenses(
        table(spark, rows),
        table(spark, templates + invalid_templates, TEMPLATE_SCHEMA),
        min_dice,
    )
    templates_with_ids = (
        table(spark, templates, TEMPLATE_SCHEMA)
        .select("*", xxhash64("license", "text"))
        .collect()
    )
    expected = [
        (doc_id, *brute_force(text, templates_with_ids, min_dice))
        for doc_id, text in rows
    ]
    assert sorted(findings.collect()) == expected
    assert 20 < sum(row[1] is not None for row in expected) < len(rows)


def test_detects_notice_variants_without_false_positives_on_edge_cases(spark):
    code = "\n".join(" ".join(generate_words(line, 9)) for line in range(3000))
    gpl_comment = "\n".join(
        f" * {line}" for line in LICENSE_TEXTS["GPL-2.0"].splitlines()
    )
    spaced_clauses = re.sub(
        r"\n(?=\d\.)", "\n\n", LICENSE_TEXTS["BSD-3-Clause"]
    ).replace("\n", "\n# ")
    # The copyright holders are fictional.
    notices = {
        "MIT License\n\nCopyright (c) 2020 Nobody\n" + LICENSE_TEXTS["MIT"]: ["MIT"],
        f"/*{gpl_comment}\n */\n{code}": ["GPL-2.0"],
        LICENSE_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Acme"): [
            "BSD-3-Clause"
        ],
        f"{spaced_clauses}\n{code}": ["BSD-3-Clause"],
        f"// SPDX-License-Identifier: GPL-3.0-or-later\n{code}": ["GPL-3.0"],
        "# SPDX-License-Identifier: LGPL-2.0": ["LGPL-2.0"],
        "# SPDX-License-Identifier: Unheard": [],
        f"{code}\nLICENCED UNDER CC-BY-NC 4.0": ["CC-BY-NC-4.0"],
        "(c) Acme. All rights reserved. Released under the MIT licence.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "They studied at MIT and lost their driving license under the bridge.": [],
    }
    rows = make_edge_case_documents() + list(enumerate(notices, 100))
    findings = scan_licenses(with_conflicting_columns(table(spark, rows))).collect()
    expected = Counter(
        (doc_id, tuple(notices.get(text, ()))) for doc_id, text in set(rows)
    )
    assert Counter((row.doc_id, tuple(row.licenses)) for row in findings) == expected


def buried(notice: str, lines_before: int = 200) -> str:
    """Rewrap the notice and embed it in synthetic text with no blank lines."""
    lines = [" ".join(generate_words(line, 9)) for line in range(400)]
    return "\n".join(
        lines[:lines_before]
        + textwrap.wrap(" ".join(notice.split()), 60)
        + lines[lines_before:]
    )


def test_detects_rewrapped_licenses_anywhere_in_long_document(spark):
    cases = [
        (name, lines_before)
        for name in LICENSE_TEXTS
        for lines_before in (0, 11, 24, 200, 400)
    ]
    rows = [
        (doc_id, buried(LICENSE_TEXTS[name], lines_before))
        for doc_id, (name, lines_before) in enumerate(cases)
    ]
    expected = [(doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(cases)]
    assert sorted(scan_licenses(table(spark, rows)).collect()) == expected


def test_distinguishes_modified_and_adjacent_licenses_in_long_document(spark):
    bsd2, bsd3 = (
        re.sub(r"\n\d\.", "\n *", LICENSE_TEXTS[f"BSD-{clauses}-Clause"])
        for clauses in (2, 3)
    )
    # The copyright holder is fictional.
    copyright_notice = "Copyright the Friends of the Acme Society. All rights reserved."
    notices = {
        bsd2: ["BSD-2-Clause"],
        bsd3.replace("the copyright holder", "Acme"): ["BSD-3-Clause"],
        copyright_notice + bsd2: ["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"],
        bsd2 + bsd3: ["BSD-2-Clause", "BSD-3-Clause"],
        LICENSE_TEXTS["MIT"] + LICENSE_TEXTS["ISC"]: ["ISC", "MIT"],
        "Licensed under the GNU General Public License, version 2."
        + LICENSE_TEXTS["GPL-3.0"]: ["GPL-2.0", "GPL-3.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under the Apache License, Version 2.0. " * 3000: ["Apache-2.0"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: Unheard": [],
    }
    findings = scan_licenses(
        table(spark, list(enumerate(map(buried, notices))))
    ).collect()
    assert [row.licenses for row in sorted(findings)] == list(notices.values())


def test_sample_corpus_findings_match_license_mentions(spark, sample_dir):
    findings = (
        reports.license_findings(spark, sample_dir)
        .join(corpus.read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    expected_ids = {
        row.doc_id
        for row in findings
        if re.search("license|rights reserved", row.text, re.IGNORECASE)
    }
    assert {row.doc_id for row in findings if row.license} == expected_ids != set()


def test_handles_empty_inputs(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    assert scan_licenses(
        table(spark, [(1, "a b")]), table(spark, [], TEMPLATE_SCHEMA)
    ).collect() == [(1, None, None, [])]
