"""Tests that the license scan finds every occurrence of a license name and fuzzy-matches lightly edited notices."""

from __future__ import annotations

import math
import random

import pytest

from fumetrace.llm.license_scan import scan_licenses, compute_idf_weights
from fumetrace.llm.license_templates import (
    FAMILY_NAMES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
    exact_template,
)
from fumetrace.llm.queries import license_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    make_documents_df,
    plain_words,
    random_words,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_tuples

MIT_NOTICE = next(notice.wording for notice in NOTICES if notice.label == "mit")


def find_template_matches(templates, text: str | None) -> list[tuple[int, int]]:
    words = plain_words(text)
    tokenized_templates = [plain_words(template.wording) for template in templates]
    return [
        (start, template_id)
        for start in range(len(words))
        for template_id, template_words in enumerate(tokenized_templates)
        if words[start : start + len(template_words)] == template_words
    ]


def find_notices_brute_force(text: str, weights: dict[str, int]) -> list[tuple]:
    """Return (start, template ID, coverage) for each notice match by checking every possible start offset."""
    words_by_pos = dict(enumerate(plain_words(text)))
    matches = []
    for template_id, notice in enumerate(NOTICES):
        notice_words, phrases = plain_words(notice.wording), [
            plain_words(phrase) for phrase in notice.key_phrases
        ]
        positions_by_idf = sorted(
            range(len(notice_words)), key=lambda pos: -weights[notice_words[pos]]
        )
        rare_positions = set(positions_by_idf[: math.ceil(len(notice_words) / 2)])
        phrase_starts = [
            find_template_matches([exact_template("key", phrase)], notice.wording)[0][0]
            for phrase in notice.key_phrases
        ]
        phrase_spans = [
            set(range(phrase_start, phrase_start + len(phrase)))
            for phrase_start, phrase in zip(phrase_starts, phrases)
        ]
        indexed_positions = rare_positions | {
            min(span, key=positions_by_idf.index) for span in phrase_spans
        }
        clusters: list[dict[int, set[int]]] = []
        for start in range(-len(notice_words), len(words_by_pos)):
            if (
                hits := {
                    pos
                    for pos, word in enumerate(notice_words)
                    if words_by_pos.get(start + pos) == word
                }
            ) & indexed_positions:
                if not clusters or start - max(clusters[-1]) > len(notice_words) // 8:
                    clusters.append({})
                clusters[-1][start] = hits
        for cluster in clusters:
            rare_hits = rare_positions & set.union(*cluster.values())
            hit_weight, total_weight = (
                sum(weights[notice_words[pos]] for pos in positions)
                for positions in (rare_hits, rare_positions)
            )
            if hit_weight >= 0.7 * total_weight and all(
                any(span <= hits for hits in cluster.values()) for span in phrase_spans
            ):
                matches.append(
                    (
                        max(min(cluster), 0),
                        template_id,
                        pytest.approx(hit_weight / total_weight),
                    )
                )
    return sorted(matches, key=lambda match: match[:2])


def test_finds_every_phrase_occurrence(spark):
    templates = [
        *FAMILY_NAMES,
        exact_template("echo", "cc cc by cc"),
        exact_template("letter", "k"),
    ]
    rng = random.Random(0)
    fragments = [
        "GNU General",
        "public license",
        "License",
        "apache",
        "MIT",
        "cc",
        "CC",
        "by",
        "bý",
        "mit_",
    ]
    fragments += ["\N{KELVIN SIGN}", "K", "MİT", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        "by",
        "cc by",
        "é😀" * 100_000,
        "word " * 200_000 + "cc-by " * 2000,
    ]
    texts += [
        rng.choice([" ", "-", "\n# "]).join(rng.choices(fragments, k=size))
        for size in range(80)
    ]
    findings_df = scan_licenses(make_documents_df(spark, texts), templates)
    for doc_id, row in collect_by_key(findings_df, "id").items():
        assert row.n_words == len(plain_words(texts[doc_id]))
        assert [
            (match.start, match.template) for match in row.matches
        ] == find_template_matches(templates, texts[doc_id])
    assert findings_df.count() == len(texts)
    assert_no_python_udfs_or_cross_joins(findings_df)


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    edited_notice = MIT_NOTICE.replace(
        "this software", "the Example Widget library"
    ).replace("merge, ", "")
    variants = [
        " ".join(random_words(0, 50)) + "\n * " + edited_notice.replace("\n", "\n * "),
        MIT_NOTICE.replace("is hereby granted", "is not hereby granted"),
        "Permission is hereby granted to park here without restriction.",
        " ".join(reversed(MIT_NOTICE.split())),
    ]
    findings_by_id = collect_by_key(
        scan_licenses(
            make_documents_df(
                spark, [*variants, *(notice.wording for notice in NOTICES)]
            )
        ),
        "id",
    )
    (match,) = findings_by_id[0].matches
    assert (match.label, match.start) == ("mit", 50) and 0.7 < match.coverage < 1
    assert [findings_by_id[doc_id].matches for doc_id in (1, 2, 3)] == [[], [], []]
    for doc_id, notice in enumerate(NOTICES, len(variants)):
        assert findings_by_id[doc_id].matches[0] == (
            0,
            TEMPLATES.index(notice),
            notice.label,
            1,
        )
        assert {match.label for match in findings_by_id[doc_id].matches} == {
            notice.label
        }


def test_edited_notice_results_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for seed in range(60):
        words = [
            word
            for notice in rng.choices(NOTICES, k=2)
            for word in [*notice.wording.split(), *random_words(seed, 9)]
        ]
        for _ in range(seed // 3):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                words, k=rng.randint(0, 2)
            )
        texts.append(" ".join(words[seed % 4 :]))
    documents = make_documents_df(spark, texts)
    weights = compute_idf_weights(documents, NOTICES)
    assert weights["fee"] == math.ceil(
        1000 * math.log(62 / sum("fee" in plain_words(text) for text in texts))
    )
    actual = collect_sorted_tuples(
        scan_licenses(documents, NOTICES, weights=weights), "id", "matches"
    )
    actual = [
        [(match.start, match.template, match.coverage) for match in matches]
        for _, matches in actual
    ]
    assert actual == [find_notices_brute_force(text, weights) for text in texts]
    assert 40 < sum(map(len, actual)) < 110


def test_longest_match_determines_label(spark, tmp_path):
    cases = [
        (
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
            "",
            "cc-by-nc-nd",
            "cc-by-nc-nd",
        ),
        ("Creative Commons Attribution-ShareAlike", "", "cc-by-sa", "cc-by-sa"),
        (
            "Attribution-Non-Commercial-Share Alike 3.0",
            "",
            "cc-by-nc-sa",
            "cc-by-nc-sa",
        ),
        ("Creative Commons Attribution-NoDerivs", "", "cc-by-nd", "cc-by-nd"),
        ("Creative Commons Attribution 4.0 International", "", "cc-by", "cc-by"),
        ("See creativecommons.org/licenses/by-nc/4.0/", "", "cc-by-nc", "cc-by-nc"),
        ("CC BY-NC-ND 4.0", "cc-by", "cc-by,cc-by-nc-nd", "cc-by-nc-nd"),
        ("Text CC BY-SA, figures CC BY", "cc-by", "cc-by,cc-by-sa", "cc-by,cc-by-sa"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "", "gpl", "gpl"),
        ("# SPDX-License-Identifier: LGPL-2.1-only", "", "lgpl", "lgpl"),
        ("SPDX-License-Identifier: MIT", "", "mit", "mit"),
        (
            "Attribution of the painting is doubtful, and it is non-commercial.",
            "",
            "",
            "",
        ),
    ]
    make_documents_df(spark, [case[0] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_tuples(
        license_findings(spark, str(tmp_path)),
        "doc_id",
        "base_labels",
        "labels",
        "prevailing_labels",
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "MIT license"),
        (1, "MIT license"),
        (1, "cc"),
        (None, "cc by"),
        (None, None),
    ]
    documents = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "id", "word", "matches"
    )
    findings_df = scan_licenses(documents).selectExpr(
        "id", "n_words", "size(matches) AS n"
    )
    assert collect_sorted_tuples(findings_df, "id", "n_words", "n") == [
        (None, 0, 0),
        (None, 2, 1),
        (1, 1, 0),
        (1, 2, 1),
    ]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents, [LicenseTemplate("own", "some wording", ("another",))])


@pytest.mark.archive
def test_corpus_license_names_match_brute_force(spark, corpus):
    findings_by_id = collect_by_key(license_findings(spark, corpus), "doc_id")
    for document in read_rows(corpus, "documents"):
        row, matches = findings_by_id[document["doc_id"]], find_template_matches(
            FAMILY_NAMES, document["text"]
        )
        starts = [start for start, _ in matches] or [None]
        labels = {FAMILY_NAMES[template_id].label for _, template_id in matches}
        n_words = len(plain_words(document["text"]))
        assert row[1:6] == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert any("cc-by-nc" in row.labels for row in findings_by_id.values())
