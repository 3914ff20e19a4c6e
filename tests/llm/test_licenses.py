"""Test the licence scan against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from importlib.resources import files
from itertools import chain, pairwise

import numpy as np
import pytest

from tests.helpers import get_physical_plan, collect_rows, sql_rows
from tremorcast.llm import queries
from tremorcast.llm.license_templates import TEMPLATES
from tremorcast.llm.licenses import scan_licenses

COPYRIGHT_PATTERN = re.compile(r"(copyright (?:\(c\)|©|\d{4})[^.\n]*)", re.IGNORECASE)


def words(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def bigrams(text):
    return set(pairwise(words(COPYRIGHT_PATTERN.sub("", text))))


def license_text(name):
    return (files("tremorcast.llm") / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


TEMPLATE_BIGRAMS = [
    (name, bigrams(text)) for name, texts in TEMPLATES.items() for text in texts
]
TEMPLATE_SIZES = [len(template) for _, template in TEMPLATE_BIGRAMS]
# `BIGRAM_MATRIX` marks which templates contain each bigram. Row 0 represents all unknown bigrams.
BIGRAM_INDEX = {
    bigram: row
    for row, bigram in enumerate(set().union(*(t for _, t in TEMPLATE_BIGRAMS)), 1)
}
BIGRAM_MATRIX = np.array(
    [
        [bigram in template for _, template in TEMPLATE_BIGRAMS]
        for bigram in [None, *BIGRAM_INDEX]
    ]
)
FULL_TEXT_LICENSES = """Apache-2.0 Artistic-1.0-Perl BSD-2-Clause BSD-3-Clause BSD-3-Clause-Regents CC0-1.0
GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 Unlicense
""".split()
PROSE = "The harbour lay quiet that morning, and nobody had come down to see the boats go out."


def tokenise_segment_variants(text):
    """Return the tokens of each segment, with and without copyright statements."""
    segments = []
    for i, part in enumerate(COPYRIGHT_PATTERN.split(text)):
        if i % 2:
            segments += [([word], []) for word in words(part)]
        else:
            segments += [
                (words(segment),) * 2 for segment in re.split(r"[.!?]\s|\n", part)
            ]
    original, stripped = zip(*segments)
    return [original] if original == stripped else [original, stripped]


def all_matches(segments, threshold):
    """Score every segment span against every template, yielding matches that reach `threshold`."""
    for start in range(len(segments)):
        passage, sizes, tail = {}, [], []
        for segment in segments[start:]:
            passage.update(dict.fromkeys(pairwise(tail + segment)))
            sizes.append(len(passage))
            tail = (tail + segment)[-1:]
        overlap = BIGRAM_MATRIX[
            [0, *(BIGRAM_INDEX.get(bigram, 0) for bigram in passage)]
        ].cumsum(0, np.int32)[sizes]
        dice = 2 * overlap / np.add.outer(sizes, TEMPLATE_SIZES)
        for offset, template_idx in np.argwhere(dice >= threshold).tolist():
            name, _ = TEMPLATE_BIGRAMS[template_idx]
            yield -dice.item(offset, template_idx), -overlap.item(
                offset, template_idx
            ), name, offset + 1, start


def unpruned_findings(text, threshold):
    matches = [
        match
        for segments in tokenise_segment_variants(text)
        for match in all_matches(segments, threshold)
    ]
    accepted = []
    for neg_dice, neg_overlap, name, length, start in sorted(matches):
        competing_overlaps = (
            overlap
            for *_, overlap, lo, hi in accepted
            if lo < start + length and start < hi
        )
        if all(2 * overlap < -neg_overlap for overlap in competing_overlaps):
            accepted.append((name, -neg_dice, -neg_overlap, start, start + length))
    return {(name, dice) for name, dice, *_ in accepted}


def collect_findings(documents, **options):
    scanned_df = (
        scan_licenses(documents, **options).orderBy("doc_id").select("licenses")
    )
    return [
        [(match["license"], match["dice"]) for match in matches]
        for (matches,) in collect_rows(scanned_df)
    ]


def test_ignores_formatting_spelling_variants_and_copyright_holders(corpus):
    commented = "".join(f" * {line}\n" for line in TEMPLATES["MIT"][0].splitlines())
    texts = [
        f"/* Copyright (c) 2020 Example Holder\n{commented} */",
        "Thanks for reading. RELEASED under the   MIT licence! See you.",
        "The license plate was released under the bridge.",
    ]
    assert collect_findings(corpus(texts)) == [[("MIT", 1.0)], [("MIT", 1.0)], []]


@pytest.mark.parametrize("width, margin", [(72, ""), (30, "# "), (100_000, "")])
def test_detects_every_template_in_prose_without_blank_lines(corpus, width, margin):
    texts = []
    for template in chain.from_iterable(TEMPLATES.values()):
        lines = textwrap.wrap(" ".join(template.split()), width, break_long_words=False)
        texts.append("\n".join([PROSE, *(margin + line for line in lines), PROSE]))
    assert collect_findings(corpus(texts)) == [
        [(name, 1.0)] for name, _ in TEMPLATE_BIGRAMS
    ]


def test_adjacent_and_repeated_notices_are_each_reported_once(corpus):
    text = "Released under\nthe MIT License\nLicensed under the\nISC License\n" * 300
    (row,) = scan_licenses(corpus([text])).collect()
    assert list(map(tuple, row.licenses)) == [
        ("ISC", 1.0, "licensed under the\nisc license"),
        ("MIT", 1.0, "released under\nthe mit license"),
    ]


def test_match_can_span_any_number_of_lines(corpus):
    text = TEMPLATES["MPL-2.0"][0].replace("2.0. ", "2.0.\n" + "gap\n" * 3000)
    (((name, dice),),) = collect_findings(corpus([f"{PROSE}{text}{PROSE}"]))
    assert name == "MPL-2.0" and dice > 0.9


def test_nested_match_does_not_suppress_enclosing_license(corpus):
    text = TEMPLATES["MPL-2.0"][0].replace("2.0. ", "2.0. All rights reserved. ")
    (findings,) = collect_findings(corpus([text]))
    assert [name for name, _ in findings] == [
        "LicenseRef-All-Rights-Reserved",
        "MPL-2.0",
    ]


def test_full_text_matches_only_its_own_license(corpus):
    findings = collect_findings(corpus(list(map(license_text, FULL_TEXT_LICENSES))))
    assert findings == [
        [(name.removesuffix("-Regents"), 1.0)] for name in FULL_TEXT_LICENSES
    ]


def test_modified_license_takes_precedence_over_all_rights_reserved(
    spark, corpus, tmp_path
):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    # The copyright holder and the licence modifications are fictional test data.
    header = "Copyright 2020 Acme.\nAll rights reserved.\n"
    texts = [
        header + license_text(name).replace("COPYRIGHT HOLDER", "AUTHOR")
        for name in names
    ]
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.license_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.license, row.licenses) for row in result] == [
        (name, f"{name},LicenseRef-All-Rights-Reserved") for name in names
    ]


def test_detects_notice_inside_copyright_statement(corpus):
    # The copyright holders are fictional test data.
    texts = [
        "Copyright (c) 2020 Acme, released under the MIT License.",
        "Copyright 2020 Acme, all rights reserved.",
        "Copyright © Acme and Sons all rights reserved licensed under CC BY-SA 4.0",
        "Released under\nCopyright 2020 Acme and Sons\nthe MIT License",
        "Copyright 2020 The MIT Press.",
    ]
    mit = ("MIT", 1.0)
    reserved = ("LicenseRef-All-Rights-Reserved", 1.0)
    expected = [[mit], [reserved], [("CC-BY-SA-4.0", 1.0), reserved], [mit], []]
    assert collect_findings(corpus(texts)) == expected


def test_custom_templates_break_ties_by_name(corpus):
    templates = {"b": ["free for all"], "a": ["Free, for all", "word"]}
    assert collect_findings(corpus(["free for all"]), templates=templates) == [
        [("a", 1.0)]
    ]
    assert collect_findings(corpus(["free for all"]), templates={}) == [[]]


def test_edge_case_rows_pass_through(odd_documents, odd_rows):
    assert scan_licenses(odd_documents).columns == [*odd_documents.columns, "licenses"]
    assert collect_findings(odd_documents) == [[]] * len(odd_rows)


def test_query_detects_notices_without_shuffle(spark, small_data):
    expected = {
        doc_id: ",".join(sorted({name for name, _ in unpruned_findings(text, 0.8)}))
        for doc_id, text in sql_rows(small_data, "SELECT doc_id, text FROM documents")
    }
    result_df = queries.license_scan(spark, small_data)
    assert dict(collect_rows(result_df.select("doc_id", "licenses"))) == expected
    assert any(expected.values()) and "Exchange" not in get_physical_plan(result_df)
