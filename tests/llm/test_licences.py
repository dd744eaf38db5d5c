"""Tests for licence detection."""

import random
import re

import pytest

from tests.llm.corpus import (
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset
from tillwind.llm import queries
from tillwind.llm.licence_templates import NOTICES
from tillwind.llm.licences import LicenceTemplate, index_licences

BASE_LICENCE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def _expected_base_report(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = {label: phrase.split() for label, phrase in BASE_LICENCE_PHRASES.items()}
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *BASE_LICENCE_PHRASES.values(),
        *" ".join(BASE_LICENCE_PHRASES.values()).split(),
        "CC BY",
        "UNDER THE",
        "MIT License",
    ]
    texts = (
        "".join(
            rng.choice(parts) + rng.choice(" \n-_, é")
            for _ in range(rng.randint(0, 12))
        )
        for _ in range(800)
    )
    rows = [*enumerate(texts), *make_edge_case_rows(), (-1, "cc by nc " * 100_000)]
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.document_licences(spark, str(tmp_path)).collect()
    assert to_multiset([row[:6] for row in actual]) == to_multiset(
        [(i, *_expected_base_report(text)) for i, text in rows]
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in actual
    )


def _scan(spark, texts: list[str], templates=NOTICES) -> list:
    docs = (
        create_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    return [row.matches for row in index_licences(docs, templates).scan(docs).collect()]


def test_each_notice_matches_only_its_own_licence(spark):
    actual = _scan(spark, [f"/* {template.text.upper()} */" for template in NOTICES])
    assert [{match.label for match in matches} for matches in actual] == [
        {t.label} for t in NOTICES
    ]


def test_edited_notice_matches_unless_key_phrase_changes(spark):
    notice = next(
        template for template in NOTICES if template.text.startswith("Redistribution")
    )
    edited = notice.text.replace("binary forms", "compiled or other forms")
    negated = notice.text.replace("are permitted", "are not permitted")
    key_phrases_only = f"Redistribution and use {'x ' * 9} are permitted provided"
    (match,), *rest = _scan(spark, [f"One two. {edited}", negated, key_phrases_only])
    assert (match.label, match.start) == ("bsd", 2) and 0.8 <= match.score < 1
    assert rest == [[], []]


def test_phrases_do_not_match_across_document_boundaries(spark):
    assert (
        _scan(spark, ["all rights", "reserved all", "", "rights reserved"]) == [[]] * 4
    )


def test_key_phrase_missing_from_template_raises(spark):
    with pytest.raises(ValueError, match="key phrase"):
        _scan(spark, [], [LicenceTemplate("x", "free for all", ("for none",))])
