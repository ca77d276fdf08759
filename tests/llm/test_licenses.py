"""Tests for detecting license statements in prose. The modified statements are synthetic."""

import textwrap

import pytest

from loadloom.llm.license_templates import LicenseTemplate, standard_templates
from loadloom.llm.licenses import scan_licenses
from loadloom.llm.queries import license_report
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    load_sample_texts,
)
from tests.support import values

MIT_NOTICE = standard_templates()[0].text


def planted(statement: str, seed: int = 0) -> str:
    return f"{generate_text(seed, 150)}.\n{statement}\n{generate_text(seed + 1, 150)}"


def test_detects_every_template_reformatted_as_comment(spark):
    templates = dict(enumerate(standard_templates()))
    texts = {
        n: planted(textwrap.indent(textwrap.fill(template.text.upper(), 40), " * "), n)
        for n, template in templates.items()
    }
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "licenses"
    )
    assert actual == {n: ([template.license],) for n, template in templates.items()}


def test_reports_minor_differences_and_rejects_substantive_changes(spark):
    statements = [
        MIT_NOTICE.replace("any person", "anybody"),
        MIT_NOTICE.replace("is hereby granted", "is not granted"),
        "Distributed under the GNU General Public License, version 4.",
        "This is not released under the MIT License.",
        "She lost her driving license and had no permission to go.",
    ]
    texts = dict(enumerate(map(planted, statements)))
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "findings"
    )
    ((finding,),) = actual.pop(0)
    assert (finding["license"], finding["differences"]) == (
        "MIT",
        ["any person>anybody"],
    )
    assert texts[0][finding["start"] : finding["end"]] == statements[0].rstrip(".")
    assert list(actual.values()) == [([],)] * 4


def test_handles_edge_cases_and_multiple_statements_per_document(spark):
    statements = (
        "Licensed under CC BY-NC 4.0. Parts: MIT licence. All rights reserved.\n"
    )
    texts = make_edge_case_texts() | {
        1: f"{generate_text(0, 30_000)} {statements}",
        2: statements * 150,
    }
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "findings.license"
    )
    expected = ["CC-BY-NC-4.0", "MIT", "LicenseRef-All-Rights-Reserved"]
    assert actual == dict.fromkeys(make_edge_case_texts(), ([],)) | {
        1: (expected,),
        2: (expected * 150,),
    }


def test_sample_report_matches_phrase_search(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0-only": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    assert collect_by_doc_id(license_report(spark, sample_dir), "licenses") == {
        doc_id: (",".join(name for name, phrase in phrases.items() if phrase in text),)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }


def test_custom_templates_with_ties_duplicate_rows_and_missing_cue(spark):
    statement = "Shared under the garden club license for members"
    docs = make_documents_df(spark, [(None, statement), (1, statement), (1, statement)])
    result_df = scan_licenses(
        docs,
        [LicenseTemplate("First", statement), LicenseTemplate("Second", statement)],
    )
    assert values(result_df, "doc_id", "licenses") == [
        (None, ["First"]),
        *[(1, ["First"])] * 2,
    ]
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(docs, [LicenseTemplate("Unreachable", "do as you please")])


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
