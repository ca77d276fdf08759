"""Tests for language identification on held-out documents."""

import statistics
import zlib

from pyspark.sql import functions as F

from loadloom.llm.language import fit_dictionaries, identify_languages
from loadloom.llm.queries import language_report
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, stored, values

TO_GREEK = str.maketrans("abdefghiklmnoprstuv", "αβδεφγηικλμνοπρστυω")


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")}
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    actual = collect_by_doc_id(
        language_report(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    assert {doc_id for doc_id, row in actual.items() if row[0]} == set(held_out_ids)
    assert (
        statistics.fmean(actual[doc_id][1] == labels[doc_id] for doc_id in held_out_ids)
        > 0.97
    )
    assert actual.keys() == labels.keys() and all(
        0 <= row[2] <= 1 for row in actual.values()
    )

    # Deliberately corrupt the held-out labels to check that predictions do not depend on them.
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(5)
    lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(F.col("lang"))
    docs.withColumn("lang", lang).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_by_doc_id(
            language_report(spark, str(tmp_path)), "held_out", "lang_pred", "score"
        )
        == actual
    )


def test_handles_edge_cases_and_classifies_on_full_text(spark):
    examples = [(generate_text(n, 100), "latin") for n in range(30)] * 2
    examples += [
        (generate_text(n, 100).translate(TO_GREEK), "greek") for n in range(20)
    ]
    examples += [(None, "nothing"), ("123", "digits"), ("words", None)]
    training_df = add_conflicting_columns(
        create_df(spark, "text string, lang string", examples)
    )
    dictionaries = fit_dictionaries(training_df)
    assert list(dictionaries) == ["latin", "greek"]

    mostly_greek = generate_text(50, 2000) + generate_text(51, 8000).translate(TO_GREEK)
    texts = make_edge_case_texts() | {
        1: mostly_greek,
        2: generate_text(52, 50).upper(),
        3: "12 + 34",
    }
    actual = collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), dictionaries),
        "lang",
        "closest",
    )
    assert [actual[doc_id][0] for doc_id in (1, 2, 9007)] == ["greek", "latin", "latin"]
    assert {actual[doc_id] for doc_id in (3, -(2**63), 9001, 9002)} == {("und", "und")}


def test_ties_are_undetermined_and_duplicate_rows_are_preserved(spark):
    dictionary = generate_text(0, 500).encode()
    docs = make_documents_df(
        spark,
        [
            (None, generate_text(1, 50)),
            (1, generate_text(1, 50)),
            (1, generate_text(1, 50)),
        ],
    )
    result_df = identify_languages(docs, {"first": dictionary, "second": dictionary})
    assert (
        values(result_df, "closest", "score", "margin", "lang")
        == [("first", 0.5, 0, "und")] * 3
    )


def test_handles_empty_input(spark):
    assert fit_dictionaries(create_df(spark, "text string, lang string", [])) == {}
    assert values(
        identify_languages(make_documents_df(spark, {1: "text"}), {}), "lang"
    ) == [("und",)]
    assert identify_languages(
        make_documents_df(spark, []), {"en": b"some text"}
    ).isEmpty()
