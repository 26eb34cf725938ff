"""Every text_files job against its DuckDB reference SQL, on two table folders."""

from __future__ import annotations

import pytest

from corpusflow.plans import corpus as C

from conftest import assert_same_rows

JOBS = [
    "text_lines", "line_offsets", "case_folded_lines", "directory_union_lines", "boundary_tokens",
    "whitespace_tokens", "clean_bigram_pairs", "word_count", "word_count_folded", "word_count_by_directory",
    "word_count_per_file", "word_count_sorted", "document_frequency", "top_words", "top_words_per_directory",
    "initial_count", "initial_count_by_directory", "bigram_count", "bigram_count_export", "next_word",
    "next_word_by_directory", "top_next_words", "identity_line_dump", "corpus_volume_report",
    "file_format_report",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(C, name)(spark, sf001), getattr(C, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["word_count", "line_offsets", "next_word", "file_format_report", "top_words"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(C, name)(spark, odd), getattr(C, name.upper() + "_SQL"), odd)
