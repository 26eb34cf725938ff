"""Search measures against reference SQL, and folder jobs against the table jobs."""

from __future__ import annotations

import os

import pytest

from corpusflow.plans import corpus as C
from corpusflow.plans import folders, search

from conftest import assert_same_rows, rows


@pytest.mark.parametrize("name", ["inverted_index", "file_keywords", "collocations", "next_word_accuracy"])
@pytest.mark.parametrize("place", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, place):
    tables = request.getfixturevalue(place)
    assert_same_rows(getattr(search, name)(spark, tables), getattr(search, name.upper() + "_SQL"), tables)


def test_folder_jobs_equal_table_jobs(spark, sf0001, scratch):
    inputs = set()
    for row in spark.read.parquet(f"{sf0001}/text_files.parquet").select("dir", "file_id", "body").collect():
        folder = os.path.join(scratch, row["dir"].strip("/").replace("/", "-"))
        os.makedirs(folder, exist_ok=True)
        inputs.add(folder)
        with open(os.path.join(folder, f"{row['file_id']}.txt"), "w", encoding="utf-8", newline="") as file:
            file.write(row["body"])
    out = os.path.join(scratch, "counts")
    assert rows(folders.folder_word_count(spark, sorted(inputs), out)) == rows(C.word_counts(spark, sf0001))
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    with pytest.raises(FileExistsError):
        folders.folder_word_count(spark, sorted(inputs), out)
    assert rows(folders.folder_next_word(spark, sorted(inputs))) == rows(C.next_word(spark, sf0001))
