"""Pair counts over a feed and its resends: copies in any order, restarts, and taken-back lines."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from corpusflow.streaming import messages as M

from conftest import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_counts_match_reference_sql(spark, sf0001, tables):
    folder = os.path.join(os.path.dirname(sf0001), tables)
    assert_same_rows(M.stream_bigram_count(spark, folder), M.STREAM_BIGRAM_COUNT_SQL, folder)
