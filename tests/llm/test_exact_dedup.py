"""Tests for exact deduplication, with and without heavy-hitter digests."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.llm import plans, plans_sql
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    heavy_digests,
    misra_gries,
)
from tests.llm.odd_documents import odd_rows
from tests.support import assert_matches_sql, assert_rows


def brute_force_dedup(rows):
    ids_by_text = {}
    for doc_id, text, _ in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "counters", [1, 6, None], ids=["none heavy", "one heavy", "all heavy"]
)
def test_edge_cases_match_brute_force_with_and_without_heavy_hitters(
    odd_docs, counters
):
    expected = list(brute_force_dedup(odd_rows()))
    assert_rows(find_exact_duplicates(odd_docs, counters), expected)
    deduped_df = drop_exact_duplicates(odd_docs, counters)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows(deduped_df.select("doc_id"), [(row[0],) for row in expected if row[3]])


def test_heavy_digests_excludes_infrequent_digests(spark):
    digest = when(col("id") % 3 == 0, "hot").when(col("id") < 30, "warm")
    df = spark.range(0, 3_000, 1, 5).select(
        col("id").alias("doc_id"),
        coalesce(digest, F.hex("id")).cast("binary").alias("digest"),
    )
    assert_rows(heavy_digests(df, counters=10), [(b"hot", 2_997, 1_000)])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9))), st.integers(1, 5))
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    exact = Counter(sum(batches, []))
    summary = misra_gries(batches, counters)
    assert len(summary) <= counters
    assert all(
        0 <= exact[key] - summary[key] <= exact.total() / (counters + 1)
        for key in exact
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = plans.exact_copies(spark, str(sample_dir))
    assert_matches_sql(result_df, plans_sql.EXACT_DUPLICATES_SQL, sample_dir)


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).isEmpty()
    assert drop_exact_duplicates(documents([])).isEmpty()
