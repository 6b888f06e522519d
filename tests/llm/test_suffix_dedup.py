"""Tests for suffix-array deduplication against a brute-force substring index."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm import plans, suffix_dedup
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.prefix_free import PrefixFreeParser
from tallyhouse.llm.suffix_dedup import (
    BATCHES_PER_SUM,
    TRIGGER_COUNT,
    _sum_slot_counts,
    remove_duplicate_substrings,
)
from tallyhouse.session import session_settings
from tallyhouse.sources.scratch import materialize
from tests.llm.odd_documents import odd_rows, generate_text
from tests.support import assert_rows, get_shuffled_columns


def brute_force_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    min_id_by_substring = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(text) - min_length + 1):
            min_id_by_substring.setdefault(text[pos : pos + min_length], doc_id)
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and min_id_by_substring[text[pos : pos + min_length]] < doc_id
            ):
                mask[pos : pos + min_length] = b"x" * min_length
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("\0ab", min_size=24, max_size=70), min_size=1), st.integers(10, 24)
)
def test_prefix_free_suffix_order_matches_sorted_substrings(texts, depth):
    texts = [text.encode() for text in (*texts, texts[0][5:] + texts[-1])]
    data = np.frombuffer(b"".join(texts), np.uint8)
    parser = PrefixFreeParser(depth)
    phrases = parser.parse(
        data, lengths_to_offsets(np.array([len(text) for text in texts]))
    )
    phrase_idx, lookback, is_new = parser.suffix_order(parser.contexts(data, phrases))
    actual = [
        data[pos : pos + depth].tobytes()
        for pos in phrases.position[phrase_idx] - lookback
    ]
    assert actual == sorted(
        t[pos : pos + depth] for t in texts for pos in range(len(t) - depth + 1)
    )
    assert is_new.tolist() == [a != b for a, b in zip(actual, [None, *actual])]


def test_edge_cases_match_brute_force(odd_docs):
    assert_rows(
        remove_duplicate_substrings(odd_docs), brute_force_dedup(odd_rows(), 50)
    )


def test_match_requires_min_length_within_one_document(documents):
    text = generate_text(1, 60).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"#{text[:49]}#{text[51:149]}#{text[3:53]}#"),
    ]
    spans_df = remove_duplicate_substrings(documents(rows)).select("doc_id", "spans")
    assert_rows(spans_df, [(1, []), (2, []), (3, [(150, 200)])])


@pytest.mark.parametrize(
    ("length", "crowd", "segment"), [(50, 4, 97), (13, 10**6, 10**6)]
)
def test_result_is_independent_of_skew_threshold_segment_and_batch_size(
    spark, documents, as_if_large, length, crowd, segment
):
    rng = random.Random(length)
    parts = [generate_text(n, rng.randint(1, 14)) for n in range(8)] + ["z" * 40, "é"]
    ids = rng.sample(range(-50, 50), 60)
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 9)))) for doc_id in ids
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = remove_duplicate_substrings(documents(rows), length, crowd, segment)
        assert_rows(result_df, brute_force_dedup(rows, length))


def test_materialized_text_is_not_reshuffled(odd_docs, as_if_large, monkeypatch):
    shuffles = []

    def materialize_spy(df, *args, **options):
        shuffles.extend(get_shuffled_columns(df))
        return materialize(df, *args, **options)

    monkeypatch.setattr(suffix_dedup, "materialize", materialize_spy)
    final_shuffles = get_shuffled_columns(remove_duplicate_substrings(odd_docs))
    assert shuffles
    assert not any("text" in columns for columns in shuffles)
    # Only long texts, stored outside the `shelf` partitions, are shuffled to join with their spans.
    assert [set(names) for names in final_shuffles if "text" in names] == [
        {"doc_id", "text", "row_id"}
    ]


def test_task_count_scales_with_input_size_even_for_duplicate_rows(
    spark, documents, monkeypatch
):
    text = generate_text(1, 20)
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    rows = (
        [(doc_id, text) for doc_id in (None, 1, 2)]
        * min_tasks
        * suffix_dedup.SHELVES_PER_BUCKET
    )
    monkeypatch.setattr(suffix_dedup, "SHELF_BYTES", 3 * len(text.encode()))
    result_df = remove_duplicate_substrings(documents(rows).repartition(12))
    assert_rows(result_df, brute_force_dedup(rows, 50))
    assert result_df.rdd.getNumPartitions() >= min_tasks
    assert result_df.select(spark_partition_id()).distinct().count() >= min(
        min_tasks, 4
    )


def test_long_texts_are_split_across_partitions(documents, monkeypatch):
    captured_dfs = []
    original_shelve = suffix_dedup._shelve

    def shelve_spy(*args):
        captured_dfs.append(original_shelve(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(suffix_dedup, "_shelve", shelve_spy)
    # Synthetic text with no repeated 50-byte substring.
    text = random.Random(1).randbytes(1_200_000).hex()
    result_df = remove_duplicate_substrings(
        documents([(1, text), (2, f"<{text}>")])
    ).filter("doc_id = 2")
    assert_rows(result_df, [(2, len(text) + 2, [(1, len(text) + 1)], b"<>")])
    sizes = captured_dfs[0].groupBy("shelf").agg(F.sum(F.length("text"))).collect()
    assert max(size for _, size in sizes) < len(text)


def test_handles_rows_without_candidate_substrings(documents):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, None),
        (None, generate_text(1, 20)),
        (3, "short"),
    ]
    assert_rows(
        remove_duplicate_substrings(documents(rows)), brute_force_dedup(rows, 50)
    )


def test_hot_trigger_counts_are_streamed_in_bounded_batches():
    hot, twice, once, scattered, overflow = range(5)
    counts = [(hot, segment, 3) for segment in range(10 * BATCHES_PER_SUM)]
    counts = [
        (twice, 0, 1),
        (hot, -1, 0),
        (overflow, 0, 2**31 - 1),
        *counts,
        (twice, 1, 1),
    ]
    counts += [(once, 0, 1), (scattered, 0, 0), (overflow, 1, 5)]
    packed = (count.tobytes() for count in np.array(counts, TRIGGER_COUNT))
    batches = list(
        _sum_slot_counts(pa.record_batch({"counts": [entry]}) for entry in packed)
    )
    assert max(map(len, batches)) <= BATCHES_PER_SUM
    rows = [tuple(row.values()) for row in pa.concat_batches(batches).to_pylist()]
    assert sorted(row[:2] for row in rows) == sorted(
        (s, t) for t, s, _ in counts if t != once
    )
    expected_totals = [(hot, 30 * BATCHES_PER_SUM), (twice, 2), (overflow, 2**31 - 1)]
    assert sorted(row[1:] for row in rows if row[2]) == expected_totals


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    data_dir = str(sample_dir.with_name("sf0.001"))
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(
            read_corpus(spark, data_dir).collect(), 50
        )
    ]
    assert_rows(plans.repeated_passages(spark, data_dir), expected)


def test_empty_input_returns_no_rows(documents):
    assert remove_duplicate_substrings(documents([])).isEmpty()
