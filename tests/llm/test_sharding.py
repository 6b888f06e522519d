"""Tests for k-d tree sharding: size balance, bounding boxes and slot assignment."""

import random
import zlib
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import plans
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.odd_documents import odd_rows
from tests.support import assert_rows, list_parquet_files


def validate_and_measure_shards(rows) -> dict[int, int]:
    """Assert that each shard's slots are contiguous from zero and return shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for group in rows_by_shard.values():
        assert sorted(row.slot for row in group) == list(range(len(group)))
    return {
        shard: sum(row.size for row in group) for shard, group in rows_by_shard.items()
    }


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    rows = plans.balanced_shards(spark, str(sample_dir)).collect()
    sizes = validate_and_measure_shards(rows)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(
        row.size for row in rows
    )
    assert len({(r.text_crc32, r.shard) for r in rows}) == len(
        {r.text_crc32 for r in rows}
    )


def test_shards_meet_target_size_and_have_disjoint_bounding_boxes(frame):
    rng = random.Random(1)
    days = [date(2020, 1, 1) + timedelta(n) for n in rng.sample(range(500), 500)]
    points = list(zip(rng.sample(range(10**4), 500), days))
    docs = frame(
        "doc_id long, text string, x int, day date",
        [(n, f"{n:09}", *point) for n, point in enumerate(points)],
    )
    rows = assign_shards(docs, ["x", "day"], target_bytes=1_000).collect()
    assert validate_and_measure_shards(rows) == dict.fromkeys(range(5), 1_000)
    shard_coords = [
        list(zip(*(points[r.doc_id] for r in rows if r.shard == n))) for n in range(5)
    ]
    disjoint_by_axis = [
        [max(a) < min(b) or max(b) < min(a) for a, b in zip(*pair)]
        for pair in combinations(shard_coords, 2)
    ]
    assert all(map(any, disjoint_by_axis))
    assert all(map(any, zip(*disjoint_by_axis)))


def test_shards_are_balanced_with_skewed_source_and_text(documents):
    docs = documents([(n, f"{n % 2 * n:09}", "hot") for n in range(800)])
    rows = assign_shards(docs, ["source"], shards=8).collect()
    assert validate_and_measure_shards(rows) == dict.fromkeys(range(8), 1_000)


def test_deep_tree_produces_balanced_shards(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "lpad(id, 9) AS text", "hash(id) AS x"
    )
    rows = assign_shards(docs, ["doc_id", "x"], shards=1_000).collect()
    assert validate_and_measure_shards(rows) == dict.fromkeys(range(1_000), 30)


def test_edge_case_assignment_is_independent_of_partitioning(odd_docs):
    assigned_df, reassigned_df = (
        assign_shards(docs, ["source", "lang", "doc_id", "size"], shards=3)
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in odd_rows()]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows(assigned_df.select("doc_id", "size", "text_crc32"), expected)
    assert set(validate_and_measure_shards(assigned_df.collect())) <= {0, 1, 2}
    assert_rows(reassigned_df, assigned_df)


def test_write_shards_stores_full_rows_in_slot_order(spark, odd_docs, tmp_path):
    write_shards(odd_docs, f"{tmp_path}/shards", ["source"], target_bytes=100_000)
    written = []
    for shard_dir in tmp_path.glob("shards/shard=*"):
        rows_per_file = (
            pq.ParquetFile(path).read().to_pylist()
            for path in sorted(list_parquet_files(shard_dir))
        )
        ids = (row["document"]["doc_id"] for rows in rows_per_file for row in rows)
        written += [
            (doc_id, int(shard_dir.name[6:]), slot) for slot, doc_id in enumerate(ids)
        ]
    assigned_df = assign_shards(odd_docs, ["source"], target_bytes=100_000)
    assert_rows(assigned_df.select("doc_id", "shard", "slot"), written)
    assert_rows(spark.read.parquet(f"{tmp_path}/shards").select("document.*"), odd_docs)


def test_empty_input_returns_no_rows(documents):
    assert assign_shards(documents([]), ["source"], shards=2).isEmpty()


def test_requires_either_shard_count_or_target_bytes(documents):
    with pytest.raises(ValueError, match="exactly one"):
        assign_shards(documents([]), ["source"])
