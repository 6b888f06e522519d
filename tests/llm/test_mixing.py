"""Tests for source mixing against iterative reference allocations of the budget and blocks."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import plans
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.mixing import DataMixture, round_robin_weights, weights_by_source
from tests.llm.odd_documents import odd_rows, generate_text
from tests.support import assert_rows, get_physical_plan


def count_test_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_redistributed_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 2.0 * sizes[s] for s in weights if weights[s] * scale > 2 * sizes[s]
        }
        targets |= capped or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_plan_meets_targets(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_test_tokens(text)
    targets = compute_redistributed_targets(sizes)
    expected = [
        (doc_id, count_test_tokens(text), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows(plan.select("doc_id", "size", "source_size", "target"), expected)
    sampled_tokens = Counter()
    repeats = defaultdict(set)
    for row in plan.collect():
        sampled_tokens[row.source] += row.taken
        counts = Counter(
            pos for _, start, n in row.pieces for pos in range(start, start + n)
        )
        assert counts.total() == row.taken <= 2 * row.size
        assert set(counts) <= set(range(row.size))
        repeats[row.source] |= {counts[pos] for pos in range(row.size)}
    for source, target in targets.items():
        assert abs(sampled_tokens[source] - target) <= DataMixture.block_tokens / 2
        assert max(repeats[source], default=0) - min(repeats[source], default=0) <= 1


def test_plan_meets_targets_on_edge_cases(odd_docs, as_if_large):
    assert_plan_meets_targets(plans.build_training_mixture().plan(odd_docs), odd_rows())


def test_sample_corpus_mixture_is_independent_of_partitioning(spark, sample_dir):
    docs = read_corpus(spark, str(sample_dir))
    plan = plans.source_mix(spark, str(sample_dir))
    assert_plan_meets_targets(plan, docs.select("doc_id", "text", "source").collect())
    assert not re.search("Python|Arrow", get_physical_plan(plan))
    assert_rows(plans.build_training_mixture().plan(docs.repartition(7)), plan)
    shard_tokens = dict(
        plan.selectExpr("inline(pieces)").groupBy("shard").sum("tokens").collect()
    )
    assert sorted(shard_tokens) == list(range(DataMixture.shards))
    assert max(shard_tokens.values()) < 1.03 * min(shard_tokens.values())


def test_quotas_match_sainte_lague_allocation(frame):
    rng = random.Random(3)
    amounts = [
        0.0,
        90.0,
        90.0,
        270.0,
        9_000.0,
        *(rng.uniform(0, 300) for _ in range(20)),
    ]
    targets = {f"{n:02}": amount for n, amount in enumerate(amounts)}
    num_blocks = sum(int(amount / 10 + 0.5) for amount in amounts)
    allocated = Counter()
    expected = []
    for shard in range(7):
        while allocated.total() < num_blocks * (shard + 1) // 7:
            allocated[
                max(targets, key=lambda key: targets[key] / (2 * allocated[key] + 1))
            ] += 1
        expected += [(key, shard, allocated[key]) for key in targets]
    mix = DataMixture(weights_by_source({}), block_tokens=10, shards=7)
    assert_rows(
        mix.quotas(frame("source_key string, target double", targets.items())), expected
    )


def test_source_weights_upsample_downsample_and_exclude_whole_documents(documents):
    docs = documents(
        [(n, generate_text(n, 10), ("a", "b", None)[n % 3]) for n in range(120)]
    )
    samples = []
    for seed in (1, 2):
        mix = DataMixture(
            weights_by_source({"a": 5, None: 1}),
            max_repeats=3,
            block_tokens=10,
            seed=seed,
        )
        mixed_rows = mix.apply(docs).collect()
        assert Counter(row.source for row in mixed_rows) == {"a": 100, None: 20}
        assert set(mixed_rows) <= set(docs.collect())
        samples.append(set(mixed_rows))
    assert samples[0] != samples[1]


def test_apply_matches_plan_on_edge_cases(odd_docs):
    mixed_df = plans.build_training_mixture().apply(odd_docs)
    plan = plans.build_training_mixture().plan(odd_docs)
    repeats = [
        (row.doc_id, int(row.taken / (row.size or 1) + 0.5)) for row in plan.collect()
    ]
    assert mixed_df.dtypes == odd_docs.dtypes
    assert_rows(
        mixed_df.select("doc_id"),
        [(doc_id,) for doc_id, count in repeats for _ in range(count)],
    )


@pytest.mark.parametrize("budget", [0.4, 1.7])
def test_apply_matches_plan_with_duplicate_rows(documents, as_if_large, budget):
    distinct_rows = [
        (n, generate_text(n, 1 + n % 23), f"source {n % 12}") for n in range(60)
    ]
    docs = documents(3 * distinct_rows + [(99, generate_text(99, 10), None)] * 40)
    mix = DataMixture(
        round_robin_weights([3, 1]), budget=budget, max_repeats=3, block_tokens=4
    )
    plan = mix.plan(docs).collect()
    expected = [
        (row.doc_id,) for row in plan for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert_rows(mix.apply(docs).select("doc_id"), expected)


def test_apply_does_not_shuffle_text(spark, sample_dir):
    docs = read_corpus(spark, str(sample_dir))
    mixed_df = plans.build_training_mixture().apply(docs)
    plan = plans.build_training_mixture().plan(docs)
    assert not re.search(r"\bExchange|Python|Arrow", get_physical_plan(mixed_df))
    repeats_df = plan.selectExpr("doc_id", "int(round(try_divide(taken, size))) count")
    assert_rows(mixed_df.groupBy("doc_id").count(), repeats_df.filter("count > 0"))


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_corpus_without_text(documents, rows):
    plan = plans.build_training_mixture().plan(documents(rows))
    assert_rows(plan, [(1, 0, 0, 0.0, 0, None, [])] * len(rows))
    assert plans.build_training_mixture().apply(documents(rows)).isEmpty()
