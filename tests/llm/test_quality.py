"""Tests for the weakly supervised quality classifier against held-out labels."""

import numpy as np
import pytest

from tallyhouse.llm import plans
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.quality import QualityModel, classify, drop_low_quality
from tallyhouse.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm.odd_documents import odd_rows, generate_text
from tests.support import assert_rows


def keep_rate_by_label(spark, data_dir, scored_df) -> dict[int, float]:
    """Return the fraction of documents kept for each manually assigned quality label."""
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    return dict(
        labelled_df.selectExpr("quality", "int(keep) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    specificity = np.array([0.5, 0.9, 0.7, 0.3, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.02)


def test_held_out_predictions_match_human_labels(spark, sample_dir):
    docs = read_corpus(spark, str(sample_dir.with_name("sf0.1")))
    model = QualityModel.fit(docs.filter("doc_id % 2 = 0"), sample_documents=2_000)
    scored_df = classify(docs.filter("doc_id % 2 = 1"), model)
    keep_rates = keep_rate_by_label(spark, sample_dir.with_name("sf0.1"), scored_df)
    assert keep_rates[1] > 0.995
    assert keep_rates[0] < 0.05


def test_model_trained_on_small_corpus_is_accurate(spark, sample_dir):
    keep_rates = keep_rate_by_label(
        spark, sample_dir, plans.quality_scores(spark, str(sample_dir))
    )
    assert keep_rates[1] > 0.99
    assert keep_rates[0] < 0.1


def test_clean_corpus_is_retained_and_fit_is_independent_of_partitioning(documents):
    docs = documents([(n, generate_text(n, 1 + 3 * n)) for n in range(100)])
    model = QualityModel.fit(docs, sample_documents=50)
    assert drop_low_quality(docs, model).count() == 100
    repartitioned_model = QualityModel.fit(docs.repartition(5), sample_documents=50)
    assert np.array_equal(repartitioned_model.weights, model.weights)


def test_scores_and_filters_edge_cases(odd_docs):
    model = QualityModel.fit(odd_docs)
    scored_rows = classify(odd_docs, model).collect()
    assert len(scored_rows) == len(odd_rows())
    assert all(0 <= row.quality_score <= 1 for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.quality_score == 0} == {1, 2, 3}
    assert len({row[1:] for row in scored_rows if row.doc_id in (7, 8)}) == 1
    assert {7, 10} <= {row.doc_id for row in scored_rows if row.keep}
    filtered_df = drop_low_quality(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows(
        filtered_df.select("doc_id"), [(row.doc_id,) for row in scored_rows if row.keep]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_corpus_without_text(documents, rows):
    docs = documents(rows)
    assert_rows(classify(docs, QualityModel.fit(docs)), [(1, 0.0, False)] * len(rows))
