"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tallyhouse.llm.sentence_pieces import decode
from tallyhouse.sources.scratch import materialize
from tests.llm.odd_documents import odd_rows, generate_text, with_conflicting_columns


def test_each_stage_is_applied_and_preserves_clean_documents(spark, documents, model):
    clean = {n: generate_text(n, 300) for n in range(100, 160)}
    # Synthetic low-quality documents.
    low_quality = {
        200 + n: generate_text(n, 200).upper().replace(" ", "!!! ") for n in range(6)
    }
    low_quality |= {210 + n: f"{generate_text(n, 1)} " * 150 for n in range(6)}
    text_by_id = {
        **clean,
        **low_quality,
        99: clean[100],
        300: clean[101].capitalize().replace("\n", " "),
    }
    rows = [
        (doc_id, text, "aB"[doc_id % 2]) for doc_id, text in text_by_id.items()
    ] + odd_rows()
    docs, ids_by_stage = with_conflicting_columns(documents(rows)), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        ids_by_stage[name] = [
            row.doc_id for row in docs.collect() if row.doc_id in text_by_id
        ]

    assert sorted(ids_by_stage["quality"]) == [99, *clean, 300]
    assert sorted(ids_by_stage["exact_dedup"]) == [*clean, 300]
    assert sorted(ids_by_stage["near_dedup"]) == [*clean]
    assert len(ids_by_stage["mix"]) > len(clean)
    assert sorted(ids_by_stage["encode"]) == sorted(ids_by_stage["mix"])
    assert all(
        text == clean.get(doc_id, text)
        for doc_id, text in decode(docs, model).collect()
    )


@pytest.mark.parametrize("count", [0, 4])
def test_pipeline_runs_end_to_end(spark, documents, tmp_path, monkeypatch, count):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda *_: spark)
    documents([(n, generate_text(n, 64)) for n in range(count)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/ids"])
    encoded_rows = spark.read.parquet(f"{tmp_path}/ids").collect()
    assert [row.round_trip for row in encoded_rows] == [True] * (count * 3 // 2)
