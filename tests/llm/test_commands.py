"""Tests for the corpus CLI."""

from tallyhouse.llm import __main__ as commands
from tests.support import assert_rows


def test_writes_plan_result_to_output_directory(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(commands, "build_session", lambda *_: spark)
    documents([(1, "the cat")]).write.parquet(f"{tmp_path}/documents.parquet")
    commands.main(
        ["word-piece-counts", "--data", str(tmp_path), "--output", f"{tmp_path}/counts"]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/counts"), [(1, 2, 2, 0)])
