"""Tests for paragraph sketches against exact set differences."""

import re

import xxhash
from pyspark.sql.functions import col

from tallyhouse.llm.paragraph_sketch import (
    NUM_HASHES,
    SKETCH_WIDTH,
    compare_versions,
    diff_fingerprints,
    fingerprint,
    paragraph_digests,
)
from tests.llm.odd_documents import odd_rows, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan


def digests(text: str | None) -> set[int]:
    paragraphs = filter(None, re.split("[\r\n]", text or ""))
    return {
        int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
        for p in paragraphs
    }


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_compare_versions_returns_exact_diffs_of_any_size(frame):
    texts = [text for _, text, _ in odd_rows()]
    pairs = [
        *zip(texts, texts[1:]),
        (None, None),
        ("a\nb\na", "b\r\n\na"),
        ("a", "b"),
        ("a", "b"),
    ]
    pairs += [
        (make_paragraphs(range(500)), make_paragraphs(range(n, 500 + 2 * n)))
        for n in (0, 1, 8, 12, 60, 20_000)
    ]
    df = frame("doc_id int, old string, new string", [(None, *pair) for pair in pairs])
    result_df = compare_versions(with_conflicting_columns(df), "old", ["new"])
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    results = result_df.collect()
    assert len(results) == len(pairs)
    for row, old_fingerprint, (version,) in results:
        old, new = digests(row.old), digests(row.new)
        assert (version.removed, version.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert version.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (old_fingerprint == version.fingerprint) == (old == new)
        assert old_fingerprint.count(",") < NUM_HASHES * SKETCH_WIDTH


def test_diff_fingerprints_decodes_small_edit_and_flags_large_edit_as_incomplete(frame):
    old = make_paragraphs(range(3_000))
    df = frame(
        "a string, b string",
        [(old, make_paragraphs(range(1, 3_001))), (old, make_paragraphs(range(99)))],
    )
    diff_col = diff_fingerprints(
        *(fingerprint(paragraph_digests(col(name))) for name in "ab")
    )
    small_diff = (
        list(digests(make_paragraphs([0]))),
        list(digests(make_paragraphs([3_000]))),
        True,
    )
    assert_rows(df.select(diff_col), [(small_diff,), (([], [], False),)])


def test_empty_input_returns_no_rows(documents):
    assert compare_versions(documents([]), "text", ["source"]).isEmpty()
