"""Tests for SentencePiece token IDs and WordPiece counts against the reference libraries."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers.models import WordPiece

from tallyhouse.llm import plans, viterbi
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.piece_model import (
    BPE,
    BYTE,
    DEFAULT_MODEL,
    UNIGRAM,
    UNKNOWN,
    read_model,
)
from tallyhouse.llm.sentence_pieces import decode, encode
from tallyhouse.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.odd_documents import odd_rows, generate_text
from tests.support import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def build_model_file(
    scores: dict[str, float],
    algorithm: int,
    normalize_whitespace: bool = False,
    byte_fallback: bool = True,
) -> bytes:
    """A hand-written model with the given pieces, made up for the tests."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    vocab = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{n:02X}>", 0, BYTE) for n in range(256 * byte_fallback)),
    ]
    vocab += [(piece, score, 1) for piece, score in scores.items()]
    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for piece, score, piece_type in vocab
    )
    trainer_spec = bytes([24, algorithm, 152, 2, byte_fallback])
    normalizer_spec = bytes([24, normalize_whitespace, 32, normalize_whitespace, 40, 1])
    return (
        b"".join(entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def segment(segmenter: viterbi.StreamingViterbi, texts: list[str]) -> list[list[int]]:
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    token_ids = segmenter.segment(np.array([ord(c) for c in "".join(texts)]), offsets)
    return [ids[ids >= 0].tolist() for ids in np.split(token_ids, offsets[1:-1])]


def test_edge_case_ids_match_sentencepiece_and_round_trip(odd_docs, model, library):
    encoded_df = encode(odd_docs, model)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text, _ in odd_rows()]
    assert_rows(encoded_df, [(doc_id, ids, len(ids), True) for doc_id, ids in expected])
    assert_rows(
        decode(encoded_df, model),
        [(doc_id, text or "") for doc_id, text, _ in odd_rows()],
    )


def test_sample_corpus_ids_match_sentencepiece(spark, sample_dir, library):
    encoded_df = plans.sentence_piece_ids(spark, str(sample_dir))
    texts = read_corpus(spark, str(sample_dir)).select("doc_id", "text").collect()
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert dict(encoded_df.select("doc_id", "ids").collect()) == {
        doc_id: library.encode(text) for doc_id, text in texts
    }


def test_literal_whitespace_marker_round_trips(documents, model):
    rows = [(1, "▁a ▁ b▁")]
    assert_rows(decode(encode(documents(rows), model), model), rows)


def test_non_text_ids_decode_to_empty_string_or_placeholders(frame, model):
    rows = [
        (1, None),
        (2, [1, 2]),
        (3, [0xFF + 3]),
        (4, [3 + ord("a"), None, -1, 10**6]),
    ]
    expected = [(1, ""), (2, ""), (3, "\ufffd"), (4, "a" + " ⁇ " * 3)]
    assert_rows(decode(frame("doc_id long, ids array<int>", rows), model), expected)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_sentencepiece_on_random_vocabularies(
    tmp_path, algorithm, seed
):
    rng = random.Random(seed)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
    ]
    # Small integer scores make ties common and keep floating-point sums exact.
    model_proto = build_model_file(
        {piece: -rng.randint(1, 12) for piece in pieces}, algorithm
    )
    (tmp_path / "model").write_bytes(model_proto)
    texts = ["".join(rng.choices("aab", k=n)) for n in range(160)] + [
        "a" * 501,
        "ab" * 99,
    ]
    actual = segment(viterbi.StreamingViterbi(read_model(tmp_path / "model")), texts)
    assert actual == SentencePieceProcessor(model_proto=model_proto).encode(texts)


def test_viterbi_emits_ids_incrementally_for_text_without_spaces(model):
    class PositionTrackingList(list):
        def __iter__(self):
            for self.position, code_point in enumerate(super().__iter__()):
                yield code_point

    stream = PositionTrackingList(
        map(ord, filter(str.isalpha, generate_text(1, 1_000)))
    )
    lags = [
        stream.position - end
        for end, _ in viterbi.StreamingViterbi(model)._search_one(stream)
    ]
    assert max(lags) <= 3 * max(map(len, model.text_ids()))


def test_long_repetitive_texts_match_sentencepiece(documents, model, library):
    rows = list(enumerate(["x" * 300_001, " " * 100_003, "=-" * 50_000]))
    expected = {doc_id: library.encode(text) for doc_id, text in rows}
    assert (
        dict(encode(documents(rows), model).select("doc_id", "ids").collect())
        == expected
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    ("normalises", "has_bytes"), [(True, True), (True, False), (False, False)]
)
def test_lossy_models_match_sentencepiece(
    documents, tmp_path, algorithm, normalises, has_bytes
):
    pieces = [*"▁abefinrsth", "▁t", "th", "▁th", "an", "er", "fi", "in", "ab", "abab"]
    scores = {piece: -1 - n % 5 for n, piece in enumerate(pieces)}
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    model_proto = normalizer_proto * normalises + build_model_file(
        scores, algorithm, normalises, has_bytes
    )
    (tmp_path / "model").write_bytes(model_proto)
    model = read_model(tmp_path / "model")
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [text or "" for _, text, _ in odd_rows()] + [
        "  The \ufb01rst  ",
        "梦想",
        "想a梦",
    ]
    encoded_df = encode(documents(enumerate(texts)), model)
    expected_ids = reference.encode(texts)
    expected = [
        (doc_id, ids, len(ids), reference.decode(ids) == texts[doc_id])
        for doc_id, ids in enumerate(expected_ids)
    ]
    assert sorted(map(tuple, encoded_df.collect())) == expected
    assert dict(decode(encoded_df, model).collect()) == dict(
        enumerate(map(reference.decode, expected_ids))
    )


def test_rejects_word_level_model(documents, tmp_path):
    (tmp_path / "model").write_bytes(build_model_file({"a": -1}, algorithm=3))
    with pytest.raises(ValueError, match="unigram or BPE"):
        encode(documents([]), read_model(tmp_path / "model"))


short_pieces = st.sets(st.text("abc", min_size=1, max_size=5), max_size=15)


@settings(max_examples=500, deadline=None, database=None)
@given(short_pieces, short_pieces, st.lists(st.text("abc", min_size=1, max_size=12)))
def test_counts_match_wordpiece_tokenizer(initial_pieces, continuation_pieces, words):
    pieces = [
        "[UNK]",
        "a",
        "##b",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    ]
    tokenizer = WordPiece({piece: n for n, piece in enumerate(dict.fromkeys(pieces))})
    counter = WordPieceCounter.from_word_pieces(pieces)
    for word in words:
        assert counter.count(word) == sum(
            token.id > 0 for token in tokenizer.tokenize(word)
        )


def test_edge_case_counts_equal_greedy_longest_match(odd_docs, model):
    vocab = model.text_ids()

    def count_greedy_pieces(word: str) -> int:
        pos = count = 0
        while pos < len(word):
            prefixes = (word[pos : pos + n] for n in range(1, 17))
            matches = [
                p
                for p in prefixes
                if (p in vocab if pos or len(p) == 1 else f" {p}" in vocab)
            ]
            if not matches:
                return 0
            pos, count = pos + len(matches[-1]), count + 1
        return count

    expected = []
    for doc_id, text, _ in odd_rows():
        counts = [
            count_greedy_pieces(word.decode()) for word in (text or "").encode().split()
        ]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    assert any(row[3] for row in expected)
    assert_rows(
        count_tokens(odd_docs, WordPieceCounter.from_sentence_pieces(model)), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_corpus_without_text(documents, model, rows):
    docs = documents(rows)
    assert_rows(decode(encode(docs, model), model), [(1, "")] * len(rows))
    assert_rows(
        count_tokens(docs, WordPieceCounter([], [])), [(1, 0, 0, 0)] * len(rows)
    )
