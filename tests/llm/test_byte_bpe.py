"""Byte-level BPE: token IDs equal those of a published encoder, and decoding gives every byte back."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import byte_bpe, queries

# How the vocabulary's own encoder splits texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def published() -> tiktoken.Encoding:
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder() -> byte_bpe.ByteEncoder:
    return byte_bpe.ByteEncoder(RANKS)


def _ids(encoder, *texts):
    return [list(memoryview(ids).cast("i")) for ids in encoder.encode(list(texts))]


SAMPLES = [
    "", " ", "  ", "\n\n x", "it's we'll 'tis 'S '' ''s !'s a's's 's's x're y'r z'", "a  b   c \n", " \n'd", "1st 22nd ³ ½",
    "naïve façade — “quoted” ’s", "日本語 テキスト", "🙂🙂 🙂", "\x1c\x1d a\x85b\xa0c", "é 'll've", "a" * 3000, "ab" * 700, "\0 a\0", "𓑠𓑡 a𞗱1",
]


def test_ids_equal_the_published_encoders(encoder, published):
    assert _ids(encoder, *SAMPLES) == [published.encode_ordinary(t) for t in SAMPLES]


def test_every_white_space_character(encoder, published):
    texts = [f"a{c}b {c} {c}" for c in map(chr, range(0x3001)) if c.isspace()]
    assert _ids(encoder, *texts) == [published.encode_ordinary(t) for t in texts]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" '\n\tstrevlmd.!1aé"), st.characters(codec="utf-8")), max_size=40), max_size=4))
def test_any_text_is_encoded_alike(encoder, published, texts):
    assert _ids(encoder, *texts) == [published.encode_ordinary(t) for t in texts]


def test_long_texts_are_cut_between_pieces(encoder, published, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARACTERS", 7)
    text = "we'll go   there \n\n and 'back' again   " * 5
    assert _ids(encoder, text, "", text[3:]) == [published.encode_ordinary(t) for t in (text, "", text[3:])]


def test_small_cache_gives_the_same_ids(published, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 3)
    own = byte_bpe.ByteEncoder(RANKS)
    for text in ["one two three four five", "five four six", "one seven two"]:
        assert _ids(own, text) == [published.encode_ordinary(text)]


def test_round_trip_over_a_table(spark, published):
    rows = [(i, t, "kept") for i, t in enumerate([None, "", *SAMPLES, *SAMPLES[:4]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_bpe.encode_texts(documents, RANKS)
    for row in byte_bpe.decode_texts(encoded, RANKS).collect():
        raw = (row.text or "").encode()
        assert bytes(row.decoded) == raw
        assert row.ids == published.encode_ordinary(row.text or "")
        # Each token stands at its offset.
        ends = [*row.offsets[1:], len(raw)]
        assert [raw[a:b] for a, b in zip(row.offsets, ends)] == [published.decode_single_token_bytes(i) for i in row.ids]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode_texts(byte_bpe.encode_texts(empty, RANKS), RANKS).count() == 0


def test_digests_of_ids_and_decoded_bytes(spark, published, tmp_path):
    import hashlib

    text = "It's twice  the naïve\n\nway"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = queries.encoded_texts(spark, str(tmp_path)).orderBy("doc_id").collect()
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    ids = published.encode_ordinary(text)
    assert tuple(first) == (1, len(ids), digest(" ".join(map(str, ids)).encode()), digest(text.encode()))
    assert tuple(second) == (2, 0, digest(b""), digest(b""))
