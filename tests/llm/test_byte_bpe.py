"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the original bytes."""

from __future__ import annotations

import os
import random
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from fumetrace.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts
from fumetrace.llm.queries import RANK_FILE, token_digests
from fumetrace.llm.word_split import SPLIT_PATTERN, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_rows,
    sha256,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_public_encoders(filename: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    path = (
        Path(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"))
        / filename
    )
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Vocabulary.read(path), make_tiktoken_encoder(ranks)


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_public_vocabularies_match_tiktoken(name):
    vocabulary, reference_encoder = load_public_encoders(name)
    rng = random.Random(1)
    fragments = [
        *"aaeetn  \n\t'.-=01",
        "'s",
        "'ll",
        "é",
        "漢",
        "😀",
        *"\x1c\x1f\x85\xa0\u180e²\u0301",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "<|endoftext|>",
        "a" * 5001,
        "-" * 777,
        " " * 300 + "x",
        "ab" * 999,
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(300)] + [
        Path(__file__).read_text()
    ]
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        reference_encoder.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # With these merges, the token IDs reveal whether a character is grouped with a preceding letter, digit or symbol.
    tokens = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = SINGLE_BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    batches = (
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    )
    vocabulary = Vocabulary.from_ranks(ranks)
    reference_encoder = make_tiktoken_encoder(ranks)
    for batch in batches:
        text = "".join(f"a{character}1{character}!{character}" for character in batch)
        assert vocabulary.encode(
            pa.array([text])
        ).values.to_numpy().tolist() == reference_encoder.encode_ordinary(text)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|(\p{L})+|\s|\S"])
def test_split_words_matches_regex_and_respects_text_boundaries(pattern):
    rng = random.Random(2)
    fragments = [*"'''   strevmldS1²!\n\t\x1c\x85\xa0\u2028é漢😀", "'re", "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)]
    expected = [
        [match[0].encode() for match in regex.finditer(pattern, text)] for text in texts
    ]
    assert split_words(pa.array(texts), pattern).to_pylist() == expected
    assert split_words(pa.array(texts)[7:9], pattern).to_pylist() == expected[7:9]
    assert split_words(pa.array(["", ""]), pattern).to_pylist() == [[], []]


@pytest.mark.parametrize("seed", range(20))
def test_arbitrary_merge_rank_order_matches_tiktoken(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)
    )
    ranks = SINGLE_BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aaabb ", k=60)) for _ in range(100)] + [
        "a" * 50,
        "ab" * 30,
    ]
    expected = [make_tiktoken_encoder(ranks).encode_ordinary(text) for text in texts]
    assert Vocabulary.from_ranks(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_encoding_is_independent_of_shard_size_and_round_trips(spark):
    vocabulary = Vocabulary.from_ranks(
        SINGLE_BYTE_RANKS | {b"ba": 256, b" ba": 257, b"ww": 258, b"wwww": 259}
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "ba ba",
        "ba ba",
        " ".join(random_words(0, 200_000)),
        "w" * 1_000_001,
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    ).coalesce(1)
    baseline = collect_by_key(
        encode_texts(documents, vocabulary, round_trip=True), "doc_id"
    )
    sharded = collect_by_key(
        decode_tokens(encode_texts(documents, vocabulary, shard_bytes=1), vocabulary),
        "doc_id",
    )
    assert baseline == sharded
    assert [bytes(baseline[doc_id].decoded) for doc_id in range(len(texts))] == [
        (text or "").encode() for text in texts
    ]
    assert baseline[len(EDGE_CASE_TEXTS)].token_ids == [256, 257]
    assert baseline[len(texts) - 1].token_ids == [259] * 250_000 + [ord("w")]
    assert encode_texts(make_documents_df(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark):
    token_ids_df = table(
        spark,
        enumerate([[104, 105], [], None, [104, 999], [-1], [None], [0xC3]]),
        "n int, ids array<int>",
    )
    decoded = collect_by_key(
        decode_tokens(token_ids_df, Vocabulary.from_ranks(SINGLE_BYTE_RANKS), "ids"),
        "n",
    )
    assert [decoded[n].decoded for n in range(7)] == [
        b"hi",
        b"",
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})


@pytest.mark.archive
def test_corpus_token_ids_match_tiktoken(spark, corpus):
    _, reference_encoder = load_public_encoders(RANK_FILE)
    digests = collect_by_key(token_digests(spark, corpus), "doc_id")
    for document in read_rows(corpus, "documents"):
        token_ids = reference_encoder.encode_ordinary(document["text"])
        assert digests[document["doc_id"]][1:] == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(document["text"]),
        )
