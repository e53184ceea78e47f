"""Tests comparing byte-pair encoding and cached token counts with reference tokenizers."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationflow.llm.bpe import BytePairCodec, decode_documents, encode_documents
from stationflow.llm.perfect_hash import PerfectHash
from stationflow.llm.pretokens import SPLIT_PATTERN, split_pretokens
from stationflow.llm.queries import BYTE_PAIR_VOCABULARY, COUNTING_VOCABULARY
from stationflow.llm.runtime import tokenizer_file
from stationflow.llm.token_counts import TokenCounter, count_tokens, update_cache
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, assert_rows_equal, build_edge_case_corpus

# Synthetic texts that exercise edge cases in the tokenization rules.
EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "a<|startoftext|>b <|ENDOFTEXT|>",
    "<s> </s>",
    "it's I'LL 'd ''s",
    "ΟΔΟΣ Σ İ",
    "e ́ é",
    "a  \n\n b   ",
    "\x1c a\x1f\x85b  c",
    "12345 ٣٤ ½",
    "x" * 20_000,
    "﻿ ​",
    "=" * 999,
]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.read(spark, tokenizer_file(BYTE_PAIR_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return brute_force.build_tiktoken_encoding(BYTE_PAIR_VOCABULARY)


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=6), unique=True, max_size=300))
def test_perfect_hash_uses_each_slot_once(keys):
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text("' \n\xa0strelvd1é!")
        | st.sampled_from(EDGE_CASE_TEXTS[:9]),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_pretokens_match_split_pattern():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("''  \n\xa0stmrelvd1é!😀", k=rng.randrange(9)))
        for _ in range(30_000)
    ]
    pretokens, offsets = split_pretokens(pa.array(texts))
    actual = pa.ListArray.from_arrays(offsets, pretokens.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_edge_case_documents_round_trip(frame, codec, library):
    rows = [*build_edge_case_corpus(), *enumerate(EDGE_CASE_TEXTS)]
    decoded_df = decode_documents(
        encode_documents(frame(rows, DOCUMENT_SCHEMA), codec), codec
    )
    assert_rows_equal(
        decoded_df,
        [
            (*row, library.encode_ordinary(row[1] or ""), (row[1] or "").encode())
            for row in rows
        ],
    )


def test_unknown_ids_decode_to_null(frame, codec, library):
    rows = [
        (None, b""),
        ([], b""),
        ([-1], None),
        ([10**6], None),
        ([None], None),
        (library.encode("a b"), b"a b"),
    ]
    assert_rows_equal(
        decode_documents(
            frame([row[:1] for row in rows], "token_ids array<int>"), codec
        ),
        rows,
    )


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer_on_full_texts(
    spark, frame, tmp_path, name
):
    path = tokenizer_file(name).removeprefix("file://")
    rows = [*build_edge_case_corpus(), *enumerate(EDGE_CASE_TEXTS)]
    tokenizer = (
        SentencePieceProcessor(model_file=path)
        if name.endswith(".model")
        else Tokenizer.from_file(path)
    )
    counts_df = count_tokens(
        frame(rows, DOCUMENT_SCHEMA),
        TokenCounter.read(spark, path),
        str(tmp_path / "cache"),
    )
    assert_rows_equal(
        counts_df,
        [
            (*row, len((row[1] or "").encode()), len(tokenizer.encode(row[1] or "")))
            for row in rows
        ],
    )


def test_encodes_only_distinct_cache_misses_per_tokenizer(spark, frame, tmp_path):
    def make_docs(*texts):
        return frame(list(enumerate(texts)), DOCUMENT_SCHEMA)

    cache_path = str(tmp_path / "cache")
    word_counter, byte_bpe_counter = (
        TokenCounter.read(spark, tokenizer_file(name))
        for name in (COUNTING_VOCABULARY, "byte_bpe_50k.json")
    )
    initial_df = make_docs("a b", "a b", " a\n\nb ", None, "")
    assert [
        update_cache(initial_df, counter, cache_path)
        for counter in (word_counter, byte_bpe_counter)
    ] == [2, 3]
    cache_files = set(Path(cache_path).rglob("*"))
    assert (
        update_cache(initial_df, word_counter, cache_path) == 0
        and set(Path(cache_path).rglob("*")) == cache_files
    )
    assert update_cache(make_docs("a b", "c"), word_counter, cache_path) == 1

    # Tamper with the cached counts to verify that results are read from the cache.
    tampered_path = str(tmp_path / "forged")
    spark.read.parquet(cache_path).replace(2, 99, "n_tokens").write.partitionBy(
        "tokenizer_digest"
    ).parquet(tampered_path)
    assert_rows_equal(
        count_tokens(make_docs("a\tb", "d e"), word_counter, tampered_path).select(
            "doc_id", "n_tokens"
        ),
        [(0, 99), (1, 2)],
    )
