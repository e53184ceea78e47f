"""Cached token counting, so each distinct text is encoded only once per tokenizer version."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.arrays import group_sums, batch_slices
from stationflow.llm.frames import (
    digest,
    row_key,
    text_or_empty,
    with_computed_columns,
    with_lookup,
)
from stationflow.llm.runtime import Store, settle, workspace
from stationflow.llm.words import Words, normalize_whitespace
from stationflow.sources.storage import StoragePath

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"

# ``tokenizers`` normalizers that never look across ASCII whitespace, and leading pre-tokenizers that drop it.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WHITESPACE_PRETOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# Each worker memoizes per-word token counts and clears them once they exceed this size.
_MEMO_BYTES = 96 << 20
_MEMO_ENTRY_BYTES = 90
# Limit the batch size because the tokenizer libraries use on the order of 100x their input size in memory.
_ENCODE_BYTES = 1 << 16


class TokenCounter:
    """Token counter for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    Text is encoded without adding special tokens, padding or truncating.
    """

    def __init__(self, definition: bytes, is_sentencepiece: bool = False) -> None:
        self._definition = definition
        self._is_sentencepiece = is_sentencepiece
        self._by_word = not is_sentencepiece and _drops_white_space(
            json.loads(definition)
        )
        self._memo: dict[str, int] = {}
        self._memo_bytes = 0

    def __reduce__(self) -> tuple:
        return TokenCounter, (self._definition, self._is_sentencepiece)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenCounter:
        """Load a tokenizer file, selecting the library by file extension."""
        return cls(StoragePath(spark, path).read_bytes(), path.endswith(".model"))

    @property
    def version(self) -> str:
        """Digest of everything that affects token counts: the tokenizer file, library version and normalization."""
        library = sentencepiece if self._is_sentencepiece else tokenizers
        metadata = f"{library.__name__} {library.__version__} by_word={self._by_word}\n"
        return (
            f"sha256-{hashlib.sha256(metadata.encode() + self._definition).hexdigest()}"
        )

    def normalised(self, text: Column) -> Column:
        """Repair invalid UTF-8 and collapse whitespace if the tokenizer drops it. The token count is unaffected."""
        text = F.make_valid_utf8(text)
        return normalize_whitespace(text) if self._by_word else text

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        if not self._by_word:
            return np.array(self._encoded_lengths(texts), np.int64)
        # This tokenizer handles each word independently, so only uncached words need to be encoded.
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        words = Words(texts)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
        token_counts = np.array(
            [self._memo.get(word, -1) for word in unique_words], np.int64
        )
        is_uncached = token_counts < 0
        uncached_words = words.vocabulary.filter(is_uncached)
        token_counts[is_uncached] = new_counts = self._encoded_lengths(uncached_words)
        self._memo.update(zip(unique_words[is_uncached], new_counts, strict=True))
        self._memo_bytes += (
            uncached_words.nbytes + len(uncached_words) * _MEMO_ENTRY_BYTES
        )
        return group_sums(token_counts[words.codes], words.offsets)

    def _encoded_lengths(self, texts: pa.Array) -> list[int]:
        return [
            len(ids)
            for row_slice in batch_slices(texts, _ENCODE_BYTES)
            for ids in self._encode(texts[row_slice].to_pylist())
        ]

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._definition, num_threads=1
            ).encode
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        # Avoid the batch API, which would start one thread per machine core in every task.
        return lambda texts: [
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]


def count_tokens(docs: DataFrame, counter: TokenCounter, cache_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, after appending any missing counts to the cache at ``cache_path``.

    Null text is treated as empty and has no tokens. Duplicate texts are encoded once, and every row gets a count
    regardless of its ID. Empty input gives an empty result and leaves the cache unchanged.
    """
    with workspace(docs.sparkSession) as materialize:
        digests_df = materialize(_content_digests(docs, counter))
        _append_cache_misses(docs, digests_df, counter, cache_path, materialize)
        # Deduplicate after the join: concurrent writers may have cached a count twice, and input rows may repeat.
        joined_df = digests_df.join(
            _read_cache(docs.sparkSession, counter, cache_path), "content_digest"
        )
        counts_df = settle(joined_df.select("key", "n_bytes", "n_tokens").distinct())
    return with_lookup(
        docs,
        row_key(),
        counts_df,
        lambda entry: {"n_bytes": entry.n_bytes, "n_tokens": entry.n_tokens},
    )


def update_cache(docs: DataFrame, counter: TokenCounter, cache_path: str) -> int:
    """Encode distinct uncached texts, append their token counts to the cache, and return the number of new entries.

    The cache is an append-only Parquet table with schema ``CACHE_SCHEMA``, partitioned by tokenizer. It stores no
    text and remains valid after an interrupted run.
    """
    with workspace(docs.sparkSession) as materialize:
        return _append_cache_misses(
            docs, _content_digests(docs, counter), counter, cache_path, materialize
        )


def _content_digests(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    content_digest = digest(counter.normalised(text_or_empty()))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return docs.select(
        row_key().alias("key"),
        content_digest.alias("content_digest"),
        n_bytes.alias("n_bytes"),
    )


def _append_cache_misses(
    docs: DataFrame,
    digests_df: DataFrame,
    counter: TokenCounter,
    cache_path: str,
    materialize: Store,
) -> int:
    """Find cache misses by digest and append their counts. Texts are reread only if there are misses, one row each."""
    spark = docs.sparkSession
    distinct_df = digests_df.groupBy("content_digest").agg(F.min("key").alias("key"))
    misses_df = materialize(
        distinct_df.join(
            _read_cache(spark, counter, cache_path), "content_digest", "left_anti"
        )
    )
    if n_misses := misses_df.count():
        texts_df = (
            docs.select(row_key().alias("key"), "text")
            .join(misses_df, "key")
            .dropDuplicates(["key"])
        )
        broadcast_counter = spark.sparkContext.broadcast(counter)
        text = F.make_valid_utf8(text_or_empty())
        counts_df = with_computed_columns(
            texts_df,
            text,
            "n_tokens long",
            lambda batch: [broadcast_counter.value.counts(batch)],
        )
        entries_df = counts_df.select(
            "content_digest",
            "n_tokens",
            F.lit(counter.version).alias("tokenizer_digest"),
        )
        entries_df.write.mode("append").partitionBy("tokenizer_digest").parquet(
            cache_path
        )
    return n_misses


def _read_cache(
    spark: SparkSession, counter: TokenCounter, cache_path: str
) -> DataFrame:
    paths = [cache_path] if StoragePath(spark, cache_path).exists() else []
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(*paths)
        .filter(F.col("tokenizer_digest") == counter.version)
    )


def _drops_white_space(definition: dict) -> bool:
    """Return whether a text's token count is known to equal the sum of its per-word token counts."""

    def get_steps(component_key: str, sequence_key: str) -> list[dict]:
        component = definition.get(component_key)
        return component.get(sequence_key, [component]) if component else []

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        first_step in _WHITESPACE_PRETOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )
