"""Queries that run each operator on a full corpus with production settings and return a report.

Each query takes a Spark session and a directory containing ``documents.parquet`` and the other tables. Reports
contain digests instead of full text, so results can be compared cheaply across runs or against another tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.bpe import BytePairCodec, encode_documents
from stationflow.llm.chat_layouts import normalize_turns
from stationflow.llm.chat_template import (
    format_conversations,
    audit_formatted_conversations,
)
from stationflow.llm.decontamination import find_contamination
from stationflow.llm.frames import text_or_empty
from stationflow.llm.jaccard import JaccardConfig, similarity_classes
from stationflow.llm.language import identify_languages, train_language_model
from stationflow.llm.quality import judge_quality
from stationflow.llm.runtime import tokenizer_file
from stationflow.llm.sharding import assign_shards
from stationflow.llm.substring_dedup import remove_repeated_windows
from stationflow.llm.suffix_dedup import remove_repeated_bytes
from stationflow.llm.token_counts import TokenCounter, count_tokens
from stationflow.llm.words import normalize_whitespace
from stationflow.session import configure_session, create_scratch_folder
from stationflow.sources.tables import read_dataset

TABLES = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
BYTE_PAIR_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 8


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which must have the columns listed in ``TABLES``."""
    return read_dataset(
        configure_session(spark), f"{data_dir}/{table}.parquet", TABLES[table]
    )


def chat_report(records: DataFrame) -> DataFrame:
    """Format JSON records in any layout supported by ``normalize_turns`` and audit the result."""
    return audit_formatted_conversations(format_conversations(normalize_turns(records)))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report the bytes removed per document."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(read_corpus(spark, data_dir), min_length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _length("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and position across eight shards of roughly equal byte size.

    ``law`` names the metric used to balance the shards. Adding a shard moves every shard boundary, so
    ``grown_shard`` is left null.
    """
    return assign_shards(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = read_corpus(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token IDs and decoded bytes."""
    codec = BytePairCodec.read(spark, tokenizer_file(BYTE_PAIR_VOCABULARY))
    return encode_documents(
        read_corpus(spark, data_dir), codec, decode_again=True
    ).select(
        "doc_id",
        _length("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    clusters = similarity_classes(
        read_corpus(spark, data_dir), JaccardConfig(shingle_words=3, threshold=0.9)
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count tokens and flag documents that exceed the context length. Without ``cache_path``, the cache starts empty."""
    counter = TokenCounter.read(spark, tokenizer_file(COUNTING_VOCABULARY))
    counts = count_tokens(
        read_corpus(spark, data_dir),
        counter,
        cache_path or str(create_scratch_folder(spark) / "counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, fixed rule result and outlier status within its language and source."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return judge_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and report the words removed per document."""
    deduplicated = remove_repeated_windows(
        read_corpus(spark, data_dir).select("doc_id", "text"), window=35
    )
    text_digest = F.sha2(normalize_whitespace(F.col("kept_text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 13-gram, and the matching items."""
    contamination = find_contamination(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=13,
    )
    items_digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _length("item_ids").alias("n_items"),
        items_digest.alias("items_sha256"),
        "contaminated",
    )


def _length(array_col: str) -> Column:
    return F.size(array_col).cast("long")
