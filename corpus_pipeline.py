"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.bpe import BytePairCodec, encode_documents
from stationflow.llm.decontamination import find_contamination
from stationflow.llm.frames import text_or_empty
from stationflow.llm.jaccard import JaccardConfig, drop_near_duplicates
from stationflow.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from stationflow.llm.queries import BYTE_PAIR_VOCABULARY, read_corpus
from stationflow.llm.runtime import settle, tokenizer_file, workspace
from stationflow.llm.substring_dedup import remove_repeated_windows

# Keep a document only if a single language accounts for most of its text.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters (including null texts) or a low language score.

    The model is trained on the input's ``lang`` column, so the result is empty if no document is labelled.
    """
    scored_df = identify_languages(
        _nest_passthrough_columns(docs), train_language_model(docs)
    )
    filtered_df = scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _restore_columns(filtered_df, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the smallest ID in each group.

    Duplicate rows are reduced to one. Texts without words never match another text and are kept.
    """
    return drop_near_duplicates(docs, JaccardConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word window, and drop documents that lose all their words.

    Texts without duplicated windows, including null and empty ones, are unchanged.
    """
    has_removals = F.col("n_removed") > 0
    deduped_df = remove_repeated_windows(
        _nest_passthrough_columns(docs), window=35
    ).filter(~has_removals | (F.col("n_removed") < F.col("n_words")))
    updates = {
        "text": F.when(has_removals, F.col("kept_text")).otherwise(F.col("text"))
    }
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(has_removals, F.length("kept_text")).otherwise(
            F.col("others.n_chars")
        )
    return _restore_columns(deduped_df, docs, **updates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams found in the benchmark. Null texts are kept."""
    flagged_df = find_contamination(
        _nest_passthrough_columns(docs),
        read_corpus(spark, sf_dir, "benchmark"),
        window=13,
        min_share=0.05,
    )
    return _restore_columns(flagged_df.filter(~F.col("contaminated")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the tokens decode to the original text. A null text produces no tokens.
    """
    codec = BytePairCodec.read(spark, tokenizer_file(BYTE_PAIR_VOCABULARY))
    encoded_df = encode_documents(
        _nest_passthrough_columns(docs), codec, decode_again=True
    )
    round_trip = F.col("decoded") == text_or_empty().cast("binary")
    token_cols = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": round_trip,
    }
    return _restore_columns(encoded_df, docs, **token_cols).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that an operator's output cannot overwrite them."""
    passthrough = F.struct("*").dropFields("text")
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, **updates: Column
) -> DataFrame:
    """Restore the columns of ``docs`` in their original order, replacing or appending those in ``updates``."""
    columns = {
        name: F.col("text") if name == "text" else F.col("others")[name]
        for name in docs.columns
    }
    return result_df.select(
        *(expr.alias(name) for name, expr in (columns | updates).items())
    )
