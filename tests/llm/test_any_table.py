"""Contract tests for all operators: empty input is supported and extra columns pass through unchanged."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationflow.llm import queries
from stationflow.llm.bpe import BytePairCodec, encode_documents
from stationflow.llm.decontamination import find_contamination
from stationflow.llm.jaccard import similarity_classes
from stationflow.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from stationflow.llm.quality import judge_quality
from stationflow.llm.runtime import tokenizer_file, workspace
from stationflow.llm.sharding import assign_shards
from stationflow.llm.substring_dedup import remove_repeated_windows
from stationflow.llm.suffix_dedup import remove_repeated_bytes
from stationflow.llm.token_counts import TokenCounter, count_tokens
from stationflow.session import create_scratch_folder
from tests.llm.corpora import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id int, text string, lang string, source string"
# Names that collide with the operators' internal columns or need special quoting.
EDGE_CASE_COLUMN_NAMES = (
    "key _key _found _value __VALUE _part row block data words x a.b c`d".split()
)


def encode(docs):
    return encode_documents(
        docs,
        BytePairCodec.read(
            docs.sparkSession, tokenizer_file(queries.BYTE_PAIR_VOCABULARY)
        ),
    )


def count(docs):
    counter = TokenCounter.read(
        docs.sparkSession, tokenizer_file(queries.COUNTING_VOCABULARY)
    )
    return count_tokens(
        docs, counter, str(create_scratch_folder(docs.sparkSession) / "cache")
    )


OPERATORS = {
    "suffix array": lambda docs: remove_repeated_bytes(docs, 4),
    "sharding": lambda docs: assign_shards(docs, 2),
    "language": lambda docs: identify_languages(
        docs, train_language_model(docs, TrainingConfig(steps=1))
    ),
    "encoding": encode,
    "jaccard": similarity_classes,
    "counts": count,
    "quality": judge_quality,
    "substrings": lambda docs: remove_repeated_windows(docs, 2),
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_column_name_collisions_and_empty_input(frame, name):
    docs = frame(
        [
            (1, "one two three", "en", "a"),
            (2, "one two four", None, None),
            (None, None, None, None),
        ],
        DOCUMENT_SCHEMA,
    )
    baseline_df = OPERATORS[name](docs)
    added_columns = baseline_df.columns[len(docs.columns) :]
    assert baseline_df.columns == [*docs.columns, *added_columns]

    collision_df = OPERATORS[name](
        docs.select(
            "*",
            *(
                F.lit("mine").alias(column)
                for column in [*added_columns, *EDGE_CASE_COLUMN_NAMES]
            )
        )
    )
    assert collision_df.columns == [*baseline_df.columns, *EDGE_CASE_COLUMN_NAMES]
    assert_rows_equal(
        collision_df,
        [
            (*row, *["mine"] * len(EDGE_CASE_COLUMN_NAMES))
            for row in baseline_df.collect()
        ],
    )

    empty_df = OPERATORS[name](frame([], DOCUMENT_SCHEMA))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


def test_workspace_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with workspace(spark) as materialize:
        (file,) = (
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3).coalesce(1)).inputFiles()
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
