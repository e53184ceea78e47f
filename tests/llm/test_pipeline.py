"""End-to-end pipeline tests on a synthetic corpus with a test case targeting each stage."""

import random

import pytest

import corpus_pipeline
from stationflow.llm.queries import BYTE_PAIR_VOCABULARY
from stationflow.llm.runtime import settle
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, replace_random_words, random_text

# The last four column names collide with columns used internally by the operators or stages.
INPUT_SCHEMA = """doc_id long, text string, lang string, source string, n_chars long,
             score string, n_words string, contaminated string, others string"""

RNG = random.Random(0)
CLEAN, ORIGINAL, PASSAGE, ITEM, HEAD, TAIL = (
    random_text(RNG, length) for length in (80, 200, 55, 20, 90, 90)
)
TEXTS = {
    1: CLEAN.replace(" ", "\n ", 3),
    2: random_text(RNG, 20_000, "αβγδεζηθ"),
    None: random_text(RNG, 30),
    10: None,
    11: "",
    12: "1234 ?!",
    20: ORIGINAL,
    21: ORIGINAL,
    22: replace_random_words(RNG, ORIGINAL, 2),
    30: f"{HEAD} {PASSAGE}",
    31: f"{PASSAGE}\n{TAIL}",
    32: PASSAGE,
    40: f"{random_text(RNG, 50)} {ITEM.replace(' ', ', ')}",
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = {2: "el", 30: None}
    rows = [
        (i, text, languages.get(i, "en"), None, len(text or ""), *"abcd")
        for i, text in TEXTS.items()
    ]
    frame([*rows, rows[0]], INPUT_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    frame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = set(TEXTS)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {21, 22}, {32}, {40}], strict=False
    ):
        docs = settle(stage(spark, docs, folder))
        remaining_ids -= dropped_ids
        assert (
            docs.dtypes == input_df.dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    expected_texts = {i: TEXTS[i] for i in remaining_ids} | {30: f"{HEAD} ", 31: TAIL}
    assert_rows_equal(
        docs.drop("lang"),
        [(i, text, None, len(text), *"abcd") for i, text in expected_texts.items()],
    )
    reference_encoding = brute_force.build_tiktoken_encoding(BYTE_PAIR_VOCABULARY)
    encoded_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "token_ids", "round_trip", "others"
    )
    assert_rows_equal(
        encoded_df,
        [
            (i, reference_encoding.encode_ordinary(text), True, "d")
            for i, text in expected_texts.items()
        ],
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_all_null_row(spark, frame, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, frame([], INPUT_SCHEMA), folder).collect() == []
    assert len(stage(spark, frame([[None] * 9], INPUT_SCHEMA), folder).collect()) == (
        name != "language_id"
    )
