"""Tests comparing production queries on the sample corpus with SQL, brute-force and tokenizer library results."""

from importlib.resources import files

import duckdb
import pytest
from tokenizers import Tokenizer

from stationflow.llm import queries
from stationflow.llm.runtime import tokenizer_file
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return queries.read_corpus(spark, folder).fillna("", ["text"]).collect()


@pytest.mark.parametrize("name", ["jaccard_join", "substring_dedup", "decontamination"])
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in queries.TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(
            (files("stationflow.llm") / f"{name}.sql").read_text()
        )
        result_df = getattr(queries, name)(spark, folder)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_suffix_array_dedup_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *(
            (doc.doc_id, doc.text.encode())
            for doc in queries.read_corpus(spark, folder).collect()
        )
    )
    expected = []
    for doc_id, text, duplicate_mask in zip(
        doc_ids, texts, brute_force.repeated_ngram_mask(texts, 400), strict=True
    ):
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(duplicate_mask),
                len(brute_force.runs(duplicate_mask)),
                sha256(deduplicated),
            )
        )
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows_equal(queries.suffix_array_dedup(spark, folder), expected)


def test_shards_are_balanced_and_colocate_duplicates(spark, folder, docs):
    sharded_pdf = queries.sharding(spark, folder).toPandas()
    assert sorted(sharded_pdf.doc_id) == sorted(doc.doc_id for doc in docs)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(8)) and shard_sizes.sum() == sum(
        len(doc.text.encode()) + 1 for doc in docs
    )
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_pdf.groupby(
        "text_crc32"
    )["size"].sum().max()
    assert sharded_pdf.groupby("text_crc32").shard.nunique().max() == 1


def test_language_id_is_accurate_on_held_out_documents(spark, folder, docs):
    languages = {doc.doc_id: doc.lang for doc in docs}
    held_out = queries.language_id(spark, folder).where("held_out").collect()
    assert len(held_out) > len(docs) / 10
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out
    ) >= 0.95 * len(held_out)


def test_byte_pair_encoding_matches_tiktoken(spark, folder, docs):
    tokenizer = brute_force.build_tiktoken_encoding(queries.BYTE_PAIR_VOCABULARY)
    encoded = [(doc, tokenizer.encode_ordinary(doc.text)) for doc in docs]
    expected = [
        (doc.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc.text))
        for doc, ids in encoded
    ]
    assert_rows_equal(queries.byte_pair_encoding(spark, folder), expected)


def test_token_counts_match_reference_tokenizer(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        tokenizer_file(queries.COUNTING_VOCABULARY).removeprefix("file://")
    )
    counts = [
        (doc, len(tokenizer.encode(doc.text, add_special_tokens=False))) for doc in docs
    ]
    expected = [
        (doc.doc_id, len(doc.text.encode()), count, count > 2048)
        for doc, count in counts
    ]
    assert_rows_equal(queries.token_counts(spark, folder), expected)


def test_quality_rules_compute_exact_statistics_and_keep_high_quality_documents(
    spark, folder, docs
):
    quality_df = queries.quality_rules(spark, folder)
    expected_stats = [
        (doc.doc_id, *brute_force.base_statistics(doc.text)) for doc in docs
    ]
    assert_rows_equal(
        quality_df.drop("kept", "distance"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_stats],
    )
    labelled_df = quality_df.where("NOT base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    pass_rates = labelled_df.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] > 0.97 and pass_rates[0] < pass_rates[1] - 0.1
