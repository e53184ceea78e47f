"""Helpers for building small test corpora and comparing rows. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string"

Rows = list[tuple[int | None, str | None]]


def random_text(
    rng: random.Random, length: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate ``length`` random words, varied enough that sequences are very unlikely to repeat by chance."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(length)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def build_edge_case_corpus(seed: int = 0) -> Rows:
    """Build a corpus of exact duplicates, near-duplicates, shared passages, periodic texts and edge-case rows."""
    rng = random.Random(seed)
    base = random_text(rng, 60)
    passage = random_text(rng, 25)
    repeated_line = random_text(rng, 30)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "É é",
        "\x00 \x1c\x85\xa0   😀 漢字",
        base,
        base,
    ]
    texts += [
        base.upper(),
        base.replace(" ", " \n\t"),
        f"  {repeated_line}\n{repeated_line} ",
        "a" * 300,
        "ab " * 120,
        "😀" * 70,
    ]
    texts += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(12)]
    texts += [
        f"{random_text(rng, rng.randint(0, 20))} {passage} {random_text(rng, rng.randint(0, 20))}"
        for _ in range(12)
    ]
    texts += [" ".join(rng.choices("xyz", k=rng.randint(1, 40))) for _ in range(25)]
    texts += [f"{random_text(rng, 20_000)} {passage}"]
    duplicate_row = (-1, random_text(rng, 45))
    duplicate_id_rows = [
        duplicate_row,
        duplicate_row,
        (-2, random_text(rng, 40)),
        (-2, f"{passage} end"),
        (None, base),
        (None, random_text(rng, 9)),
    ]
    return [*enumerate(texts), *duplicate_id_rows, (None, None)]


def assert_rows_equal(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, in any order."""
    assert Counter(map(_normalize_value, result_df.collect())) == Counter(
        map(_normalize_value, expected)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return _normalize_value(sorted(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value
