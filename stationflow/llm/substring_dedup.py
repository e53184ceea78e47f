"""Word-level substring deduplication by counting the Rabin-Karp hashes of sliding windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.llm.arrays import (
    flatten_bytes,
    group_sums,
    merge_windows,
    lengths_to_offsets,
    pack_arrays,
    concat_ranges,
)
from stationflow.llm.counting import count_fingerprints
from stationflow.llm.frames import text_or_empty
from stationflow.llm.words import Words

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, block_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Words are
    compared verbatim by fingerprint, ignoring the whitespace between them. Adds these columns:

    - ``n_words`` and ``n_removed``: the total and removed word counts;
    - ``removed_spans``: the maximal removed spans, as zero-based, half-open word offsets;
    - ``kept_text``: the text without these spans and their trailing whitespace, otherwise unchanged.

    Null text is treated as empty, and text shorter than a window is left intact. Duplicate rows match each
    other, so their words are removed. IDs may be null or duplicated, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    # Avoid transferring the text twice: pass it as its own column and leave only a not-null flag in the struct.
    row_struct = F.struct("*").withField("text", F.col("text").isNotNull())
    input_df = docs.select(
        row_struct.alias("row"), "doc_id", text_or_empty().alias("text")
    )
    added_fields = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType(
        [input_df.schema["row"], input_df.schema["text"], *added_fields]
    )
    result_df = count_fingerprints(
        input_df, partial(_WindowBlock, window=window), schema, block_bytes
    )
    row_struct = F.col("row").withField(
        "text", F.when(F.col("row.text"), F.col("text"))
    )
    for name in added_fields.names:
        row_struct = row_struct.withField(name, F.col(name))
    return result_df.select(row_struct.alias("row")).select("row.*")


class _WindowBlock:
    """Sliding word windows and their fingerprints for one block of documents."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.rows, self.window = rows, window
        self.texts = rows["text"].combine_chunks()
        self.words = Words(self.texts)
        self.starts, self.docs = self.words.windows(window)
        self.fingerprints = self.words.fingerprints(self.starts, self.starts + window)

    def finish(self, counts: np.ndarray) -> pa.Table:
        is_duplicate = counts > 1
        starts, ends, doc_indices = merge_windows(
            self.starts[is_duplicate], self.window, self.docs[is_duplicate]
        )
        span_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(self.texts))
        )
        doc_starts = self.words.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "row": self.rows["row"],
                "text": self.texts,
                "n_words": self.words.counts,
                "n_removed": group_sums(ends - starts, span_offsets),
                "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept_text": _remove_word_spans(self.texts, starts, ends, doc_indices),
            }
        )


def _remove_word_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> pa.Array:
    """Remove each word span from its first byte up to the next word or the end of its text."""
    data, offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    span_lengths = (
        np.minimum(word_starts[ends], offsets[doc_indices + 1]) - word_starts[starts]
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(word_starts[starts], span_lengths)] = False
    offset_shifts = lengths_to_offsets(span_lengths)[
        np.searchsorted(doc_indices, np.arange(len(offsets)))
    ]
    return pack_arrays(data[keep_mask], offsets - offset_shifts).view(pa.string())
