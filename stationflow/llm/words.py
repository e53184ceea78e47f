"""Words, which are maximal runs without ASCII white space, as a column and as integer arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stationflow.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    group_indices,
    concat_ranges,
)
from stationflow.llm.rolling import RollingHash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def normalize_whitespace(text: Column) -> Column:
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))


class Words:
    """The words of non-null texts, end to end.

    Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``, and word ``j`` is ``vocabulary[codes[j]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        encoded = pieces.values.filter(is_word).dictionary_encode()
        self.offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the text of every ``width`` consecutive words of one text."""
        per_text = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], per_text), group_indices(per_text)

    def fingerprints(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit hashes of each word sequence, which are the same in every batch."""
        first, second = (rolling.between(starts, ends) for rolling in self._rolling)
        return first, second

    @cached_property
    def _rolling(self) -> list[RollingHash]:
        digests = np.frombuffer(
            b"".join(map(xxh3_128_digest, as_bytes(self.vocabulary))), "<u8"
        )
        return [RollingHash(digests[half::2][self.codes]) for half in (0, 1)]
