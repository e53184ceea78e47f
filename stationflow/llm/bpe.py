"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.arrays import as_bytes, lengths_to_offsets, unpack_arrays
from stationflow.llm.frames import text_or_empty, with_computed_columns
from stationflow.llm.perfect_hash import PerfectHash
from stationflow.llm.pretokens import split_pretokens
from stationflow.sources.storage import StoragePath

# Each worker caches merged pre-tokens and clears the cache once it exceeds this size.
_MEMO_BYTES = 64 << 20
_MEMO_ENTRY_BYTES = 120


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's ID is also its merge rank.

    Pre-tokens are encoded in two steps. A batched minimal perfect hash lookup resolves those already in the
    vocabulary. The rest are merged from their bytes, lowest rank first and leftmost on ties.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._hash = PerfectHash(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BytePairCodec:
        """Load a ``.tiktoken`` file, where each line contains a Base64-encoded token and its rank."""
        lines = (
            line.split()
            for line in StoragePath(spark, path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token IDs. Special tokens are treated as ordinary text."""
        pretokens, text_offsets = split_pretokens(texts)
        distinct = pretokens.dictionary_encode()
        ids, offsets = unpack_arrays(
            self._look_up(distinct.dictionary).take(distinct.indices), np.int32
        )
        return pa.ListArray.from_arrays(offsets[text_offsets], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains a null or unknown ID."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(valid_ids)), b""
        )

    def _look_up(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token IDs for each distinct pre-token."""
        ids = self._id_in_slot[self._hash.slots(as_bytes(pretokens))]
        is_miss = pc.not_equal(self._tokens.take(ids), pretokens)
        memo = self._memo
        merged = [
            memo.get(pretoken) or self._remember(pretoken)
            for pretoken in as_bytes(pretokens.filter(is_miss))
        ]
        packed_ids = pa.array(ids).view(pa.binary(4)).cast(pa.binary())
        return pc.replace_with_mask(packed_ids, is_miss, pa.array(merged, pa.binary()))

    def _remember(self, pretoken: bytes) -> bytes:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo.clear()
            self._memo_bytes = 0
        self._memo[pretoken] = ids = array("i", self.merge(pretoken)).tobytes()
        self._memo_bytes += len(pretoken) + len(ids) + _MEMO_ENTRY_BYTES
        return ids

    def merge(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token IDs, in O(n log n) time.

        Segments form a doubly linked list indexed by start offset. The heap stores each mergeable pair as
        (rank, start, end). An entry is skipped as stale if a merge has since changed either of its segments.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        tombstone = size + 1
        next_pos = [*range(1, size + 1), tombstone, tombstone]
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, tombstone, start
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        return [
            get_rank(pretoken[start:end])
            for start, end in enumerate(next_pos)
            if end != tombstone
        ]


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decode_again: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text, without a shuffle.

    With ``decode_again``, the same worker also adds ``decoded``, as in ``decode_documents``. Null or empty texts
    produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so duplicates,
    null IDs and empty DataFrames need no special handling.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)] if decode_again else [ids]

    output_schema = (
        "token_ids array<int>, decoded binary"
        if decode_again
        else "token_ids array<int>"
    )
    return with_computed_columns(
        docs, F.make_valid_utf8(text_or_empty()), output_schema, encode_batch
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Partial token sequences may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)
    ids = F.coalesce(F.col("token_ids"), F.array())
    return with_computed_columns(
        encoded_df,
        ids,
        "decoded binary",
        lambda batch: [broadcast_codec.value.decode(batch)],
    )
