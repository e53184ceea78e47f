"""Brute-force reference implementations of the operators, for in-memory lists of texts."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from stationflow.llm.pretokens import SPLIT_PATTERN

Text = str | None


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: Text) -> str:
    return (text or "").encode().lower().decode()


def words(text: Text) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def windows(sequence: Sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def runs(mask: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open index ranges of consecutive true values."""
    groups = (
        list(indices)
        for flag, indices in groupby(range(len(mask)), mask.__getitem__)
        if flag
    )
    return [(indices[0], indices[-1] + 1) for indices in groups]


def repeated_ngram_mask(sequences: Sequence[Sequence], width: int) -> list[list[bool]]:
    """Return a mask per sequence marking items covered by an n-gram that occurs more than once in the corpus."""
    counts = Counter(
        ngram for sequence in sequences for ngram in windows(sequence, width)
    )
    masks = []
    for sequence in sequences:
        masks.append(mask := [False] * len(sequence))
        for start, ngram in enumerate(windows(sequence, width)):
            if counts[ngram] > 1:
                mask[start : start + width] = [True] * width
    return masks


def shingles(text: Text, width: int) -> set:
    tokens = words(lower(text))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def components(n_nodes: int, edges: Sequence[tuple[int, int]]) -> list[set[int]]:
    """Return each node's connected component as a set of nodes."""
    node_components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if node_components[a] is not node_components[b]:
            for node in (merged := node_components[a] | node_components[b]):
                node_components[node] = merged
    return node_components


def similarity_classes(
    rows: Sequence[tuple[int | None, Text]], width: int, threshold: str
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(threshold)
    pairs = (
        ((i, j), len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    edges = [
        pair
        for pair, overlap, total_size in pairs
        if overlap and overlap >= min_similarity * (total_size - overlap)
    ]
    return [
        (
            doc_id,
            len(doc_shingles),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
        )
        for (doc_id, _), doc_shingles, component in zip(
            rows, shingle_sets, components(len(rows), edges), strict=True
        )
    ]


def contamination(
    text: Text, items: Sequence[tuple[int | None, Text]], width: int
) -> tuple[list[bool], list[int]]:
    """Return a per-word contamination mask and the sorted non-null IDs of the matching benchmark items."""

    def tokenize(text: Text) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    tokens, matched_ids = tokenize(text), set()
    mask, ngrams_by_length = [False] * len(tokens), {}
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        if length := min(width, len(item_tokens)):
            item_ngrams = set(windows(item_tokens, length))
            if length not in ngrams_by_length:
                ngrams_by_length[length] = windows(tokens, length)
            for start, ngram in enumerate(ngrams_by_length[length]):
                if ngram in item_ngrams:
                    mask[start : start + length] = [True] * length
                    matched_ids.add(item_id)
    return mask, sorted(matched_ids - {None})


def base_statistics(text: Text) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(repeated_ngram_mask([tokens], 3)[0]),
    )


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
