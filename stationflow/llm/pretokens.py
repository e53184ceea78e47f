"""Vectorized pre-tokenization of a batch of texts according to ``SPLIT_PATTERN``.

Whether a match of this pattern starts at a character depends only on its neighbours. Array operations can
therefore find all token boundaries, several times faster than a regex that allocates an object per match.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from stationflow.llm.arrays import flatten_bytes, pack_arrays

# The split pattern used to train the public byte-level vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat binary array of pre-tokens, and return it with the per-text offsets."""
    data, offsets = flatten_bytes(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    code_points = _code_points(data.tobytes().decode())
    token_offsets = char_offsets[
        _match_starts(code_points, np.searchsorted(char_offsets, offsets))
    ]
    return pack_arrays(data, token_offsets), np.searchsorted(token_offsets, offsets)


def _match_starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a match, with one extra entry for the end of the input."""
    char_classes = _character_classes().take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_match_start = is_text_start.copy()
    # A run of one character class is a single match, including an optional leading ASCII space.
    is_match_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last character of a whitespace run starts a new match if non-whitespace follows in the same text.
    is_match_start[:-2] |= (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    apostrophes = np.flatnonzero(is_match_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_match_start[matches + 1] = False
        is_match_start[matches + 1 + len(suffix)] = True
    return is_match_start


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizer libraries' Unicode tables, which may differ from Python's."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    # Skip surrogates, which are not characters, and planes past the first four, which have no letters, numbers or spaces.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    for char_class, negated_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        char_classes[
            _code_points(Replace(Regex(negated_pattern), "").normalize_str(characters))
        ] = char_class
    return char_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
