"""Vectorized pre-tokenization of text batches for byte-level BPE."""

import functools
import sys

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallygate.llm.arrays import to_byte_buffer
from tallygate.llm.words import Words

# The pre-tokens are exactly the matches of this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


@functools.cache
def _build_char_class_table() -> np.ndarray:
    """Map every code point to its character class: letter, number, whitespace or other (zero)."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        matched_chars = "".join(regex.findall(f"{pattern}+", characters))
        # `tokenizers` uses an older Unicode version than `regex`, so newer characters are "other".
        supported_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            matched_chars
        )
        char_classes[np.frombuffer(supported_chars.encode("utf-32-le"), "<u4")] = (
            class_id
        )
    return char_classes


def split_pretokens(texts: pa.Array) -> Words:
    """Split valid UTF-8 texts into pre-tokens that concatenate back to the original text."""
    data, text_offsets = to_byte_buffer(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True

    char_classes = _build_char_class_table().take(code_points)
    is_space = char_classes == _SPACE
    is_token_start = is_text_start.copy()
    # A class change starts a pre-token unless it follows a space, which becomes the token's prefix.
    # The last whitespace character before non-whitespace also starts a pre-token.
    is_token_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_token_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True

    token_offsets = char_offsets[is_token_start]
    return Words(
        data,
        token_offsets[:-1],
        token_offsets[1:],
        np.searchsorted(token_offsets, text_offsets),
    )
