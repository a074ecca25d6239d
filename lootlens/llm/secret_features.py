"""Tokenization and CRF features for the secret tagger: token shape, context words and file type.

A secret such as ``ab-C3d_E4`` spans several tokens, so each token also gets features from its *chunk*, the run of
contiguous tokens that contains it: the chunk's overall shape and its left context.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lootlens.llm.batches import (
    from_byte_buffer,
    byte_lookup_table,
    to_byte_buffer,
    lengths_to_offsets,
)
from lootlens.llm.crf import TokenSequences

# Case-insensitive suffixes of credential names.
SECRET_KEYWORD_PATTERN = (
    r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|key|auth|bearer|credentials?)$"
)
PEM_KEY_MARKER = "PRIVATE KEY-----"
# Punctuation that is common in code and config files but rare in prose.
CODE_PUNCTUATION = b'={}[]_"<>'
# Boundary types: after whitespace, newline, adjacent word, other adjacent punctuation, and one per group below.
ADJACENT_PUNCTUATION = (b"\"'`", b",;()[]{}<>", b".", b"@", b":")
NUM_BOUNDARY_TYPES = 4 + len(ADJACENT_PUNCTUATION)
# Characters that always form their own chunk.
DELIMITERS = b"\"'`,;()[]{}<>@:=\n"

_NEXT_PARAMETER = re.compile(rb"&[\w.-]{1,32}=")
_CAMEL_CASE = r"^[A-Z]?[a-z]{2,}([A-Z][a-z]{2,})+$"
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_CONTEXT_WINDOW = 4
_PADDING = "\n" * _CONTEXT_WINDOW
_LENGTH_BINS = (2, 4, 6, 9, 13, 20, 32, 48)
_SWITCH_RATE_BINS = (0.1, 0.25, 0.45)
_CODE_RATIO_BIN_EDGES = (0.005, 0.04)
_NON_HEX_LETTERS = string.ascii_lowercase[6:] + string.ascii_uppercase[6:]
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _NON_HEX_LETTERS,
)
_SHAPE_DIMS = (
    2 ** (len(_CHAR_CLASSES) + 1),
    len(_LENGTH_BINS) + 1,
    len(_SWITCH_RATE_BINS) + 1,
)
_NUM_FILE_TYPES = len(_CODE_RATIO_BIN_EDGES) + 2
_BLANK, _MARK, _WORD, _WIDE = range(4)
_MIN_THREE_BYTE_LEAD = 0xE0


class Tokens:
    """A tokenized batch of texts: one UTF-8 buffer, ``data``, with token byte offsets in ``starts`` and ``ends``.

    A token is an alphanumeric run, a run of characters of three or more bytes (e.g. Chinese), or any other single
    character except a space, tab or CR. Texts are separated by enough newlines to cover the longest feature lookback.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts.cast(pa.string())
        padded = pc.binary_join_element_wise(
            pa.concat_arrays([pa.array([""]), self._texts]), "", _PADDING
        )
        self.data, offsets = to_byte_buffer(padded)
        self.text_starts = offsets[1:]
        byte_classes = _classify_bytes(self.data)
        run_starts = np.flatnonzero(
            np.append(
                True,
                (byte_classes[1:] != byte_classes[:-1]) | (byte_classes[1:] == _MARK),
            )
        )
        is_token = byte_classes[run_starts] != _BLANK
        self.starts = run_starts[is_token]
        self.ends = np.append(run_starts[1:], len(byte_classes))[is_token]
        encoded = from_byte_buffer(
            self.data[byte_classes != _BLANK],
            lengths_to_offsets(self.ends - self.starts),
        ).dictionary_encode()
        self._vocabulary = encoded.dictionary.cast(pa.string())
        self._codes = encoded.indices.to_numpy()

    def commonest_words(self, limit: int) -> list[str]:
        """Return the most frequent tokens that occur at least three times, lowercased and deduplicated."""
        frequencies = np.bincount(self._codes)
        top_ids = np.argsort(-frequencies, kind="stable")[:limit]
        return (
            pc.ascii_lower(self._vocabulary.take(top_ids[frequencies[top_ids] > 2]))
            .unique()
            .to_pylist()
        )

    def chain(self, lexicon: Sequence[str]) -> tuple[TokenSequences, int]:
        """Return the token features and the size of the feature space. Words outside ``lexicon`` share one ID."""
        lower_vocab = pc.ascii_lower(self._vocabulary)
        n_shapes = math.prod(_SHAPE_DIMS)
        n_words = len(lexicon) + 1
        word_ids = (
            pc.index_in(lower_vocab, pa.array(lexicon, pa.string()))
            .fill_null(len(lexicon))
            .to_numpy()[self._codes]
        )
        token_stats = _compute_token_stats(self._vocabulary)
        first_bytes = self._initials()
        boundary_types = self._joints(first_bytes)
        token_shapes, (chunk_starts, chunk_shapes) = _encode_shapes(*token_stats)[
            self._codes
        ], self._stretches(token_stats, first_bytes, boundary_types)
        is_keyword = self._matching(SECRET_KEYWORD_PATTERN)
        positions = np.arange(len(word_ids), dtype=np.int32)
        keyword_distance = np.roll(
            np.minimum(
                positions
                - np.maximum.accumulate(
                    np.where(is_keyword, positions, -_CONTEXT_WINDOW)
                ),
                _CONTEXT_WINDOW,
            ),
            1,
        )
        first_tokens = np.searchsorted(self.starts, self.text_starts)
        file_types = np.repeat(
            np.append(0, self._file_kinds()).astype(np.int16),
            np.diff(first_tokens, prepend=0),
        )

        # Generate feature templates lazily and store them in the smallest dtype, as one text may have millions of tokens.
        def iter_feature_templates() -> Iterator[tuple[np.ndarray, int]]:
            yield from (
                (np.roll(word_ids, -offset), n_words) for offset in _WORD_OFFSETS
            )
            yield from (
                (np.roll(token_shapes, -offset), n_shapes) for offset in _SHAPE_OFFSETS
            )
            yield chunk_shapes, n_shapes
            yield chunk_shapes // _SHAPE_DIMS[-1], n_shapes
            yield keyword_distance[chunk_starts] * _SHAPE_DIMS[
                0
            ] + chunk_shapes // math.prod(_SHAPE_DIMS[1:]), (
                _CONTEXT_WINDOW + 1
            ) * _SHAPE_DIMS[
                0
            ]
            yield (keyword_distance * n_words + np.roll(word_ids, 1))[chunk_starts], (
                _CONTEXT_WINDOW + 1
            ) * n_words
            yield file_types * n_shapes + chunk_shapes, _NUM_FILE_TYPES * n_shapes
            yield 2 * file_types + (positions == chunk_starts), 2 * _NUM_FILE_TYPES
            yield self._matching(_CAMEL_CASE) & (token_shapes == chunk_shapes), 2
            yield boundary_types * NUM_BOUNDARY_TYPES + np.roll(
                boundary_types, -1
            ), NUM_BOUNDARY_TYPES**2

        features, n_features = [], 0
        for values, cardinality in iter_feature_templates():
            features.append(
                values.astype(np.min_scalar_type(n_features + cardinality)) + n_features
            )
            n_features += cardinality
        is_padding = np.zeros(len(word_ids), bool)
        is_padding[first_tokens[:, None] - 1 - np.arange(_CONTEXT_WINDOW)] = True
        return TokenSequences(features, boundary_types, is_padding), n_features

    def _matching(self, pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(self._vocabulary, pattern))[
            self._codes
        ]

    def _initials(self) -> np.ndarray:
        """Return each token's first byte. An ampersand before ``name=`` ends a value, so it is treated as a semicolon."""
        first_bytes = self.data[self.starts]
        separators = [match.start() for match in _NEXT_PARAMETER.finditer(self.data)]
        first_bytes[np.searchsorted(self.starts, separators)] = ord(";")
        return first_bytes

    def _joints(self, first_bytes: np.ndarray) -> np.ndarray:
        boundary_lookup = np.where(_BYTE_CLASS_LOOKUP == _MARK, 3, 2).astype(np.int8)
        for boundary_type, punctuation in enumerate(ADJACENT_PUNCTUATION, 4):
            boundary_lookup[byte_lookup_table(punctuation)] = boundary_type
        boundary_lookup[_MIN_THREE_BYTE_LEAD:] = 0
        is_adjacent = self.starts == np.roll(self.ends, 1)
        return np.where(
            first_bytes == ord("\n"), 1, boundary_lookup[first_bytes] * is_adjacent
        )

    def _stretches(
        self,
        token_stats: Sequence[np.ndarray],
        first_bytes: np.ndarray,
        boundary_types: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and the shape ID of each token's chunk."""
        is_standalone = (
            byte_lookup_table(DELIMITERS) | (np.arange(256) >= _MIN_THREE_BYTE_LEAD)
        )[first_bytes]
        chunk_starts = np.flatnonzero(
            (boundary_types == 0) | is_standalone | np.roll(is_standalone, 1)
        )
        chunk_sizes = np.diff(chunk_starts, append=len(boundary_types))
        reducers = (np.bitwise_or, np.add, np.add)
        chunk_stats = (
            reducer.reduceat(stat[self._codes], chunk_starts)
            for reducer, stat in zip(reducers, token_stats)
        )
        return np.repeat(chunk_starts.astype(np.int32), chunk_sizes), np.repeat(
            _encode_shapes(*chunk_stats), chunk_sizes
        )

    def _file_kinds(self) -> np.ndarray:
        """Bin texts from prose to code by ``CODE_PUNCTUATION`` ratio. The last bin is for texts with a private key."""
        punctuation_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(byte_lookup_table(CODE_PUNCTUATION)[self.data]),
                self.text_starts,
            )
        )
        file_types = np.digitize(
            punctuation_counts / np.diff(self.text_starts), _CODE_RATIO_BIN_EDGES
        )
        return np.where(
            pc.match_substring(self._texts, PEM_KEY_MARKER),
            _NUM_FILE_TYPES - 1,
            file_types,
        )


_BYTE_CLASS_LOOKUP = np.select(
    [
        byte_lookup_table(b" \t\r"),
        byte_lookup_table((string.ascii_letters + string.digits).encode())
        | (np.arange(256) > 127),
    ],
    [_BLANK, _WORD],
    _MARK,
).astype(np.uint8)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    byte_classes = _BYTE_CLASS_LOOKUP[data]
    lead_offsets = np.flatnonzero(data >= _MIN_THREE_BYTE_LEAD)
    byte_classes[lead_offsets[:, None] + np.arange(3)] = byte_classes[
        lead_offsets[data[lead_offsets] >= 0xF0] + 3
    ] = _WIDE
    return byte_classes


def _compute_token_stats(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's character class bitmask, byte length and number of lowercase/uppercase/digit switches."""
    data, offsets = to_byte_buffer(vocabulary)
    class_bits = sum(
        byte_lookup_table(char_class.encode()) << bit
        for bit, char_class in enumerate(_CHAR_CLASSES)
    )
    class_masks = (class_bits + ((np.arange(256) > 127) << len(_CHAR_CLASSES))).astype(
        np.uint8
    )[data]
    is_switch = np.append(False, (class_masks[1:] ^ class_masks[:-1]) & 0b111 > 0)
    is_switch[offsets[:-1]] = False
    return (
        np.bitwise_or.reduceat(class_masks, offsets[:-1]),
        np.diff(offsets),
        np.add.reduceat(is_switch, offsets[:-1]),
    )


def _encode_shapes(
    class_masks: np.ndarray, lengths: np.ndarray, switch_counts: np.ndarray
) -> np.ndarray:
    length_bins = sum(lengths >= edge for edge in _LENGTH_BINS)
    switch_rate_bins = sum(
        switch_counts >= lengths * edge for edge in _SWITCH_RATE_BINS
    )
    return np.ravel_multi_index(
        (class_masks, length_bins, switch_rate_bins), _SHAPE_DIMS
    ).astype(np.int16)
