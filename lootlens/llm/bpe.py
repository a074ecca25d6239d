"""Vectorized byte-level byte-pair encoding (BPE) for batches of texts, using NumPy."""

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from lootlens.llm.batches import lengths_to_offsets, ragged_range

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*|。|\n)\Z""".encode())
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.uint32).max


class Ragged(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


class BytePairEncoder:
    """Byte-level BPE encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    As in ``tokenizers``, a special token's string in a text is encoded as that single token. ``path`` defaults to
    ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. The file is read once, so executors do not need access to it.
    """

    def __init__(self, path: str | None = None):
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self._joinable[alphabet[left[-1]], alphabet[right[0]]] = True
        self._kinds = np.zeros(0, np.uint8)
        self.sentence_end_ids = np.array(
            [
                index
                for token, index in vocabulary.items()
                if _SENTENCE_END.search(bytes(map(alphabet.get, token)))
            ]
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, word_tokens = self._encode_words(texts)
        return np.diff(
            lengths_to_offsets(np.diff(word_tokens.offsets)[words.values])[
                words.offsets
            ]
        )

    def encode(self, texts: Sequence[str]) -> Ragged:
        """Return the token ids of each text."""
        words, word_tokens = self._encode_words(texts)
        lengths = np.diff(word_tokens.offsets)[words.values]
        ids = word_tokens.values[
            ragged_range(word_tokens.offsets[words.values], lengths)
        ]
        return Ragged(ids, lengths_to_offsets(lengths)[words.offsets])

    def _encode_words(self, texts: Sequence[str]) -> tuple[Ragged, Ragged]:
        """Return each text's indices into the distinct pre-tokens, and the token ids of each distinct pre-token.

        Dictionary encoding ensures that merges run only once per distinct pre-token.
        """
        pre_tokens, text_offsets = self._pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        distinct = encoded.dictionary
        offsets = lengths_to_offsets(pc.binary_length(distinct).to_numpy())
        data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8, offsets[-1])
        # Split between bytes that no merge can join. This shortens very long pre-tokens without changing the result.
        is_start = ~self._joinable[np.roll(data, 1), data]
        is_start[offsets[:-1]] = True
        ids = self._merge(self._byte_ids[data], is_start)
        special_idx = (
            pc.index_in(distinct, pa.array(list(self._specials), distinct.type))
            .fill_null(-1)
            .to_numpy()
        )
        for word_idx in np.flatnonzero(special_idx >= 0):
            ids[offsets[word_idx] : offsets[word_idx + 1]] = -1
            ids[offsets[word_idx]] = self._specials[distinct[word_idx].as_py()]
        valid = ids >= 0
        return Ragged(encoded.indices.to_numpy(), text_offsets), Ragged(
            ids[valid], lengths_to_offsets(valid)[offsets]
        )

    def _merge(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all sequences at once, merging each sequence's lowest-ranked pair on every pass.

        ``is_start`` marks each sequence's first symbol. Returns each final token id at the position of its first
        byte, and -1 elsewhere. Fully merged sequences are dropped from the working arrays.
        """
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, is_start, positions)
        while len(symbols):
            starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            active = min_ranks != _NO_MERGE
            result[positions[~active]] = symbols[~active]
            left = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[left] = self._merged[ranks[left]]
            active[left + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[left] = True
            active_idx = np.flatnonzero(active)
            symbols, is_start, positions, ranks, changed = (
                a.take(active_idx)
                for a in (symbols, is_start, positions, ranks, changed)
            )
            stale_idx = np.flatnonzero(changed | np.roll(changed, -1))
            ranks[stale_idx] = self._ranks(symbols, is_start, stale_idx)
        return result

    def _ranks(
        self, symbols: np.ndarray, is_start: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge ranks of the pairs that start at ``indices``."""
        pairs = symbols[indices].astype(np.int64) << 32 | symbols.take(
            indices + 1, mode="wrap"
        )
        return np.where(
            is_start.take(indices + 1, mode="wrap"), -1, self._pairs.get_indexer(pairs)
        ).astype(np.uint32)

    def _pre_tokenize(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's offset into it."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        special_re = re.compile(
            "|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or "(?!)"
        )
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets)
            for match in special_re.finditer(text)
        ]
        boundaries = np.zeros(len(joined) + 1, bool)
        boundaries[text_offsets] = boundaries[np.array(special_spans, int)] = True
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_start = _pre_token_starts(chars, self._kinds_of(chars), boundaries)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        char_offsets = np.flatnonzero(is_start)
        data = joined.encode() + b" "
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            char_offsets
        ]
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(char_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        return pre_tokens, np.searchsorted(char_offsets, text_offsets)

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Uncached characters are classified by ``tokenizers``, whose Unicode version may differ from Python's.
        """
        self._kinds = np.pad(
            self._kinds, (0, max(int(chars.max(initial=0)) + 1 - len(self._kinds), 0))
        )
        char_classes = self._kinds.take(chars)
        if char_classes.all():
            return char_classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for char in np.unique(chars[char_classes == _UNSEEN]):
            probes = zip("a1!", (_LETTER, _NUMBER, _OTHER))
            self._kinds[char] = next(
                (kind for probe, kind in probes if len(split(probe + chr(char))) == 1),
                _SPACE,
            )
        return self._kinds.take(chars)


def _pre_token_starts(
    chars: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of pre-token start positions.

    A pre-token is a run of one character class with at most one leading space, and never crosses ``boundaries``.
    """
    is_start = boundaries.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~boundaries[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (chars[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start[:-1] & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping pairs such as ``aaaa``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) & 1 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Map each vocabulary character to the byte it represents, in byte order.

    Printable non-space bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    fallback = map(chr, range(256, 512))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback)
        ): byte
        for byte in range(256)
    }


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
