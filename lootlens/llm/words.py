"""Vectorized word tokenization and weighted shingling for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lootlens.llm.batches import lengths_to_offsets, ragged_range

_HASH_BITS = np.uint64(48)


class Words(NamedTuple):
    """A tokenized batch: each word's ``vocabulary`` index and text index, in order, and each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


class Shingles(NamedTuple):
    """The distinct shingles of each text and their frequencies, sorted by text index and hash."""

    owners: np.ndarray
    hashes: np.ndarray
    repeats: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on Unicode whitespace. Null texts produce no words."""
    token_lists = pc.utf8_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return Words(
        encoded.dictionary,
        codes[non_empty],
        text_indices[non_empty],
        np.bincount(text_indices[non_empty], minlength=len(texts)),
    )


def shingle(words: Words, width: int) -> Shingles:
    """Hash and count the ``width``-word shingles of up to 65,536 texts. A shorter, non-empty text is one shingle."""
    word_hashes = hash_texts(words.vocabulary)
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0x100000001B3)
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = splitmix64_mix(
        rolling_hashes[ragged_range(padded_offsets[:-1], counts)]
    ) >> (64 - _HASH_BITS)
    text_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys, frequencies = np.unique(
        text_indices << _HASH_BITS | hashes, return_counts=True
    )
    return Shingles(
        (keys >> _HASH_BITS).astype(np.int64),
        keys & ((1 << _HASH_BITS) - 1),
        frequencies,
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each text."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
