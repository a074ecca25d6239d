"""Text shape features that distinguish prose from spam, all-caps text, menus and repetition, without a word list."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lootlens.llm.words import Words, shingle

# Each of these features is the fraction of a text's words that match the pattern.
WORD_PATTERNS = {
    "shouted": r"^\PL*\p{Lu}{2,}\PL*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "without_letters": r"^\PL*$",
    "with_digits": r"\pN",
    "with_symbols": r"[\pS#%&*@\\]",
    "with_heaped_marks": r"[!?]{2}|[^\pL\pM\pN]{3}",
    "ending_a_sentence": r"[\pL\pN][.!?。]$",
    "short": r"^\pL{1,3}$",
    "overlong": r"^.{30}",
}
_REPETITION_FEATURES = (
    "stuttered",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
)
SHAPE_FEATURES = (*WORD_PATTERNS, *_REPETITION_FEATURES, "word_length", "size")

# Smoothing pseudocount added to each ratio's denominator, so that a single word is only weak evidence.
_ORDINARY_WORDS = 4
_NGRAM_SIZE = 3


def extract_shape_features(words: Words) -> np.ndarray:
    """Return one row of ``SHAPE_FEATURES`` per text, computed over the full text."""

    def sum_per_text(
        values: np.ndarray, text_indices: np.ndarray = words.owners
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(words.counts))

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.codes]

    unigrams = shingle(words, 1)
    ngrams = shingle(words, _NGRAM_SIZE)
    max_word_repeats = np.zeros_like(words.counts)
    np.maximum.at(max_word_repeats, unigrams.owners, unigrams.repeats - 1)
    feature_counts = [
        *(
            sum_per_text(
                expand_to_words(pc.match_substring_regex(words.vocabulary, pattern))
            )
            for pattern in WORD_PATTERNS.values()
        ),
        sum_per_text(
            (np.diff(words.codes, prepend=-1) == 0)
            & (np.diff(words.owners, prepend=-1) == 0)
        ),
        max_word_repeats,
        sum_per_text(unigrams.repeats - 1, unigrams.owners),
        sum_per_text(ngrams.repeats - 1, ngrams.owners),
    ]
    log_mean_word_length = np.log1p(
        sum_per_text(expand_to_words(pc.utf8_length(words.vocabulary)))
        / np.maximum(words.counts, 1)
    )
    ratios = np.array(feature_counts) / (words.counts + _ORDINARY_WORDS)
    return np.column_stack([*ratios, log_mean_word_length, np.log1p(words.counts)])
