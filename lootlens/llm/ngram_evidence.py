"""Text quality features from hashed word and character n-gram counts of labelled texts.

Each n-gram gets a log-count ratio between good and bad texts (Wang and Manning, 2012) and a familiarity score, its
centred log probability in good texts. Texts are split into two folds by content hash, and each is scored with the
other fold's counts. This prevents leakage: a training text looks no more familiar to the classifier than an unseen one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlens.llm.batches import (
    Batches,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from lootlens.llm.words import Words, hash_texts, splitmix64_mix, split_words

NGRAM_KINDS = ("word", "word_pair", "spelling")
NGRAM_FEATURES = tuple(
    f"{kind}_{metric}" for kind in NGRAM_KINDS for metric in ("ratio", "familiarity")
)

_BUCKET_BITS = 17
_SHAPE = (len(NGRAM_KINDS), 2, 2, 2**_BUCKET_BITS)
_CHAR_NGRAM_BYTES = 3
_COUNTING_TASKS = 8
# Fraction of each class's probability mass that is spread uniformly, so an n-gram unseen in both classes is neutral.
_SMOOTHING = 0.1
# Pseudocount of neutral n-grams added to each text when averaging, so a single word is only weak evidence.
_PRIOR_NGRAM_COUNT = 8


@dataclass(frozen=True)
class NgramModel:
    """Hashed n-gram ``weights``, indexed by n-gram kind, metric, fold being scored and hash bucket."""

    weights: np.ndarray

    def features(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return one row of ``NGRAM_FEATURES`` per text, computed over the full text."""
        columns = []
        for metric_weights, (indices, ngram_counts) in zip(
            self.weights, _ngram_bucket_indices(texts, words)
        ):
            for weights in metric_weights:
                sums = np.zeros(len(texts))
                sums[ngram_counts > 0] = np.add.reduceat(
                    weights.take(indices),
                    lengths_to_offsets(ngram_counts)[:-1][ngram_counts > 0],
                    dtype=float,
                )
                columns.append(sums / (ngram_counts + _PRIOR_NGRAM_COUNT))
        return np.column_stack(columns)


def fit_ngram_model(examples: DataFrame) -> NgramModel:
    """Fit a fixed-size model from the n-gram counts of ``examples(text, label)``, whose labels are 0 or 1."""

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros((len(NGRAM_KINDS), np.prod(_SHAPE[1:])), np.int64)
        for batch in slice_batches(batches, "text"):
            class_offsets = (
                batch["label"].to_numpy().astype(np.int32) << _BUCKET_BITS + 1
            )
            for bucket_counts, (indices, ngram_counts) in zip(
                counts, _ngram_bucket_indices(batch["text"], split_words(batch["text"]))
            ):
                bucket_counts += np.bincount(
                    indices + np.repeat(class_offsets, ngram_counts),
                    minlength=len(bucket_counts),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        examples.repartition(_COUNTING_TASKS), count_ngrams, "cell BIGINT, count BIGINT"
    )
    table = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_SHAPE)
    counts.flat[table["cell"].to_numpy()] = table["count"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=3, keepdims=True), 1)
    log_prob_bad, log_prob_good = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / _SHAPE[3]
    ).swapaxes(0, 1)
    centred_log_prob = log_prob_good - np.average(
        log_prob_good, axis=2, weights=np.exp(log_prob_good), keepdims=True
    )
    return NgramModel(
        np.stack([log_prob_good - log_prob_bad, centred_log_prob], axis=1)[
            :, :, ::-1
        ].astype(np.float32)
    )


def _ngram_bucket_indices(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram kind, yield every n-gram's flattened (fold, bucket) index and the n-gram count per text."""
    unigrams = hash_texts(pc.utf8_lower(words.vocabulary))[words.codes]
    bigrams = splitmix64_mix(unigrams[:-1] * np.uint64(3) + unigrams[1:])[
        np.diff(words.owners) == 0
    ]
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    char_ngrams = np.zeros(len(data), np.uint32)
    is_complete = np.ones(len(data), bool)
    for shift in range(_CHAR_NGRAM_BYTES):
        char_ngrams[: len(data[shift:])] |= data[shift:].astype(np.uint32) << 8 * shift
    for shift in range(1, _CHAR_NGRAM_BYTES):
        is_complete[offsets[offsets >= shift] - shift] = False
    hashes_by_kind = (
        unigrams >> 32,
        bigrams >> 32,
        char_ngrams[is_complete] * np.uint32(0x9E3779B1),
    )
    counts_by_kind = (
        words.counts,
        (words.counts - 1).clip(0),
        (np.diff(offsets) - _CHAR_NGRAM_BYTES + 1).clip(0),
    )
    fold_offsets = (hash_texts(texts) & 1).astype(np.int32) << _BUCKET_BITS
    for hashes, ngram_counts in zip(hashes_by_kind, counts_by_kind):
        yield (hashes >> 32 - _BUCKET_BITS).astype(np.int32) + np.repeat(
            fold_offsets, ngram_counts
        ), ngram_counts
