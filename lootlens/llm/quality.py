"""Document quality scoring by hierarchical empirical Bayes, combining a text classifier with a per-site prior.

A logistic regression on shape, word and character features estimates a text's likelihood ratio of good to bad
quality. The documents of a host, and of a path within it, provide the prior probability of good quality. Each group's
rate is shrunk towards its parent's, with the shrinkage estimated from the between-group variance at its level.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lootlens.functions.numbers import column, total
from lootlens.llm.batches import Batches, map_batches, slice_batches, sanitize_text
from lootlens.llm.ngram_evidence import NGRAM_FEATURES, NgramModel, fit_ngram_model
from lootlens.llm.text_features import SHAPE_FEATURES, extract_shape_features
from lootlens.llm.url_lists import url_host, url_segments
from lootlens.llm.words import split_words
from lootlens.operators.frames import broadcast_if_small
from lootlens.runtime import checkpointed

logger = logging.getLogger(__name__)

Levels = Sequence[Column | str]

FEATURES = SHAPE_FEATURES + NGRAM_FEATURES
MAX_TRAINING_ROWS = 100_000
# Maximum number of training rows used for n-gram counts.
MAX_NGRAM_ROWS = 20_000
_L2_PENALTY = 1.0
_NEWTON_STEPS = 30
# The parent prior's pseudo-count ranges from one to a million documents, and priors are clipped away from 0 and 1.
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)
_MIN_PRIOR = 1e-3


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the log-odds of quality. Features are clipped to the range seen in training."""

    weights: Sequence[float]
    lows: Sequence[float]
    highs: Sequence[float]
    intercept: float
    base_rate: float

    def log_odds(self) -> Column:
        terms = zip(FEATURES, self.weights, self.lows, self.highs)
        return sum(
            (weight * _clip(col(name), low, high) for name, weight, low, high in terms),
            lit(self.intercept),
        )


def url_levels(url_col: str = "url") -> Levels:
    """Return the host and first path segment, for use as the ``levels`` of documents that have a URL."""
    return [url_host(url_col), get(url_segments(url_col), 0)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Levels,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_score``, ``site_prior``, posterior ``quality_score`` and ``keep`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The classifier is fitted on at most ``max_training_rows``
    labelled rows; all other steps use every document. ``levels`` defines the grouping hierarchy from coarse to fine,
    such as host and path, with null treated as its own group. Null texts and texts without words score 0 and do not
    affect their group's prior. Null and conflicting labels are ignored; unless both classes are present, all texts
    with words are kept. Duplicate rows are preserved; other columns are ignored.
    """
    scored = _score_documents(docs, labels, levels, max_training_rows)
    keep = col("quality_score") >= threshold
    return scored.select(
        "doc_id", "text_score", "site_prior", "quality_score", keep.alias("keep")
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Levels,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` keeps. Rows that share an id are scored individually."""
    rejected = _score_documents(docs, labels, levels, max_training_rows).filter(
        col("quality_score") < threshold
    )
    keyed_docs = docs.select("doc_id", _content_key(levels), struct("*").alias("row"))
    rejected = broadcast_if_small(
        rejected.select("doc_id", "content").toDF("rejected_id", "rejected_content")
    )
    join_condition = col("doc_id").eqNullSafe(col("rejected_id")) & (
        col("content") == col("rejected_content")
    )
    return keyed_docs.join(rejected, join_condition, "left_anti").select("row.*")


def fit_classifier(
    features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Fit a ridge logistic regression by Newton's method on a hash sample of up to ``max_rows`` labelled documents."""
    examples = (
        features.filter(col("words") > 0)
        .join(labels, "doc_id")
        .select("doc_id", "label", *FEATURES)
    )
    sample = _hash_sample(examples, max_rows).toArrow()
    x = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    y = sample["label"].to_numpy()
    if len(np.unique(y)) < 2:
        logger.warning(
            "There are no labels of both kinds, so no text is held against its document"
        )
        return TextClassifier(
            [], [], [], float(np.log(1 / _MIN_PRIOR - 1)), 1 - _MIN_PRIOR
        )
    mean = x.mean(axis=0)
    scale = np.maximum(x.std(axis=0), 0.05)
    design = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + _L2_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probabilities - y) + _L2_PENALTY * coefficients
        )
    weights = coefficients[:-1] / scale
    intercept = float(coefficients[-1] - weights @ mean)
    return TextClassifier(
        weights.tolist(),
        x.min(axis=0).tolist(),
        x.max(axis=0).tolist(),
        intercept,
        float(y.mean()),
    )


def compute_group_posteriors(
    scored_docs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each leaf group's beta posterior, as a pseudo-count of ``good`` documents out of a total ``weight``.

    ``scored_docs`` has each document's ``text_score`` and its nested group keys in ``group_cols``. The strength of
    each level's parent prior is estimated by the method of moments; it is low if the groups are highly overdispersed.
    """
    score = col("text_score")
    size = col("size")
    score_sum = col("sum")
    leaves = checkpointed(
        scored_docs.groupBy(*group_cols).agg(
            count("*").alias("size"), F.sum(score).alias("sum")
        )
    )
    num_docs, global_rate = leaves.agg(
        total(size), (total(score_sum) + 1) / (total(size) + 2)
    ).first()
    posteriors, num_parents = None, 1
    for depth, group_col in enumerate(group_cols):
        groups = leaves.groupBy(*group_cols[: depth + 1]).agg(
            F.sum(size).alias("size"), F.sum(score_sum).alias("sum")
        )
        if posteriors is None:
            groups = groups.withColumn("parent", lit(global_rate))
        else:
            parent_rates = posteriors.select(
                group_cols[depth - 1], (col("good") / col("weight")).alias("parent")
            )
            groups = groups.join(parent_rates, group_cols[depth - 1])
        groups = checkpointed(groups)
        parent_rate = col("parent")
        chi_square_term = (score_sum - size * parent_rate) ** 2 / (
            size * parent_rate * (1 - parent_rate)
        )
        num_groups, chi_square = groups.agg(count("*"), total(chi_square_term)).first()
        correlation = (chi_square - (num_groups - num_parents)) / max(
            num_docs - num_groups, 1
        )
        prior_strength = float(
            np.clip(1 / max(correlation, 1e-12) - 1, *_PRIOR_STRENGTH_RANGE)
        )
        posteriors = groups.select(
            group_col,
            (score_sum + prior_strength * parent_rate).alias("good"),
            (size + prior_strength).alias("weight"),
        )
        num_parents = num_groups
    return posteriors


def _score_documents(
    docs: DataFrame, labels: DataFrame, levels: Levels, max_training_rows: int
) -> DataFrame:
    group_keys = {
        f"place_{depth}": _group_key(levels[: depth + 1])
        for depth in range(max(len(levels), 1))
    }
    keyed_docs = docs.select(
        "doc_id", _content_key(levels), *group_keys.values(), sanitize_text("text")
    )
    keyed_docs = keyed_docs.toDF("doc_id", "content", *group_keys, "text")
    doc_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    doc_labels = checkpointed(
        doc_labels.filter(col("label").isin(0, 1)).join(
            keyed_docs, "doc_id", "left_semi"
        )
    )
    # Safe to broadcast: the sample has at most ``MAX_NGRAM_ROWS`` ids.
    ngram_sample = keyed_docs.join(
        broadcast(_hash_sample(doc_labels, min(max_training_rows, MAX_NGRAM_ROWS))),
        "doc_id",
    )
    features = checkpointed(
        _extract_features(
            keyed_docs, fit_ngram_model(ngram_sample.select("text", "label"))
        )
    )
    classifier = fit_classifier(features, doc_labels, max_training_rows)
    has_words = col("words") > 0
    scored = features.withColumn("log_odds", when(has_words, classifier.log_odds()))
    scored = scored.withColumn("text_score", _sigmoid(col("log_odds")))
    posteriors = compute_group_posteriors(scored.filter(has_words), list(group_keys))
    # Use a leave-one-out group rate so that a document's own text is not counted twice.
    prior = _clip(
        (col("good") - col("text_score")) / (col("weight") - 1),
        _MIN_PRIOR,
        1 - _MIN_PRIOR,
    )
    log_likelihood_ratio = col("log_odds") - _log_odds(lit(classifier.base_rate))
    return (
        scored.join(broadcast_if_small(posteriors), list(group_keys)[-1], "left")
        .withColumn("site_prior", when(has_words, prior))
        .withColumn(
            "quality_score",
            _sigmoid(log_likelihood_ratio + _log_odds(col("site_prior"))),
        )
    )


def _hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    df = checkpointed(df)
    hash_fraction = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    # Pre-filter so that tasks do not each send ``max_rows`` rows to the final sort.
    return (
        df.filter(hash_fraction * df.count() <= 2 * max_rows)
        .orderBy(hash_fraction, *df.columns)
        .limit(max_rows)
    )


def _extract_features(docs: DataFrame, ngram_model: NgramModel) -> DataFrame:
    """Replace ``text`` with its word count (``words``) and the ``FEATURES`` columns."""

    def extract_batch_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            keys = batch.drop_columns("text")
            words = split_words(batch["text"])
            features = np.hstack(
                [
                    extract_shape_features(words),
                    ngram_model.features(batch["text"], words),
                ]
            )
            yield pa.record_batch(
                [*keys.columns, words.counts, *features.T],
                [*keys.column_names, "words", *FEATURES],
            )

    schema_fields = [
        docs.drop("text").schema.toDDL(),
        "words BIGINT",
        *(f"{name} DOUBLE" for name in FEATURES),
    ]
    return map_batches(docs, extract_batch_features, ", ".join(schema_fields))


def _group_key(levels: Levels) -> Column:
    return xxhash64(
        lit(0),
        *(part for level in map(column, levels) for part in (level.isNull(), level)),
    )


def _content_key(levels: Levels) -> Column:
    """Hash the group key and text. Together with ``doc_id``, this identifies all of a row's scoring inputs."""
    return xxhash64(_group_key(levels), "text").alias("content")


def _sigmoid(log_odds: Column) -> Column:
    return coalesce(1 / (1 + exp(-log_odds)), lit(0.0))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
