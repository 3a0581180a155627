"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A linear model over hashed text features scores each document. Ordered thresholds map the score
to grades: the probability of grade ``g`` or higher is ``sigmoid(score - threshold[g])``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.llm import tasks
from smeltline.llm.characters import (
    CAPITAL,
    DIGIT,
    SYMBOL,
    Characters,
    sizes_to_offsets,
    flag_changes,
    members,
    find_runs,
    hash_spans,
)
from smeltline.llm.optimise import minimise
from smeltline.scratch import materialize

BUCKET_BITS = 22
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_FEATURES = 2_500_000

# A feature must appear in at least this many training documents to get a weight.
_MIN_DOCUMENT_FREQUENCY = 3
# L1 penalties for the presence weights and the term frequency weights, respectively.
_PENALTIES = (0.75, 0.15)
_MAX_ITERATIONS = 80
_FEATURES_SCHEMA = "struct<buckets: array<int>, shares: array<float>>"
# Reserved buckets that additionally count capitalised words and repeated trigrams.
_CAPITALISED = 2**BUCKET_BITS
_REPEATED = 2**BUCKET_BITS + 1


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them and nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    # One column per bucket. Row 0 holds the presence weights, row 1 the term frequency weights.
    weights: np.ndarray

    def assess(self, text: Column | str, min_grade: float) -> Column:
        """Predict each full text's ``expected_grade`` and ``tail_probability``.

        The tail probability is P(grade >= ``min_grade``). Null texts and texts with no words get
        the lowest grade with probability 1. Rows are scored independently, so duplicate rows,
        empty tables and other column names need no special handling.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            probs = model.grade_chances(texts)
            tail_probs = probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
            return tasks.to_struct_array(
                expected_grade=probs @ model.grades, tail_probability=tail_probs
            )

        result_type = "struct<expected_grade: double, tail_probability: double>"
        return tasks.map_texts(text, predict_batch, result_type)

    def grade_chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        text_indices, buckets, term_freqs, word_counts = _extract_features(texts)
        is_known = np.isin(buckets, self.buckets)
        presence_weights, tf_weights = self.weights[
            :, np.searchsorted(self.buckets, buckets[is_known])
        ]
        scores = np.bincount(
            text_indices[is_known],
            presence_weights + tf_weights * term_freqs[is_known],
            len(texts),
        )
        margins = np.where(word_counts > 0, scores, -np.inf)[:, None] - self.thresholds
        return -np.diff(_sigmoid(margins), prepend=1, append=0)


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_TRAINING_FEATURES,
) -> OrdinalModel:
    """Fit a model to the ``text`` of documents and the ``grade`` of ratings, joined on ``doc_id``.

    Grades are a small set of ordinal values, where higher is better. Training uses a deterministic
    uniform sample of at most ``max_rows`` ratings, whose full texts have distinct feature counts
    summing to at most ``max_features``. Only that sample is broadcast and collected.

    Ratings with no id, no finite grade or no matching document are dropped. Identical ratings are
    deduplicated, but different grades for the same document are all kept. Null text is treated as
    empty. With no valid ratings, the model has the single grade 0. Other columns are not read.
    """
    sample_key = F.xxhash64("doc_id", "grade").alias("draw")
    sampled_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double"))
        .filter(F.abs("grade") < float("inf"))
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_rows)
    )
    rated_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ratings), "doc_id")
        .distinct()
    )
    features = tasks.map_texts("text", _build_feature_lists, _FEATURES_SCHEMA).alias(
        "features"
    )
    sample_key = F.xxhash64("doc_id", "grade", "text").alias("draw")
    examples = materialize(rated_docs.select(sample_key, "grade", features))

    sizes = (
        examples.select("draw", F.size("features.buckets"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample_keys, feature_counts = (
        column.to_numpy() for column in sizes.toArrow().columns
    )
    sample_keys = sample_keys[np.cumsum(feature_counts) <= max_features]
    if not len(sample_keys):
        return OrdinalModel(
            np.zeros(1), np.empty(0), np.empty(0, np.int32), np.empty((2, 0))
        )
    return _fit(
        examples.filter(F.col("draw") <= int(sample_keys[-1])).toArrow().sort_by("draw")
    )


def _extract_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's text index, bucket and term frequency, and each text's word count.

    Features are lowercased words and runs of symbols. Term frequencies are normalised by word
    count and square-root scaled.
    """
    raw_texts = texts.to_pylist()
    cased_chars = Characters.of(raw_texts)
    cased_starts, _ = find_runs(cased_chars.kinds >= DIGIT)
    capitalised_starts = cased_starts[cased_chars.kinds[cased_starts] == CAPITAL]
    keys = [_get_text_keys(capitalised_starts, cased_chars) | _CAPITALISED]

    characters = Characters.of([text.lower() for text in raw_texts])
    for token_mask in (characters.kinds == SYMBOL, characters.kinds >= DIGIT):
        starts, ends = find_runs(token_mask)
        text_keys = _get_text_keys(starts, characters)
        hashes = hash_spans(characters.points, starts, ends)
        keys.append(text_keys | hashes >> (64 - BUCKET_BITS))
    keys.append(_find_repeated_trigrams(text_keys, hashes) | _REPEATED)
    word_counts = np.diff(np.searchsorted(starts, characters.bounds))

    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = (keys >> 40).astype(np.int64)
    term_freqs = np.sqrt(
        counts / np.maximum(word_counts[text_indices], counts), dtype=np.float32
    )
    return text_indices, keys.astype(np.int32), term_freqs, word_counts


def _get_text_keys(positions: np.ndarray, characters: Characters) -> np.ndarray:
    """Return the text index of each sorted position, shifted left to leave 40 bits for a hash."""
    text_indices, _ = members(np.diff(np.searchsorted(positions, characters.bounds)))
    return text_indices.astype(np.uint64) << 40


def _find_repeated_trigrams(
    text_keys: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the text key of each word trigram that already occurred in the same text."""
    starts = np.flatnonzero(text_keys[:-2] == text_keys[2:])
    trigram_keys = np.sort(
        text_keys[starts] | hash_spans(word_hashes, starts, starts + 3) >> 24
    )
    return trigram_keys[~flag_changes(trigram_keys)] >> 40 << 40


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    text_indices, buckets, term_freqs, _ = _extract_features(texts)
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return tasks.to_struct_array(
        buckets=tasks.to_list_array(buckets, offsets),
        shares=tasks.to_list_array(term_freqs, offsets),
    )


def _fit(examples: pa.Table) -> OrdinalModel:
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    bucket_lists, tf_lists = examples["features"].combine_chunks().flatten()
    flat_buckets = bucket_lists.flatten().to_numpy()
    buckets, doc_freqs = np.unique(flat_buckets, return_counts=True)
    buckets = buckets[doc_freqs >= _MIN_DOCUMENT_FREQUENCY]
    is_frequent = np.isin(flat_buckets, buckets)
    rows = bucket_lists.value_parent_indices().to_numpy()[is_frequent]
    columns = np.searchsorted(buckets, flat_buckets[is_frequent])
    term_freqs = tf_lists.flatten().to_numpy()[is_frequent]
    num_thresholds = len(grades) - 1

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        presence_weights, tf_weights = parameters[num_thresholds:].reshape(2, -1)
        terms = tf_weights.take(columns) * term_freqs + presence_weights.take(columns)
        scores = np.bincount(rows, terms, len(levels))
        loss, gap_grad, score_grad = cumulative_link_loss(
            parameters[:num_thresholds], scores, levels
        )
        terms = score_grad.take(rows)
        weight_grads = [
            np.bincount(columns, terms * value, len(buckets))
            for value in (1, term_freqs)
        ]
        return loss, np.concatenate([gap_grad, *weight_grads])

    l1 = np.concatenate([np.zeros(num_thresholds), np.repeat(_PENALTIES, len(buckets))])
    parameters = minimise(objective, np.zeros(len(l1)), _MAX_ITERATIONS, l1)
    weights = parameters[num_thresholds:].reshape(2, -1)
    is_nonzero = weights.any(axis=0)
    return OrdinalModel(
        grades,
        _gaps_to_thresholds(parameters[:num_thresholds]),
        buckets[is_nonzero],
        weights[:, is_nonzero],
    )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Build increasing thresholds: start at ``gaps[0]`` and add the softplus of each later gap."""
    return np.cumsum(np.concatenate([gaps[:1], np.logaddexp(0, gaps[1:])]))


def cumulative_link_loss(
    gaps: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``levels`` and its gradients w.r.t. gaps and scores."""
    edges = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    # Factor sigmoid(upper) - sigmoid(lower) for numerical stability far from the thresholds.
    width = np.clip(upper - lower, 1e-12, 700)
    loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(-np.expm1(-width))
    lower_grad = _sigmoid(lower) + 1 / np.expm1(width)
    upper_grad = -_sigmoid(-upper) - 1 / np.expm1(width)
    edge_grad = np.bincount(levels, lower_grad, len(edges))
    edge_grad += np.bincount(levels + 1, upper_grad, len(edges))
    gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
    gap_grad[1:] *= _sigmoid(gaps[1:])
    return loss.sum(), gap_grad, -lower_grad - upper_grad


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
