"""Language identification for texts that may mix languages.

Each language is modelled as a distribution over the character n-grams of its words, and each text
as a sequence of short monolingual spans. Expectation-maximisation (EM) estimates the language
proportions that best explain the spans. A language is added to a text's mixture only if it improves
the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents", 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.llm import tasks
from smeltline.llm.characters import LETTER, MARK, Characters, sizes_to_offsets, members

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Log-likelihood gain required to add a language, on top of half the log of the span count.
PENALTY = 8.0

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_WORDS_PER_SPAN = 4
_SPANS_PER_BATCH = 2048
# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
_EM_STEPS = 20
# Floor on relative likelihood, which limits how much a single span can penalise a language.
_MIN_LIKELIHOOD = 1e-12
_RESULT_SCHEMA = "struct<lang: string, score: double, proportions: map<string, double>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities, with one row per hash bucket and one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, text: Column | str, penalty: float = PENALTY) -> Column:
        """Return the full text's main ``lang``, a ``score`` in [0, 1] and language ``proportions``.

        The score is the main language's proportion times the probability that this portion is in
        that language rather than another. Text that matches no trained language counts towards the
        ``und`` proportion. Ties are broken by language name.

        Null texts and texts without letters return ``und`` with score 0, as do all texts if the
        model has no languages. Rows are classified independently, so duplicate rows, empty tables
        and other column names need no special handling.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def identify(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.identify_all(texts, penalty)

        return tasks.map_texts(text, identify, _RESULT_SCHEMA)

    def identify_all(self, texts: pa.Array, penalty: float = PENALTY) -> pa.Array:
        """Identify the languages of an in-memory Arrow array of texts. See :meth:`identify`."""
        names = pa.array([*self.languages, UNDETERMINED])
        main_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        proportions = np.zeros((len(texts), len(names)))
        chars, word_counts = _encode_words(texts)
        if self.languages and len(chars):
            has_words = word_counts > 0
            spans = self._spans(chars, word_counts[has_words])
            mixture = spans.select(penalty)
            main_idx[has_words], scores[has_words] = spans.main_language(mixture)
            proportions[has_words] = mixture.T
        text_idx, lang_idx = np.nonzero(proportions)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
        lang_maps = pa.MapArray.from_arrays(
            offsets, names.take(lang_idx), proportions[text_idx, lang_idx]
        )
        return tasks.to_struct_array(
            lang=names.take(main_idx), score=scores, proportions=lang_maps
        )

    def _spans(self, chars: np.ndarray, word_counts: np.ndarray) -> "_Spans":
        word_starts = np.concatenate([[0], np.flatnonzero(chars[:-1] == 0) + 1])
        _, word_positions = members(word_counts)
        starts = word_starts[word_positions % _WORDS_PER_SPAN == 0]
        splits = np.arange(_SPANS_PER_BATCH, len(starts), _SPANS_PER_BATCH)
        batches = map(
            self._log_likelihoods,
            np.split(chars, starts[splits]),
            np.split(starts, splits),
        )
        known_loglik = np.concatenate(list(batches)).T
        unknown_loglik = -np.log(_NUM_BUCKETS) * np.diff(starts, append=len(chars))
        loglik = np.ascontiguousarray(np.vstack([known_loglik, unknown_loglik]))
        likelihoods = np.maximum(np.exp(loglik - loglik.max(axis=0)), _MIN_LIKELIHOOD)
        return _Spans(likelihoods, -(-word_counts // _WORDS_PER_SPAN))

    def _log_likelihoods(
        self, chars: np.ndarray, span_starts: np.ndarray
    ) -> np.ndarray:
        char_loglik = np.zeros((len(chars), len(self.languages)), np.float32)
        for buckets in _hash_ngrams(chars):
            char_loglik += self.log_probabilities.take(buckets, axis=0)
        # N-grams ending at the same character overlap, so average them into one observation.
        return (
            np.add.reduceat(char_loglik, span_starts - span_starts[0])
            / _MAX_NGRAM_ORDER
        )


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train an n-gram model on the full text of every row whose language is not null or ``und``.

    Counts are pre-aggregated per task, so a dominant language does not cause skew. Each language
    adds 0.5 MB to the model, and more than ``max_languages`` raises ``ValueError``. Rows are not
    deduplicated. Languages whose texts contain no letters are skipped, and an empty table produces
    a model with no languages.
    """
    spark = docs.sparkSession
    tasks.prepare_session(spark)
    labelled_df = docs.select(
        tasks.column(lang_column).cast("string").alias("lang"),
        tasks.sanitize_text(text_column).alias("text"),
    ).filter(F.col("lang") != UNDETERMINED)
    rows = (
        labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    names = [row.lang for row in rows]
    if len(names) > max_languages:
        raise ValueError(f"{lang_column} has more than {max_languages} values.")

    lang_idx = F.array_position(F.lit(names).cast("array<string>"), F.col("lang")) - 1
    totals = (
        labelled_df.select(lang_idx.cast("int").alias("language"), "text")
        .mapInArrow(_count_ngrams, "language int, bucket int, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(names), _NUM_BUCKETS), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    freqs_by_lang = {name: freqs for name, freqs in zip(names, counts) if freqs.any()}
    log_probs = np.empty((_NUM_BUCKETS, len(freqs_by_lang)), np.float32)
    for i, freqs in enumerate(freqs_by_lang.values()):
        log_probs[:, i] = np.log(
            (1 - _SMOOTHING) * freqs / freqs.sum() + _SMOOTHING / _NUM_BUCKETS
        )
    return LanguageModel(tuple(freqs_by_lang), log_probs)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all words as lowercase, zero-terminated code points, and each text's word count."""
    characters = Characters.of([text.lower() for text in texts.to_pylist()])
    has_letter = np.logical_or.reduceat(
        characters.kinds >= LETTER, characters.bounds[:-1]
    )
    in_word = (characters.kinds >= MARK) & np.repeat(
        has_letter, np.diff(characters.bounds)
    )
    is_word_end = np.roll(in_word, 1) & ~in_word
    word_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_word_end), characters.bounds)
    )
    return (characters.points * in_word)[in_word | is_word_end], word_counts


def _hash_ngrams(chars: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the within-word n-gram ending at each position."""
    multiplier = np.uint32(0x9E3779B1)
    in_word = chars != 0
    context = np.zeros(len(chars), np.uint32)
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        hashes = (context + chars + np.uint32(order << 24)) * multiplier
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        context = np.roll((hashes ^ hashes >> 15) * in_word, 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in tasks.iter_slices(texts, tasks.SLICE_BYTES):
                for buckets in _hash_ngrams(_encode_words(text_slice)[0]):
                    counts[language] += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for language, totals in counts.items():
        buckets = np.flatnonzero(totals).astype(np.int32)
        languages = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": languages, "bucket": buckets, "n": totals[buckets]}
        )


@dataclass(frozen=True)
class _Spans:
    """Span likelihoods, indexed by (language, span), and the number of spans in each text.

    The last row represents an unknown language, modelled as a uniform distribution over n-grams.
    """

    likelihoods: np.ndarray
    counts: np.ndarray

    def select(self, penalty: float) -> np.ndarray:
        """Choose each text's languages by greedy forward selection and return their proportions."""
        all_allowed = np.ones((len(self.likelihoods), len(self.counts)), bool)
        full_proportions, full_loglik = self._estimate(all_allowed)
        top_language, *candidates = np.argsort(-full_proportions, axis=0, kind="stable")
        languages = np.arange(len(self.likelihoods))[:, None]
        proportions, loglik = self._estimate(languages == top_language, steps=0)
        min_gain = penalty + np.log(self.counts) / 2
        for candidate in candidates:
            # The mixture of all languages is an upper bound on the log-likelihood of any subset.
            can_improve = full_loglik - loglik > min_gain
            if not can_improve.any():
                break
            allowed = (proportions > 0) | (languages == candidate)
            new_proportions, new_loglik = self._of_texts(can_improve)._estimate(
                allowed[:, can_improve]
            )
            improved = new_loglik - loglik[can_improve] > min_gain[can_improve]
            text_idx = np.flatnonzero(can_improve)[improved]
            proportions[:, text_idx], loglik[text_idx] = (
                new_proportions[:, improved],
                new_loglik[improved],
            )
        return proportions

    def main_language(self, proportions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trained language with the largest proportion in each text, and its score."""
        span_loglik = np.log(self.likelihoods)
        text_idx = np.arange(len(self.counts))
        fallback = self._per_text(span_loglik[:-1]).argmax(axis=0)
        main = np.where(
            proportions[:-1].any(axis=0), proportions[:-1].argmax(axis=0), fallback
        )
        joint = self._joint(proportions)
        posterior = joint[
            np.repeat(main, self.counts), np.arange(joint.shape[1])
        ] / joint.sum(axis=0)
        text_loglik = self._per_text(span_loglik * posterior)
        odds = np.exp(text_loglik - text_loglik.max(axis=0))
        return main, np.minimum(
            proportions[main, text_idx] * odds[main, text_idx] / odds.sum(axis=0), 1
        )

    def _estimate(
        self, allowed: np.ndarray, steps: int = _EM_STEPS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages; return the proportions and log-likelihood."""
        proportions = allowed / allowed.sum(axis=0)
        for _ in range(steps):
            responsibilities = self._joint(proportions)
            responsibilities /= responsibilities.sum(axis=0)
            proportions = self._per_text(responsibilities) / self.counts
        return proportions, self._per_text(np.log(self._joint(proportions).sum(axis=0)))

    def _of_texts(self, text_mask: np.ndarray) -> "_Spans":
        likelihoods = self.likelihoods.compress(
            np.repeat(text_mask, self.counts), axis=1
        )
        return _Spans(likelihoods, self.counts[text_mask])

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return np.repeat(proportions, self.counts, axis=1) * self.likelihoods

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1], axis=-1)
