"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2016).

Subwords are character n-grams (n = 1 to 4) of lower-cased words, including word boundaries. Each
text is represented by its mean subword embedding and classified by a linear softmax layer.
The model is trained with stochastic gradient descent on a bounded sample, 20% of which is held
out to calibrate when predictions are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    WorkerCachedBroadcast,
    limit_arrow_batch_size,
    make_text_udf,
    text_of,
    with_struct_fields,
)
from marketlake.llm.ragged import RaggedArray
from marketlake.operators.frames import top_n_per_key
from marketlake.session import checkpoint

UNDETERMINED = "und"

SAMPLE_ROWS = 6_000
EXCERPT_CHARS = 500
MIN_SCORE = 0.7

BUCKET_BITS = 18
DIMENSION = 16
LONGEST_SUBWORD = 4

_NO_SUBWORD_BUCKET = 2**BUCKET_BITS
_CHUNK_BYTES = 2**17
_SHORT_EXAMPLES = (2, 10)
_LEARNING_RATE = 1.0
_EPOCHS = 3
_MIN_UPDATES = 5_000
_MIN_EXAMPLES_PER_LANGUAGE = 10
_FAMILIARITY_MARGIN = 0.25


class SubwordHasher:
    """Hashes the subwords of texts into ``2 ** BUCKET_BITS`` buckets."""

    def __init__(self):
        self._is_letter = np.strings.isalpha(
            np.arange(0x110000, dtype="<u4").view("<U1")
        )

    def buckets(self, texts: Sequence[str]) -> Iterator[RaggedArray]:
        """Yield bucket ids for each subword length, with a row per text and an id per position.

        Positions where no subword of that length starts hold the ``_NO_SUBWORD_BUCKET`` sentinel.
        """
        prefixed = RaggedArray.of_code_points([" " + text.lower() for text in texts])
        size = len(prefixed.values)
        code_points = np.append(prefixed.values, np.zeros(LONGEST_SUBWORD, np.uint32))
        is_letter = self._is_letter[code_points]
        code_points *= is_letter
        hashes = np.ones(size, np.uint32)
        interior_is_alpha = np.ones(size, bool)
        for offset in range(LONGEST_SUBWORD):
            hashes = (hashes ^ code_points[offset : offset + size]) * np.uint32(
                0x9E3779B1
            )
            if offset < 2:
                within_word = is_letter[:size] | is_letter[offset : offset + size]
            else:
                within_word = interior_is_alpha = (
                    interior_is_alpha & is_letter[offset - 1 : offset - 1 + size]
                )
            bucket_ids = np.where(
                within_word, hashes >> np.uint32(32 - BUCKET_BITS), _NO_SUBWORD_BUCKET
            )
            yield RaggedArray(bucket_ids.astype(np.intp), prefixed.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. The constants above keep it under 20 MB for any corpus size.

    For a text with n subwords, logits are scaled by ``sharpness * n ** growth``, because a mean
    over more subwords is more reliable. n is capped at ``longest``, the maximum seen in calibration.
    """

    languages: list[str]
    subwords: SubwordHasher
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    longest: int = 1
    min_familiarity: float = 0.0

    def read(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and fraction of subwords seen in training."""
        embedding_sums = 0
        subword_counts = np.uint8(0)
        seen_counts = np.uint8(0)
        for buckets in self.subwords.buckets(texts):
            embedding_sums += self.embeddings.take(buckets.values, axis=0)
            subword_counts += buckets.values != _NO_SUBWORD_BUCKET
            seen_counts += self.familiar[buckets.values]
        counts = RaggedArray(subword_counts, buckets.offsets).sums()
        divisor = np.maximum(counts, 1)
        means = (
            np.add.reduceat(embedding_sums, buckets.offsets[:-1], dtype=float)
            / divisor[:, None]
        )
        return (
            means @ self.weights,
            counts,
            RaggedArray(seen_counts, buckets.offsets).sums() / divisor,
        )

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        inverse_temperature = (
            self.sharpness * np.clip(counts, 1, self.longest) ** self.growth
        )
        return _softmax(logits * inverse_temperature[:, None])

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        logits, counts, familiarity = self.read(texts.to_pylist())
        class_names = pa.array([*self.languages, UNDETERMINED])
        class_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        rejected = counts == 0
        if self.languages:
            probabilities = self.probabilities(logits, counts)
            class_ids = np.where(rejected, class_ids, probabilities.argmax(axis=1))
            score = np.where(rejected, score, probabilities.max(axis=1))
            rejected |= (score < min_score) | (familiarity < self.min_familiarity)
        fields = ["lang_pred", "score", "familiarity", "rejected"]
        return pa.StructArray.from_arrays(
            [class_names.take(class_ids), score, familiarity, rejected], fields
        )


def fit_language_model(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, excerpt_chars: int = EXCERPT_CHARS
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` columns of at most ``sample_rows`` rows.

    The sample is stratified with an equal quota per language. Each sampled text contributes one
    excerpt of ``excerpt_chars`` characters. Rows and excerpt offsets are chosen by hash, so the
    model does not depend on the row order or partitioning of ``docs``. Rows with a null language
    or no letters are ignored, and duplicates count once.
    """
    sample = _sample_excerpts(docs, sample_rows, excerpt_chars)
    languages = sorted(
        {row.lang for row in sample if any(map(str.isalpha, row.excerpt))}
    )
    rng = np.random.default_rng(0)
    hasher = SubwordHasher()
    train_set = _build_examples(
        [row for row in sample if row.place % 5], languages, rng
    )
    holdout_set = _build_examples(
        [row for row in sample if not row.place % 5], languages, rng
    )
    return _calibrate_model(
        _train_sgd(*train_set, languages, hasher, rng), *holdout_set
    )


def with_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``familiarity`` and ``rejected``, based on the full ``text``.

    ``score`` is the calibrated probability of ``lang_pred``; ties are broken alphabetically.
    ``familiarity`` is the fraction of the text's subwords seen in training. A text is rejected if
    its score is below ``min_score``, or if its familiarity is far below that of the holdout set,
    as is typical of a language the model was not trained on.

    Text that is null, empty or has no letters is labelled ``und`` with a score of 0 and rejected.
    A model fitted on no rows labels every text ``und``, but rejects only texts with no letters.
    Duplicate rows get the same prediction, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = WorkerCachedBroadcast(docs.sparkSession, model)
    schema = "lang_pred string, score double, familiarity double, rejected boolean"
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts, min_score),
        schema,
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, predict_udf("text"))


def _sample_excerpts(docs: DataFrame, sample_rows: int, excerpt_chars: int) -> list:
    """Collect sampled rows of ``lang``, ``excerpt`` and ``place`` (1-based rank per language)."""
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_of().alias("text")
    )
    # Duplicates are sampled all together or not at all, so base the sampling rate on distinct texts.
    distinct_count = F.approx_count_distinct(F.xxhash64("text")).alias("count")
    lang_counts = labelled.dropna(subset="lang").groupBy("lang").agg(distinct_count)
    top_langs = checkpoint(
        lang_counts.orderBy(F.desc("count"), "lang").limit(sample_rows)
    )
    quota = sample_rows // max(top_langs.count(), 1)
    # Downsample to about twice the quota before the shuffle. Rare languages keep all their rows.
    is_sampled = F.pmod(F.xxhash64("text"), F.col("count")) < 2 * quota
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
        )
        + 1
    )
    excerpt = F.substr("text", start, F.lit(excerpt_chars)).alias("excerpt")
    excerpts = (
        labelled.join(F.broadcast(top_langs), "lang")
        .filter(is_sampled)
        .select("lang", excerpt)
    )
    valid_excerpts = excerpts.filter(F.col("excerpt").rlike(r"\p{L}")).distinct()
    sample = top_n_per_key(
        valid_excerpts, ["lang"], [F.xxhash64("excerpt"), "excerpt"], quota, "place"
    )
    return sorted(sample.collect())


def _build_examples(
    sample: list, languages: list[str], rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Return each excerpt and a few short word spans from it, labelled by language index."""
    texts, labels = [], []
    for row in sample:
        words = row.excerpt.split()
        for length in (len(words), *(n for n in _SHORT_EXAMPLES if n < len(words))):
            start = rng.integers(len(words) - length + 1)
            text = " ".join(words[start : start + length])
            if any(map(str.isalpha, text)):
                texts.append(text)
                labels.append(languages.index(row.lang))
    return texts, np.array(labels, int)


def _train_sgd(
    texts: list[str],
    labels: np.ndarray,
    languages: list[str],
    hasher: SubwordHasher,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    # A linear model gains nothing from more dimensions than classes.
    dimension = min(DIMENSION, max(len(languages), 1))
    embeddings = np.zeros((_NO_SUBWORD_BUCKET + 1, dimension), np.float32)
    weights = np.linalg.qr(rng.normal(size=(max(len(languages), 1), dimension)))[0].T
    seen_mask = np.zeros(_NO_SUBWORD_BUCKET + 1, bool)
    bags = [
        bag
        for i in range(0, len(texts), 512)
        for bag in _iter_subword_bags(texts[i : i + 512], hasher)
    ]
    n_updates = max(_EPOCHS * len(bags), _MIN_UPDATES) if bags else 0
    for step, example_index in enumerate(
        rng.permutation(np.resize(np.arange(len(bags)), n_updates))
    ):
        buckets, frequencies = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[labels[example_index]] -= 1
        error *= _LEARNING_RATE * (1 - step / n_updates)
        embeddings[buckets] = vectors - frequencies[:, None] * (weights @ error)
        weights -= mean_embedding[:, None] * error
        seen_mask[buckets] = True
    return LanguageModel(languages, hasher, embeddings, weights, seen_mask)


def _iter_subword_bags(
    texts: list[str], hasher: SubwordHasher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct subword buckets and their relative frequencies."""
    buckets_by_length = list(hasher.buckets(texts))
    bucket_matrix = np.column_stack([ngrams.values for ngrams in buckets_by_length])
    for text_buckets in np.split(bucket_matrix, buckets_by_length[0].offsets[1:-1]):
        buckets, counts = np.unique(
            text_buckets[text_buckets != _NO_SUBWORD_BUCKET], return_counts=True
        )
        yield buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _calibrate_model(
    model: LanguageModel, texts: list[str], labels: np.ndarray
) -> LanguageModel:
    """Fit length-dependent temperature scaling and a familiarity threshold on the holdout set.

    Return the model unchanged if there are too few examples to support high confidence scores.
    """
    if len(texts) <= _MIN_EXAMPLES_PER_LANGUAGE * len(model.languages):
        return model
    batch_outputs = [model.read(texts[i : i + 512]) for i in range(0, len(texts), 512)]
    logits, counts, familiarity = map(np.concatenate, zip(*batch_outputs))
    # Smooth the labels, as in Platt scaling, so perfect accuracy cannot give an infinite logit scale.
    targets = np.full(logits.shape, 1 / (len(texts) + logits.shape[1]))
    targets[np.arange(len(texts)), labels] *= len(texts) + 1

    def cross_entropy(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        ).sum()

    familiarity_p5 = np.quantile(familiarity[counts >= counts.mean()], 0.05)
    model = replace(
        model,
        longest=int(counts.max()),
        min_familiarity=familiarity_p5 - _FAMILIARITY_MARGIN,
    )
    candidates = [
        replace(model, sharpness=scale / np.median(counts) ** exponent, growth=exponent)
        for exponent in (0.0, 0.25, 0.5)
        for scale in np.geomspace(0.05, 20, 27)
    ]
    return min(candidates, key=cross_entropy)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
