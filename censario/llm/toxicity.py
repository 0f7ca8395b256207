"""A toxicity classifier regularised to be insensitive to the identity group a sentence mentions.

Abuse often names its target, so a plain classifier learns to flag identity terms. Here every
labelled sentence that mentions a group is paired with a counterfactual that mentions another, and
their squared logit difference is added to the logistic regression loss (counterfactual logit
pairing; Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The features are word stems, so all inflections of a word share one weight. A stem is a prefix of a
word including its trailing space, so short words are also matched exactly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.llm import arrays
from censario.llm.counterfactuals import IDENTITY_TERMS, IdentityTermSwapper
from censario.llm.sampling import sample_per_label
from censario.llm.tasks import (
    with_arrow_columns,
    ship_library,
    slice_by_size,
    sanitize_text,
)
from censario.llm.text import SPACE, NormalizedTexts, list_offsets
from censario.operators.skew import broadcast_if_small

STEM_LENGTHS = range(3, 11)

# Feature selection thresholds on a stem's document frequency in toxic versus non-toxic texts.
# Both must be met, because in a large sample the z-score alone lets common words through.
_MIN_Z_SCORE = 3.0
_MIN_LIFT = 3.0

_FILTER_BITS = 18
_COUNTING_SLICE_SIZE = 1 << 21
_PAIR_BATCH_SIZE = 256
_N_ITERATIONS = 300


@dataclass(frozen=True)
class _Vocabulary:
    """The sorted hashes of the stems selected as features."""

    stems: np.ndarray

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as sorted (text index, feature index, value) arrays.

        Each value is a stem count divided by the square root of the word count, so a long text
        neither dilutes a few insults nor accumulates a high score from incidental matches.
        """
        normalized = NormalizedTexts(texts)
        word_starts, word_offsets = _word_starts(normalized)
        packed_keys = []
        for starts, hashes in _hash_stems(normalized, word_starts):
            candidates = np.flatnonzero(self._filter.take(_top_bits(hashes)))
            feature_idx = np.searchsorted(self.stems, hashes[candidates])
            in_vocabulary = (
                self.stems.take(feature_idx, mode="clip") == hashes[candidates]
            )
            text_idx = arrays.segment_ids_at(
                normalized.offsets, starts[candidates[in_vocabulary]]
            )
            packed_keys.append(text_idx << 32 | feature_idx[in_vocabulary])
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        text_idx = packed_keys >> 32
        return (
            text_idx,
            packed_keys & 0xFFFFFFFF,
            counts / np.sqrt(np.diff(word_offsets)[text_idx]),
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        return np.bincount(_top_bits(self.stems), minlength=1 << _FILTER_BITS) > 0


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: _Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx, values = self.vocabulary.occurrences(texts)
        return _sigmoid(
            self.bias
            + np.bincount(text_idx, values * self.weights[feature_idx], len(texts))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    pairing_penalty: float = 1.0,
    weight_penalty: float = 2e-7,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples_per_class: int = 10_000,
    max_features: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on a sample of at most ``max_examples_per_class`` texts per label.

    The label column comes from ``docs``, or from a separate ``labels`` table keyed by id. In the
    latter case ids are sampled before the join to their texts, to avoid shuffling the documents.

    Stem counting, vectorisation and pair aggregation run in Spark. The weights are then fitted on
    the driver, with memory bounded by ``max_examples_per_class`` and ``max_features``. Both classes
    are weighted equally in the loss.

    Any non-zero label is toxic, rows with a null label are ignored, and duplicates count once.
    Unless both classes are present, no features are selected and the model gives every text the
    same score.
    """
    ship_library(docs.sparkSession)
    text = sanitize_text(text_column).alias("text")
    label = F.col(label_column).cast("boolean").alias("label")
    if labels is None:
        examples = docs.select(text, label)
    else:
        ids = sample_per_label(
            labels.select(id_column, label), max_examples_per_class, id_column
        )
        examples = docs.select(id_column, text).join(
            broadcast_if_small(ids.drop("draw")), id_column
        )
    sample = sample_per_label(examples, max_examples_per_class)

    top_stems = (
        _compute_stem_z_scores(sample)
        .orderBy(F.desc("evidence"), "stem")
        .limit(max_features)
    )
    selected_stems = top_stems.toArrow().sort_by("stem")
    vocabulary = _Vocabulary(selected_stems["stem"].to_numpy())
    schema = "label boolean, draw double, features array<int>, values array<float>"
    vectors = sample.mapInArrow(partial(_vectorise, vocabulary), schema).toArrow()
    vectors = vectors.sort_by([("label", "ascending"), ("draw", "ascending")])

    # Apply stronger L2 regularisation to stems with lower z-scores.
    z_scores = selected_stems["evidence"].to_numpy()
    penalty = np.diag(weight_penalty * (z_scores.max(initial=0) / z_scores) ** 4)
    if pairing_penalty:
        penalty += pairing_penalty * _build_pairing_matrix(
            sample, vocabulary, IdentityTermSwapper(identity_terms)
        )
    return ToxicityModel(vocabulary, *_fit_logistic_regression(vectors, penalty))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Null or empty texts get the minimum score, like any text with no stem in the vocabulary. Every
    row is kept and scored on its full text. Existing columns with these names are overwritten.
    """
    text = sanitize_text(text_column)
    scored = with_arrow_columns(
        docs, text, lambda texts: [model.score(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _word_starts(normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
    is_space = normalized.characters == SPACE
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
    return starts, np.searchsorted(starts, normalized.offsets)


def _hash_stems(
    normalized: NormalizedTexts, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the start offsets and stem hashes of sufficiently long words."""
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, STEM_LENGTHS.stop):
        characters = normalized.characters.take(starts + (length - 1))
        hashes = (hashes + characters.astype(np.uint64)) * arrays.GOLDEN
        if length in STEM_LENGTHS:
            yield starts, hashes.view(np.int64)
        in_word = characters != SPACE
        starts = starts.compress(in_word)
        hashes = hashes.compress(in_word)


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - _FILTER_BITS)).view(np.int64)


def _compute_stem_z_scores(sample: DataFrame) -> DataFrame:
    """Return the stems over-represented in toxic texts, with their z-score as ``evidence``."""
    class_sizes = dict(sample.groupBy("label").count().collect())
    n_toxic = F.lit(float(class_sizes.get(True, 0)))
    n_clean = F.lit(float(class_sizes.get(False, 0)))
    counts = sample.mapInArrow(_count_stems, "stem bigint, texts bigint, toxic bigint")
    doc_freq = F.sum("texts")
    toxic_freq = F.sum("toxic")
    pooled_rate = doc_freq / (n_toxic + n_clean)
    variance = pooled_rate * (1 - pooled_rate) * n_toxic * n_clean / (n_toxic + n_clean)
    z_score = F.try_divide(toxic_freq - pooled_rate * n_toxic, F.sqrt(variance))
    meets_min_lift = (
        toxic_freq * n_clean >= _MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
    )
    stem_scores = counts.groupBy("stem").agg(
        F.when(meets_min_lift, z_score).alias("evidence")
    )
    return stem_scores.filter(F.col("evidence") >= _MIN_Z_SCORE)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["text"], _COUNTING_SLICE_SIZE):
            normalized = NormalizedTexts(batch["text"][chunk])
            is_toxic = batch["label"][chunk].to_numpy(False)
            for starts, hashes in _hash_stems(normalized, _word_starts(normalized)[0]):
                encoded = pa.array(hashes).dictionary_encode()
                text_idx = arrays.segment_ids(
                    np.searchsorted(starts, normalized.offsets)
                )
                packed_keys = np.sort(
                    encoded.indices.to_numpy().astype(np.int64) << 32 | text_idx
                )
                packed_keys = packed_keys[arrays.run_start_mask(packed_keys)]
                stem_offsets = arrays.run_offsets(packed_keys >> 32)
                toxic_counts = arrays.segment_sums(
                    is_toxic[packed_keys & 0xFFFFFFFF], stem_offsets
                )
                columns = {
                    "stem": encoded.dictionary,
                    "texts": np.diff(stem_offsets),
                    "toxic": toxic_counts,
                }
                yield pa.record_batch(columns)


def _vectorise(
    vocabulary: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            rows = batch[chunk]
            text_idx, feature_idx, values = vocabulary.occurrences(rows["text"])
            offsets = np.searchsorted(text_idx, np.arange(len(rows) + 1))
            yield pa.record_batch(
                {
                    "label": rows["label"],
                    "draw": rows["draw"],
                    "features": pa.ListArray.from_arrays(
                        offsets, feature_idx.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, values.astype(np.float32)
                    ),
                }
            )


def _build_pairing_matrix(
    sample: DataFrame, vocabulary: _Vocabulary, swapper: IdentityTermSwapper
) -> np.ndarray:
    """Return M such that ``w @ M @ w`` is the mean squared logit difference over all pairs."""
    n_features = len(vocabulary.stems)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in batch["text"].to_pylist())
        all_pairs = (pair for text in texts for pair in swapper.pairs(text))
        # Accumulate the pair count in one extra element after the flattened matrix.
        totals = np.zeros(n_features * n_features + 1)
        for pairs in batched(all_pairs, _PAIR_BATCH_SIZE):
            deltas = np.zeros((len(pairs), n_features))
            for sign, sentences in zip((1, -1), zip(*pairs)):
                sentence_idx, feature_idx, values = vocabulary.occurrences(
                    pa.array(sentences)
                )
                deltas[sentence_idx, feature_idx] += sign * values
            totals += np.append(deltas.T @ deltas, len(pairs))
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_idx, "total": totals[nonzero_idx]})

    partial_sums = sample.mapInArrow(sum_outer_products, "cell bigint, total double")
    entries = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.bincount(
        entries["cell"].to_numpy(),
        entries["total"].to_numpy(),
        n_features * n_features + 1,
    )
    return totals[:-1].reshape(n_features, n_features) / max(totals[-1], 1)


def _fit_logistic_regression(
    vectors: pa.Table, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus ``w @ penalty @ w``, subject to non-negative weights.

    Uses resilient propagation (Rprop): each parameter's step size grows while its gradient keeps
    the same sign, so there is no learning rate to tune.
    """
    labels = vectors["label"].to_numpy().astype(np.int64)
    sample_weights = 0.5 / np.bincount(labels)[labels]
    features, values = (
        vectors[name].combine_chunks() for name in ("features", "values")
    )
    row_idx = arrays.segment_ids(list_offsets(features))
    features = features.flatten().to_numpy()
    values = values.flatten().to_numpy()

    parameters, prev_signs = np.zeros((2, len(penalty) + 1))
    weights = parameters[:-1]
    step_sizes = np.full(len(parameters), 0.1)
    for _ in range(_N_ITERATIONS):
        logits = parameters[-1] + np.bincount(
            row_idx, values * weights[features], len(labels)
        )
        errors = sample_weights * (_sigmoid(logits) - labels)
        gradient = (
            np.bincount(features, values * errors[row_idx], len(weights))
            + 2 * penalty @ weights
        )
        signs = np.sign(
            np.append(gradient * ((weights > 0) | (gradient < 0)), errors.sum())
        )
        sign_product = signs * prev_signs
        step_sizes = (
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1)
        ).clip(max=1)
        prev_signs = signs * (sign_product >= 0)
        parameters -= prev_signs * step_sizes
        weights.clip(0, out=weights)
    return weights, float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
