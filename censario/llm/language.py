"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as L2-normalized TF-IDF vectors of character n-grams. Each language's examples
are clustered with spherical k-means, so different scripts or registers get separate centroids. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.llm import arrays
from censario.llm.sampling import sample_per_label
from censario.llm.tasks import (
    Columns,
    with_arrow_columns,
    ship_library,
    slice_by_size,
    sanitize_text,
)
from censario.llm.text import NormalizedTexts, members_of

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3)

# Limits the size of the broadcast model; each centroid takes 256 kB.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_KMEANS_ITERATIONS = 8

# Clusters with a smaller share of their language's examples are dropped as noise.
_MIN_CLUSTER_SHARE = 0.05

# Centroids with a cosine similarity above this are treated as the same kind of text.
_SIMILARITY_THRESHOLD = 0.8


@dataclass(frozen=True)
class _SparseVectors:
    """L2-normalized sparse vectors in CSR format. A text without letters is an empty row."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each row with each column of ``centroids``."""
        rows = map(slice, self.offsets[:-1], self.offsets[1:])
        return np.array(
            [self.values[row] @ centroids.take(self.features[row], 0) for row in rows]
        )

    def centroids(self, clusters: np.ndarray, n_clusters: int) -> np.ndarray:
        """Return the L2-normalized sum of each cluster's rows, one column per cluster."""
        flat_indices = self.features * n_clusters + np.repeat(clusters, self.sizes)
        totals = np.bincount(
            flat_indices, self.values, _N_FEATURES * n_clusters
        ).reshape(-1, n_clusters)
        return (totals / np.linalg.norm(totals, axis=0).clip(1e-12)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram IDF weights, plus the language, unit vector and spread of each centroid.

    A text with n distinct n-grams has an expected cosine similarity of ``1 / sqrt(1 + spread / n)``
    to its centroid: short texts are noisier samples of their language, so they lie further away.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spreads: np.ndarray

    def identify(self, texts: pa.Array, tolerance: float) -> Columns:
        vectors = _vectorise(texts, self.idf)
        no_letters = vectors.sizes == 0
        if not self.languages:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                no_letters,
            ]
        cosines = vectors.cosines(self.centroids)
        nearest = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).clip(0, 1)
        expected_distance = (
            1 - (1 + self.spreads[nearest] / vectors.sizes.clip(1)) ** -0.5
        )
        is_outlier = 1 - scores > expected_distance + tolerance * (
            1 - expected_distance
        )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(no_letters, 0, nearest + 1)
        )
        return [predictions, scores, no_letters | is_outlier]


def fit_language_model(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 2000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Compute IDF weights over all labelled rows and cluster a bounded sample of each language.

    Rows with a null label or no letters do not contribute to any centroid. If there are no other
    rows, the model has no languages.
    """
    ship_library(labelled_df.sparkSession)
    label = F.col(label_column).cast("string")
    examples = labelled_df.filter(label.isNotNull())
    examples = examples.select(
        sanitize_text(text_column).alias("text"), label.alias("label")
    )
    n_examples, n_languages = examples.agg(
        F.count("*"), F.count_distinct("label")
    ).first()
    if n_languages * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages need more than {MAX_CENTROIDS} centroids"
        )

    partial_counts = examples.mapInArrow(
        _document_frequencies, "feature bigint, n bigint"
    )
    counts = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        counts["feature"].to_numpy(), counts["n"].to_numpy(), _N_FEATURES
    )
    idf = (1 + np.log((1 + n_examples) / (1 + frequencies))).astype(np.float32)

    def fit_clusters(sample: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(sample, idf, centroids_per_language)

    by_language = sample_per_label(examples, max_examples_per_language).groupBy("label")
    schema = "label string, share double, spread double, centroid array<float>"
    clusters = by_language.applyInArrow(fit_clusters, schema).toArrow().sort_by("label")
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    languages, shares, spreads = (
        clusters[name].to_numpy() for name in ("label", "share", "spread")
    )
    is_valid = ~_flag_mislabelled_centroids(languages, shares, centroids)
    return LanguageModel(
        idf, [*languages[is_valid]], centroids[is_valid].T.copy(), spreads[is_valid]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    tolerance: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Add the nearest centroid's language and cosine similarity as ``lang_pred`` and ``score``.

    A text is ``rejected`` if its cosine distance exceeds ``expected + tolerance * (1 - expected)``,
    where ``expected`` is the typical distance for its size. A text that is null or has no letters
    is labelled ``und``, scores 0 and is rejected. A model with no languages labels every text
    ``und`` and, having no distances to compare, rejects no other texts. Ties between languages are
    broken alphabetically.

    All rows are preserved and classified on their full text. Existing output columns are
    overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        return broadcast_model.value.identify(texts, tolerance)

    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(docs, sanitize_text(text_column), predict, schema)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct hashed n-grams per text in a slice as ``(sizes, feature ids, counts)``."""
    normalized = NormalizedTexts(texts, r"\p{L}\p{M}")
    is_letter = members_of(r"\p{L}").take(normalized.characters)
    has_letter = np.logical_or.reduceat(is_letter, normalized.offsets[:-1])
    # N-grams that cross a text boundary or come from a text without letters get a sentinel key,
    # which sorts last and is then dropped.
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_per_char = np.repeat(
        np.where(has_letter, text_keys[:-1], text_keys[-1]), np.diff(normalized.offsets)
    )
    keys = []
    for length in NGRAM_LENGTHS:
        features = arrays.ngram_hashes(normalized.characters, length) >> (
            64 - _FEATURE_BITS
        )
        start_keys = key_per_char[: len(features)]
        end_keys = key_per_char[length - 1 :]
        keys.append(
            np.where(start_keys == end_keys, start_keys, text_keys[-1])
            | features.astype(np.uint32)
        )
    keys = np.sort(np.concatenate(keys))
    runs = arrays.run_offsets(keys[: np.searchsorted(keys, text_keys[-1])])
    keys = keys[runs[:-1]]
    features = (keys & (_N_FEATURES - 1)).astype(np.int32)
    return (
        np.diff(np.searchsorted(keys, text_keys)),
        features,
        np.diff(runs).astype(np.float32),
    )


def _vectorise(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    chunk_counts = [_count_ngrams(texts[chunk]) for chunk in slice_by_size(texts)]
    sizes, features, counts = map(np.concatenate, zip(*chunk_counts))
    offsets = arrays.lengths_to_offsets(sizes)
    values = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(np.bincount(arrays.segment_ids(offsets), values**2, len(texts)))
    return _SparseVectors(
        offsets, features, values / np.repeat(norms.astype(np.float32), sizes)
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_FEATURES, np.int64)
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            counts += np.bincount(
                _count_ngrams(batch["text"][chunk])[1], minlength=_N_FEATURES
            )
    nonzero_features = np.flatnonzero(counts)
    yield pa.record_batch({"feature": nonzero_features, "n": counts[nonzero_features]})


def _fit_spherical_kmeans(
    examples: pa.Table, idf: np.ndarray, n_clusters: int
) -> pa.Table:
    """Fit spherical k-means to one language's sample, initializing clusters round-robin."""
    vectors = _vectorise(examples.sort_by("draw")["text"].combine_chunks(), idf)
    clusters = np.arange(len(examples)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        centroids = vectors.centroids(clusters, n_clusters)
        cosines = vectors.cosines(centroids)
        clusters = cosines.argmax(axis=1)

    non_empty = vectors.sizes > 0
    clusters, cosines, sizes = (
        clusters[non_empty],
        cosines.max(axis=1)[non_empty],
        vectors.sizes[non_empty],
    )
    shares = np.bincount(clusters) / max(len(clusters), 1)
    valid_clusters = np.flatnonzero(shares >= _MIN_CLUSTER_SHARE)
    spreads = [
        _estimate_cluster_spread(cosines[clusters == k], sizes[clusters == k])
        for k in valid_clusters
    ]
    return pa.table(
        {
            "label": pa.repeat(examples["label"][0], len(valid_clusters)),
            "share": shares[valid_clusters],
            "spread": pa.array(spreads, pa.float64()),
            "centroid": pa.array(
                list(centroids.T[valid_clusters]), pa.list_(pa.float32())
            ),
        }
    )


def _estimate_cluster_spread(cosines: np.ndarray, sizes: np.ndarray) -> float:
    """Estimate a cluster's median spread from its members' leave-one-out cosine similarities."""
    sum_norm = cosines.sum(dtype=np.float64)
    loo_cosines = (sum_norm * cosines - 1) / np.sqrt(
        (sum_norm**2 - 2 * sum_norm * cosines + 1).clip(1)
    )
    return float(np.median(sizes * (loo_cosines.clip(0.1, 1) ** -2 - 1)))


def _flag_mislabelled_centroids(
    languages: np.ndarray, shares: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Flag centroids that resemble a minority of their own language but a majority of another."""
    language_mask = languages[:, None] == np.unique(languages)
    share_by_language = (
        (centroids @ centroids.T > _SIMILARITY_THRESHOLD) * shares @ language_mask
    )
    return (share_by_language[language_mask] < 0.25) & (
        share_by_language.max(axis=1, initial=0) > 0.5
    )
