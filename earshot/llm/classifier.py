"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Binary hashed n-gram features are scaled by their log-count ratio between the classes. A linear model with
hinge loss is trained on them by dual coordinate descent (Hsieh et al., ICML 2008), and Platt scaling converts
its margin to a probability (Platt, 1999). N-grams cover both words and word shapes, so all-caps text,
symbols and repeated words are detected even in out-of-vocabulary words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from earshot.functions.batches import pack_records
from earshot.llm.frames import id_column, text_column
from earshot.llm.texts import (
    LOWER_CASE,
    WHITE_SPACE,
    build_byte_class_table,
    encode_texts,
    concat_texts,
    mixed,
    span_hashes,
    find_true_runs,
    make_text_udf,
)
from earshot.sources.scratch import release, settled

# Word n-grams and shape n-grams are separate feature families, each with its own hash range.
WORD_ORDER, SHAPE_ORDER = 2, 3
FAMILY_BITS, N_FAMILIES = 19, 2
N_FEATURES = N_FAMILIES << FAMILY_BITS

SHAPE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>^~\\{}",
)
CLASS_BITS = build_byte_class_table(
    WHITE_SPACE, *(members.encode() for members in SHAPE_CLASSES)
)
LONG_WORD_LENGTH = 5

MIN_DOC_FREQUENCY = 5
MAX_EPOCHS, TOLERANCE = 30, 0.05
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log-odds of label 1 are ``weights`` dot the normalised n-gram indicators, plus ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 from the full text alone. Texts without words use only the bias."""
        return make_text_udf(self._scores, "double")(text)

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score(text_column()) >= threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(texts)
        terms = self.weights[features] * _l2_normalized_values(rows, features)
        return pa.array(_sigmoid(np.bincount(rows, terms, len(texts)) + self.bias))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 0.1,
    max_rows: int = 12_000,
    max_indicators: int = 20_000_000,
    seed: int = 42,
) -> QualityModel:
    """Train a model on the texts in ``docs`` and their ``labels`` (``doc_id, label``, where label is 0 or 1).

    Executors extract features from a seeded sample of at most ``max_rows`` labelled documents. As many
    examples as fit within ``max_indicators`` are collected to the driver for training. ``cost`` weights the
    hinge loss.

    Rows with a null id and null or conflicting labels are ignored, and duplicate rows count once. Unless
    both classes are present, every text is scored with the smoothed proportion of label 1.
    """
    valid_labels = labels.select(id_column(), col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sort_keys = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    sampled_labels = (
        consistent_labels.join(docs.select(id_column()).distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    sample = docs.select(id_column(), text_column().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = make_text_udf(_extract_packed_features, "binary")(col("text")).alias(
        "features"
    )
    examples = settled(
        sample.select("doc_id", "label", features)
        .distinct()
        .withColumn("key", xxhash64("*"))
    )
    sizes = examples.select(
        "doc_id", "key", (length("features") / 4).alias("size")
    ).orderBy(*sort_keys, "key")
    running_total = F.sum("size").over(
        Window.partitionBy(lit(0)).orderBy(*sort_keys, "key")
    )
    within_budget = (
        sizes.limit(max_rows)
        .withColumn("so_far", running_total)
        .filter(col("so_far") <= max_indicators)
    )
    table = examples.join(broadcast(within_budget), "key", "semi").toArrow()
    release(examples)
    row_order = np.argsort(table["key"].to_numpy())
    rows = [
        np.frombuffer(table["features"][row].as_buffer(), np.int32) for row in row_order
    ]
    return _learn(rows, table["label"].to_numpy()[row_order] == 1, cost, seed)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel row and feature index arrays, sorted by row and feature."""
    data, bounds = concat_texts(encode_texts(texts))
    byte_classes = CLASS_BITS[data]
    starts, ends = find_true_runs(byte_classes != 1)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    words = span_hashes(LOWER_CASE[data], starts, ends)
    repeats_previous = (words == np.roll(words, 1)) & (np.diff(rows, prepend=-1) == 0)
    shapes = mixed(
        np.bitwise_or.reduceat(byte_classes, starts),
        ends - starts >= LONG_WORD_LENGTH,
        repeats_previous,
    )
    keys = []
    for family, (tokens, order) in enumerate(
        [(words, WORD_ORDER), (shapes, SHAPE_ORDER)]
    ):
        ngrams = tokens
        for offset in range(order):
            ngrams = mixed(ngrams[:-1], tokens[offset:]) if offset else tokens
            features = (ngrams >> (64 - FAMILY_BITS)).view(np.int64) + (
                family << FAMILY_BITS
            )
            keys.append(
                (rows[offset:] * N_FEATURES + features)[
                    rows[offset:] == rows[: len(ngrams)]
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys // N_FEATURES, (keys & (N_FEATURES - 1)).astype(np.int32)


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    rows, features = _extract_features(texts)
    return pack_records(features, np.searchsorted(rows, np.arange(len(texts))))


def _l2_normalized_values(rows: np.ndarray | int, features: np.ndarray) -> np.ndarray:
    """Return indicator values L2-normalised per row and feature family, so long texts carry no extra weight."""
    families = rows * N_FAMILIES + (features >> FAMILY_BITS)
    return (np.maximum(np.bincount(families), 1) ** -0.5).astype(np.float32)[families]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _learn(
    rows: list[np.ndarray], is_good: np.ndarray, cost: float, seed: int
) -> QualityModel:
    """Train on all rows and calibrate on out-of-fold margins."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    if not (n_good and n_bad):
        return QualityModel(
            np.zeros(N_FEATURES, np.float32), float(np.log((n_good + 1) / (n_bad + 1)))
        )
    folds = np.argsort(np.argsort(is_good, kind="stable")) % CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights, bias = _fit_nbsvm(
            [rows[row] for row in train_indices], is_good[train_indices], cost, seed
        )
        for row in np.flatnonzero(folds == fold):
            margins[row] = (
                weights[rows[row]] @ _l2_normalized_values(0, rows[row]) + bias
            )
    slope, intercept = _fit_platt_scaling(
        margins, np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    )
    weights, bias = _fit_nbsvm(rows, is_good, cost, seed)
    return QualityModel(
        (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def _log_count_ratios(rows: list[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of good to bad texts, or zero for rare features."""
    counts = np.zeros((2, N_FEATURES), np.float32)
    for features, label in zip(rows, is_good):
        counts[int(label), features] += 1
    is_frequent = counts.sum(axis=0) >= MIN_DOC_FREQUENCY
    bad_counts, good_counts = counts[:, is_frequent] + 1
    ratios = np.zeros(N_FEATURES, np.float32)
    ratios[is_frequent] = np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )
    return ratios


def _fit_nbsvm(
    rows: list[np.ndarray], is_good: np.ndarray, cost: float, seed: int
) -> tuple[np.ndarray, float]:
    """Fit an SVM on ratio-scaled features, and return the weights (with the ratios folded in) and bias."""
    ratios = _log_count_ratios(rows, is_good)
    scaled = (
        (features, ratios[features] * _l2_normalized_values(0, features))
        for features in rows
    )
    vectors = [
        (features[values != 0], values[values != 0]) for features, values in scaled
    ]
    weights, bias = dual_coordinate_descent(
        vectors, np.where(is_good, 1.0, -1.0), N_FEATURES, cost, seed
    )
    return weights * ratios, bias


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    ``vectors`` are sparse rows as (feature indices, values) pairs, and ``labels`` are their classes as 1 or -1.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(seed)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(vectors)):
            features, values = vectors[row]
            gradient = labels[row] * (weights.take(features) @ values + bias) - 1
            if (
                delta := min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            ):
                duals[row] += delta
                weights[features] += np.float32(delta * labels[row]) * values
                bias += delta * labels[row]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            break
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a sigmoid's slope and intercept by bounded Newton steps, weakly regularised towards the raw margin."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    hessian_bound = inputs.T @ inputs / 4 + 0.1 * np.eye(2)
    coef = prior
    for _ in range(200):
        coef = coef - np.linalg.solve(
            hessian_bound,
            inputs.T @ (_sigmoid(inputs @ coef) - targets) + 0.1 * (coef - prior),
        )
    return coef
