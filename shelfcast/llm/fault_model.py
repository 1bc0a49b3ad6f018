"""A multi-label text classifier that predicts the probability of each fault, such as low quality or toxicity.

Each fault has a logistic regression over text statistics and the scores of the text's most predictive words.
A word is predictive if the fault rate of the labelled documents containing it is significantly above the base rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    WORD_NORMALIZATION_TABLE,
    split_batches,
    sorted_distinct,
    text_slices,
    hash_words,
)
from shelfcast.llm.rows import MAX_LABELLED, sample_labelled_docs, stored
from shelfcast.llm.text import null_to_empty
from shelfcast.operators.frames import lookup

# Labelled texts are near-duplicates if their word trigram sets have at least this Jaccard similarity.
DUPLICATE_SIMILARITY = 0.8

_TOP_WORDS = 3
# The z-score (number of standard errors) for the lower confidence bound on a word's fault rate.
_WILSON_Z = 3.0
_RIDGE_PENALTY = 1.0
# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`|~[]{}",
]
_BYTE_CLASS_TABLE = np.array(
    [[byte in char_class for char_class in _CHARACTER_CLASSES] for byte in range(256)],
    np.int64,
)


def _describe(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Extract each text's statistics and the sorted hashes of its distinct words and word trigrams."""
    encoded = texts.cast(pa.binary()).to_pylist()
    hashes, offsets = hash_words(
        pa.array([text.translate(WORD_NORMALIZATION_TABLE) for text in encoded]).view(
            pa.string()
        )
    )
    text_stats, vocabularies, shingles = [], [], []
    for text, (start, stop) in zip(encoded, pairwise(offsets), strict=True):
        words = hashes[start:stop]
        n_words = stop - start + 1
        vocabulary = sorted_distinct(words)
        trigrams = sorted_distinct(words[2:] + 3 * words[1:-1] + 9 * words[:-2])
        char_ratios = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_TABLE
            / max(len(text), 1)
        )
        length_features = [
            np.log(n_words),
            n_words**-0.5,
            np.log1p(len(text) / n_words),
        ]
        diversity_features = [
            (len(vocabulary) + 1) / n_words,
            (len(trigrams) + 1) / max(n_words - 2, 1),
        ]
        text_stats.append([*char_ratios, *length_features, *diversity_features])
        vocabularies.append(vocabulary.view(np.int64))
        shingles.append((trigrams if len(trigrams) else vocabulary).view(np.int64))
    return np.array(text_stats), vocabularies, shingles


def _wilson_lower_bound(
    positives: np.ndarray | Column, total: np.ndarray | Column
) -> np.ndarray | Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    spread = (
        positives * (total - positives) / (total + 1e-9) + _WILSON_Z**2 / 4
    ) ** 0.5
    return (positives + _WILSON_Z**2 / 2 - _WILSON_Z * spread) / (total + _WILSON_Z**2)


@dataclass(frozen=True)
class _Lexicon:
    """The sorted hashes of a fault's predictive words, with their weighted positive and total document counts."""

    words: np.ndarray
    faulty: np.ndarray
    seen: np.ndarray
    base_rate: float

    def evidence(
        self, vocabulary: np.ndarray, own_label: bool | None = None
    ) -> np.ndarray:
        """Return the margins by which a text's most predictive words exceed the base rate, in descending order.

        For a training text, pass ``own_label`` to exclude the text and its duplicates from the counts
        (leave-one-out). Otherwise its rare words would leak its label and the regression would overfit to them.
        """
        positions = np.searchsorted(self.words, vocabulary)
        in_bounds = positions < len(self.words)
        positions = positions[in_bounds][
            self.words[positions[in_bounds]] == vocabulary[in_bounds]
        ]
        positives = np.maximum(self.faulty[positions] - bool(own_label), 0)
        fault_rates = _wilson_lower_bound(
            positives,
            np.maximum(self.seen[positions] - (own_label is not None), positives),
        )
        return np.sort(
            np.concatenate([fault_rates - self.base_rate, np.zeros(_TOP_WORDS)])
        )[: -_TOP_WORDS - 1 : -1]


def _weighted_counts() -> tuple[Column, Column]:
    """Return the weighted counts of positive and of all examples, rounded to be independent of summation order."""
    return F.round(F.sum(F.col("weight") * F.col("label").cast("int")), 6), F.round(
        F.sum("weight"), 6
    )


def _fit_lexicon(examples: DataFrame, base_rate: float) -> _Lexicon:
    """Collect all predictive words. Their number is bounded by the vocabulary of the labelled sample."""
    words = examples.select(
        F.explode("vocabulary").alias("word"), "label", "weight"
    ).groupBy("word")
    counts = words.agg(*_weighted_counts()).toDF("word", "faulty", "seen")
    predictive_words = (
        counts.filter(_wilson_lower_bound(F.col("faulty"), F.col("seen")) > base_rate)
        .toArrow()
        .sort_by("word")
    )
    return _Lexicon(
        *[column.to_numpy() for column in predictive_words.columns], base_rate
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression by Newton's method with step halving. Return its weights and intercept."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights, step = np.zeros(design.shape[1]), np.inf
    while np.abs(step).max() > 1e-7:
        probs = _sigmoid(design @ weights)
        hessian = design.T * (
            sample_weights * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            design.T @ (sample_weights * (labels - probs)) - _RIDGE_PENALTY * weights,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights[:-1] / scale, weights[-1] - weights[:-1] / scale @ mean


@dataclass(frozen=True)
class _FaultClassifier:
    lexicon: _Lexicon
    weights: np.ndarray
    intercept: float

    def chances(
        self, text_stats: np.ndarray, vocabularies: list[np.ndarray]
    ) -> np.ndarray:
        features = np.hstack(
            [
                text_stats,
                [self.lexicon.evidence(vocabulary) for vocabulary in vocabularies],
            ]
        )
        return _sigmoid(features @ self.weights + self.intercept)


def _fit_classifier(examples: DataFrame) -> _FaultClassifier | None:
    base_rate = examples.agg(F.try_divide(*_weighted_counts())).first()[0]
    if base_rate in (None, 0, 1):
        return None
    lexicon = _fit_lexicon(examples, base_rate)

    @F.arrow_udf("array<double>")
    def score_words(vocabularies: pa.Array, labels: pa.Array) -> pa.Array:
        pairs = zip(
            vocabularies.to_numpy(zero_copy_only=False), labels.to_pylist(), strict=True
        )
        return pa.array(
            [lexicon.evidence(*pair) for pair in pairs], pa.list_(pa.float64())
        )

    rows = sorted(
        examples.select(
            F.concat("shape", score_words("vocabulary", "label")), "label", "weight"
        ).collect()
    )
    return _FaultClassifier(
        lexicon,
        *_fit_logistic(
            *[np.array(column, float) for column in zip(*rows, strict=True)]
        ),
    )


@dataclass(frozen=True)
class FaultModel:
    detectors: dict[str, _FaultClassifier | None]

    def chances(self, text: Column | str) -> Column:
        """Return a struct with the predicted probability of each fault. A null text is treated as empty."""
        detectors = self.detectors

        @F.arrow_udf(", ".join(f"`{name}` double" for name in detectors))
        def classify(texts: pa.Array) -> pa.Array:
            probs = {name: np.zeros(len(texts)) for name in detectors}
            for rows in text_slices(texts):
                text_stats, vocabularies, _ = _describe(texts[rows])
                for name in filter(detectors.get, detectors):
                    probs[name][rows] = detectors[name].chances(
                        text_stats, vocabularies
                    )
            return pa.StructArray.from_arrays(list(probs.values()), list(probs))

        return classify(null_to_empty(text))


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_stats, vocabularies, shingles = _describe(batch["text"])
        features = {
            "shape": list(text_stats),
            "vocabulary": vocabularies,
            "runs": shingles,
        }
        yield pa.record_batch(
            {"example": batch["example"], "flags": batch["flags"], **features}
        )


def _add_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column: 1 divided evenly among near-duplicates with identical labels.

    Texts with the same MinHash are candidate duplicates. Each is verified by Jaccard similarity against the
    first example in its bucket, so a text that only shares a passage with it keeps its full weight. The
    broadcast tables are bounded by the sample size.
    """
    buckets = examples.groupBy("flags", "least_run").agg(
        F.min("example").alias("original"), F.count("*").alias("count")
    )
    candidates = examples.join(
        F.broadcast(buckets.filter(F.col("count") > 1)), ["flags", "least_run"]
    )
    originals = candidates.filter(F.col("example") == F.col("original")).select(
        "original", F.col("runs").alias("theirs")
    )
    overlap = F.size(F.array_intersect("runs", "theirs"))
    size_sum = F.size("runs") + F.size("theirs")
    duplicates = lookup(candidates, originals, "original").filter(
        overlap * (1 + DUPLICATE_SIMILARITY) >= size_sum * DUPLICATE_SIMILARITY
    )
    duplicates = stored(duplicates.select("example", "original"), "labelled-copies")
    weights = lookup(
        duplicates,
        duplicates.groupBy("original").agg((1 / F.count("*")).alias("weight")),
        "original",
    )
    return examples.join(
        F.broadcast(stored(weights, "example-weights")), "example", "left"
    ).fillna(1.0, "weight")


def build_weighted_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``flags, shape, vocabulary, weight`` for every document in the labelled sample."""
    sample = sample_labelled_docs(docs, labels, max_labelled, id_col, text_col)
    schema = "example bigint, flags array<boolean>, shape array<double>, vocabulary array<bigint>, runs array<bigint>"
    keyed_sample = sample.select(F.xxhash64("doc_id").alias("example"), "flags", "text")
    featurized = keyed_sample.mapInArrow(_featurize_examples, schema)
    examples = stored(
        featurized.withColumn("least_run", F.zeroifnull(F.get("runs", 0))),
        "labelled-examples",
    )
    return _add_sample_weights(examples).select(
        "flags", "shape", "vocabulary", "weight"
    )


def fit_fault_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FaultModel:
    """Fit a model on at most ``max_labelled`` documents. ``labels`` has the id and one Boolean column per fault.

    A null label is ignored for that fault. A fault without both positive and negative examples is always
    predicted with probability 0. Every sampled document is used for training, but verified near-duplicates
    share a total weight of 1; otherwise every rare word in a heavily duplicated text would appear predictive.
    """
    examples = build_weighted_examples(docs, labels, max_labelled, id_col, text_col)
    fault_names = [name for name in labels.columns if name != id_col]
    training_sets = (
        examples.withColumn("label", F.col("flags")[i]).dropna(subset="label")
        for i in range(len(fault_names))
    )
    return FaultModel(
        {
            name: _fit_classifier(df)
            for name, df in zip(fault_names, training_sets, strict=True)
        }
    )
