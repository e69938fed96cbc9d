"""Quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed terms gives each text a latent score, and ordered thresholds map
that score to grades: ``P(grade >= g) = sigmoid(score - threshold[g])``. Because all grades share
the weights, the cumulative probabilities never cross and every rating informs all grades.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from bouncebook.llm import arrays, tasks
from bouncebook.llm.descent import minimize, sigmoid
from bouncebook.llm.terms import (
    SampleLimits,
    TrainingSet,
    Vocabulary,
    build_training_set,
    word_terms,
)
from bouncebook.llm.text import Texts

MAX_GRADES = 32

_RATE_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.5])
_LENGTH_BIN_EDGES = 2 ** np.arange(12)
_SYMBOLS = "#$%&*+<=>@\\^_`{|}~"
_CHARACTER_CLASS_MASKS = [
    bytes(chr(byte) in char_class for byte in range(256))
    for char_class in (
        _SYMBOLS,
        string.punctuation,
        string.digits,
        string.ascii_uppercase,
    )
]


def quality_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Extract word and stem terms, plus binned text statistics such as the symbol-to-word ratio."""
    words = texts.words()
    is_repeat = words.hashes == np.roll(words.hashes, 1)
    is_repeat[words.offsets[:-1][words.counts > 0]] = False
    distinct_trigrams = np.array([len(shingles) for shingles in words.shingle_sets(3)])
    counts = [
        arrays.segmented_sum(is_repeat, words.offsets),
        words.counts - 2 - distinct_trigrams,
    ]
    counts += [
        arrays.segmented_sum(texts.flags(mask), texts.offsets)
        for mask in _CHARACTER_CLASS_MASKS
    ]

    rate_flags = [
        (count / np.maximum(words.counts, 1))[:, None] >= _RATE_BIN_EDGES
        for count in counts
    ]
    bin_rows, bin_ids = np.nonzero(
        np.hstack([*rate_flags, words.counts[:, None] >= _LENGTH_BIN_EDGES])
    )
    term_rows, terms = word_terms(texts)
    return np.concatenate([term_rows, bin_rows]), np.concatenate(
        [terms, bin_ids.astype(np.uint64)]
    )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model over ``grades``, sorted in ascending order.

    ``spacing`` holds the first threshold followed by the log gaps between consecutive thresholds.
    This parameterization keeps the thresholds ordered during optimization.
    """

    vocabulary: Vocabulary
    grades: np.ndarray
    weights: np.ndarray
    spacing: np.ndarray

    @classmethod
    def fit(cls, examples: TrainingSet, steps: int) -> Self:
        grades, counts = np.unique(examples.labels, return_counts=True)
        cumulative_counts = np.cumsum(counts)[:-1]
        thresholds = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
        spacing = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
        weights = np.zeros(len(examples.vocabulary.terms), np.float32)
        model = cls(examples.vocabulary, grades, weights, spacing)
        if len(grades) > 1:
            grad_fn = partial(model._gradients, examples)
            penalties = (examples.penalties(), 0.0)
            minimize(
                (weights, spacing), grad_fn, penalties, len(examples.labels), steps
            )
        return model

    @property
    def thresholds(self) -> np.ndarray:
        return np.cumsum(np.concatenate([self.spacing[:1], np.exp(self.spacing[1:])]))

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of each grade for each text."""
        return -np.diff(self.vocabulary.apply(self._tails, texts))

    def _tails(self, features: np.ndarray) -> np.ndarray:
        """Return ``P(grade >= g)`` for each grade, followed by a column of zeros."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return sigmoid((features @ self.weights)[:, None] - cutpoints)

    def _gradients(self, examples: TrainingSet, batch: np.ndarray) -> list[np.ndarray]:
        features = self.vocabulary.unpack(examples.bits[batch])
        rows = np.arange(len(batch))
        levels = np.searchsorted(self.grades, examples.labels[batch])
        tail_probs = self._tails(features)
        lower = tail_probs[rows, levels]
        upper = tail_probs[rows, levels + 1]
        divisor = np.maximum(lower - upper, 1e-12) * len(batch)

        cutpoint_grad = np.zeros_like(tail_probs)
        cutpoint_grad[rows, levels] = lower * (1 - lower) / divisor
        cutpoint_grad[rows, levels + 1] = -upper * (1 - upper) / divisor
        spacing_grad = np.cumsum(cutpoint_grad.sum(0)[-2:0:-1])[::-1]
        spacing_grad[1:] *= np.exp(self.spacing[1:])
        return [-cutpoint_grad.sum(1).astype(np.float32) @ features, spacing_grad]


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    steps: int = 600,
    limits: SampleLimits = SampleLimits(),
) -> OrdinalModel:
    """Fit a model on at most ``limits.rows`` rated documents.

    ``ratings`` has ``doc_id`` and an integer ``grade``, where higher is better. Null ids and grades
    are ignored, and a document with multiple ratings is labelled with their rounded mean.

    Raises:
        ValueError: If the scale spans more than ``MAX_GRADES`` grades.
    """
    labels_df = ratings.groupBy("doc_id").agg(F.round(avg("grade")).alias("label"))
    if (labels_df.agg(F.max("label") - F.min("label")).first()[0] or 0) >= MAX_GRADES:
        raise ValueError(f"ratings may span {MAX_GRADES} grades at most")
    return OrdinalModel.fit(
        build_training_set(documents, labels_df, quality_terms, limits), steps
    )


def grade_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the ``expected_grade``, ``tail_probability`` and ``selected`` columns.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is selected if it is at least
    ``min_probability``. Null or empty text has no terms and is graded by the thresholds alone. A
    model trained on no ratings returns nulls and selects every document.
    """

    def grade_batch(texts: Texts) -> tasks.Columns:
        if not len(model.grades):
            return [[None] * len(texts)] * 2
        probs = model.probabilities(texts)
        return probs @ model.grades, np.minimum(
            probs[:, model.grades >= min_grade].sum(1), 1
        )

    graded_df = tasks.with_text_columns(
        documents, grade_batch, "expected_grade double, tail_probability double"
    )
    is_selected = coalesce(col("tail_probability") >= min_probability, lit(True))
    return graded_df.withColumn("selected", is_selected)
