"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a weight and a short vector of latent factors. A text's log-odds are the sum of its
term weights plus the dot products of the factors of all term pairs. This lets the model learn
interactions that a linear model cannot, such as an insult and a group mention being harmless apart
but toxic together. Pairs are never enumerated: their sum is half the difference between the square
of the sum and the sum of the squares.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bouncebook.llm import tasks
from bouncebook.llm.descent import minimize, sigmoid
from bouncebook.llm.terms import (
    SampleLimits,
    TrainingSet,
    Vocabulary,
    build_training_set,
    word_terms,
)
from bouncebook.llm.text import Texts

THRESHOLD = 0.3


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. The vocabulary bounds its size, so it is serialised in task closures."""

    vocabulary: Vocabulary
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, examples: TrainingSet, rank: int, steps: int) -> Self:
        """Fit the linear weights first, so that the factors learn only residual interactions.

        Otherwise the interaction between a word and its own stem would replace the word's weight,
        and its effect would shrink as the text gets longer.
        """
        num_terms = len(examples.vocabulary.terms)
        prior = (examples.labels.sum() + 0.1) / (len(examples.labels) + 1)
        linear_model = cls(
            examples.vocabulary,
            bias=np.array([np.log(prior / (1 - prior))], np.float32),
            weights=np.zeros(num_terms, np.float32),
            factors=np.zeros((num_terms, 0), np.float32),
        )._descend(examples, steps)
        factors = (
            np.random.default_rng(0)
            .normal(0, 0.1, (num_terms, rank))
            .astype(np.float32)
        )
        return replace(linear_model, factors=factors)._descend(examples, steps)

    def _descend(self, examples: TrainingSet, steps: int) -> Self:
        if num_examples := len(examples.labels):
            term_penalties = examples.penalties()
            rank = max(self.factors.shape[1], 1)
            parameters = self.bias, self.weights, self.factors
            penalties = 0.0, term_penalties, term_penalties.max(initial=0) / rank
            minimize(
                parameters,
                partial(self._gradients, examples),
                penalties,
                num_examples,
                steps,
            )
        return self

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(self.vocabulary.apply(self._log_odds, texts))

    def _log_odds(self, presence: np.ndarray) -> np.ndarray:
        pairwise = ((presence @ self.factors) ** 2).sum(1) - presence @ (
            self.factors**2
        ).sum(1)
        return (
            self.bias + presence @ self.weights + 0.5 * pairwise * _pair_scale(presence)
        )

    def _gradients(self, examples: TrainingSet, batch: np.ndarray) -> list[np.ndarray]:
        presence = self.vocabulary.unpack(examples.bits[batch])
        errors = (sigmoid(self._log_odds(presence)) - examples.labels[batch]) / len(
            batch
        )
        errors = errors.astype(np.float32)
        scaled_errors = errors * _pair_scale(presence)
        all_pairs_grad = presence.T @ (
            scaled_errors[:, None] * (presence @ self.factors)
        )
        self_pairs_grad = (scaled_errors @ presence)[:, None] * self.factors
        return [
            errors.sum(keepdims=True),
            errors @ presence,
            all_pairs_grad - self_pairs_grad,
        ]


def _pair_scale(presence: np.ndarray) -> np.ndarray:
    """Return the scale factor that stops interactions dominating linear terms in long texts."""
    return 1 / np.maximum(presence.sum(1), 1)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    steps: int = 600,
    limits: SampleLimits = SampleLimits(),
) -> FactorizationMachine:
    """Fit a model on at most ``limits.rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and IDs are ignored, and a
    document with conflicting labels counts as toxic. With no examples, every text scores 0.1.
    ``rank`` is the number of factors per term; 0 gives plain logistic regression.
    """
    is_toxic = (col("toxic").cast("int") > 0).cast("int")
    labels = labels.select("doc_id", is_toxic.alias("label"))
    examples = build_training_set(documents, labels, word_terms, limits)
    return FactorizationMachine.fit(examples, rank, steps)


def score_toxicity(
    documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``is_toxic``, true at or above ``threshold``.

    A null or empty text has no terms, so its score depends only on the bias.
    """
    scored = tasks.with_text_columns(
        documents, lambda texts: [model.score(texts)], "toxicity double"
    )
    return scored.withColumn("is_toxic", col("toxicity") >= threshold)
