"""Supervised text classifier that predicts a probability for each domain.

The model is multinomial naive Bayes on hashed words. Naive Bayes is overconfident on long texts, so
log-likelihoods are divided by the square root of the text length and temperature-scaled on a holdout set.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from salesflow.errors import SalesflowError
from salesflow.llm.batches import sum_arrays
from salesflow.llm.frames import stage, deterministic_uniform
from salesflow.llm.words import Hashes, hash_whitespace_tokens

_FEATURE_BITS = 16
_HOLDOUT_FRACTION = 0.2
_INVERSE_TEMPERATURE_GRID = 2.0 ** np.arange(-3, 4)
# Weight of the global word distribution mixed into each domain's, so that no single word rules out a domain.
_SMOOTHING_WEIGHT = 0.3


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model with a log prior and a row of word log-likelihoods for each domain that had examples."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    sharpness: float = 1.0

    @classmethod
    def from_counts(cls, domains: Sequence[str], counts: np.ndarray) -> Self:
        """Build a classifier from one row of ``counts`` per domain: word counts per feature, then the text count."""
        word_counts = counts[:, :-1]
        text_counts = counts[:, -1]
        global_probs = (word_counts.sum(axis=0) + 1) / (
            word_counts.sum() + word_counts.shape[1]
        )
        domain_probs = (word_counts + global_probs) / (
            word_counts.sum(axis=1, keepdims=True) + 1
        )
        log_likelihoods = np.log(
            (1 - _SMOOTHING_WEIGHT) * domain_probs / global_probs + _SMOOTHING_WEIGHT
        ).astype(np.float32)
        return cls(
            tuple(domains),
            np.log((text_counts + 1) / (text_counts + 1).sum()),
            log_likelihoods,
        )

    def posteriors(self, words: Hashes) -> np.ndarray:
        """Return one row of domain probabilities per text. Texts with no words get the priors."""
        features = _hash_features(words)
        lengths = words.counts
        log_likelihoods = np.zeros((len(lengths), len(self.domains)))
        for domain_idx, row in enumerate(self.log_likelihoods):
            log_likelihoods[lengths > 0, domain_idx] = np.add.reduceat(
                row.take(features), words.offsets[:-1][lengths > 0]
            )
        logits = (
            self.log_priors
            + self.sharpness
            * log_likelihoods
            / np.sqrt(np.maximum(lengths, 1))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    labelled: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit a classifier on ``text`` and ``domain``, using every row whose domain is non-null and in ``domains``.

    Domains with no examples are omitted from the classifier.
    """
    if not domains:
        raise SalesflowError("a classifier needs at least one domain")
    label_index = array_position(lit(list(domains)), col("domain")) - 1
    is_holdout = (deterministic_uniform("text") < _HOLDOUT_FRACTION).alias("held_out")
    examples = stage(
        labelled.select("text", label_index.alias("number"), is_holdout).where(
            "number >= 0"
        )
    )

    def accumulate_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        words = hash_whitespace_tokens(batch["text"])
        labels = batch["number"].to_numpy()
        splits = batch["held_out"].cast(pa.int8()).to_numpy()
        np.add.at(
            counts,
            (splits[words.owners], labels[words.owners], _hash_features(words)),
            1,
        )
        np.add.at(counts, (splits, labels, -1), 1)

    train_counts, holdout_counts = sum_arrays(
        examples,
        accumulate_counts,
        (2, len(domains), (1 << _FEATURE_BITS) + 1),
        np.int64,
    )
    seen_labels = np.flatnonzero(train_counts[:, -1] + holdout_counts[:, -1])
    seen_domains = [domains[label] for label in seen_labels]
    uncalibrated_model = DomainClassifier.from_counts(
        seen_domains, train_counts[seen_labels]
    )

    def accumulate_losses(batch: pa.RecordBatch, losses: np.ndarray) -> None:
        words = hash_whitespace_tokens(batch["text"])
        targets = np.searchsorted(seen_labels, batch["number"].to_numpy())
        for i, inverse_temperature in enumerate(_INVERSE_TEMPERATURE_GRID):
            errors = replace(
                uncalibrated_model, sharpness=inverse_temperature
            ).posteriors(words)
            errors[np.arange(len(targets)), targets] -= 1
            losses[i] += np.square(errors).sum()

    # Use the Brier score because, unlike log loss, it is not dominated by a few mislabelled examples.
    losses = sum_arrays(
        examples.where("held_out"), accumulate_losses, _INVERSE_TEMPERATURE_GRID.shape
    ).round(6)
    inverse_temperature = (
        float(_INVERSE_TEMPERATURE_GRID[losses.argmin()]) if losses.any() else 1.0
    )
    return replace(
        DomainClassifier.from_counts(
            seen_domains, (train_counts + holdout_counts)[seen_labels]
        ),
        sharpness=inverse_temperature,
    )


def _hash_features(words: Hashes) -> np.ndarray:
    return (words.values >> (64 - _FEATURE_BITS)).astype(np.intp)
