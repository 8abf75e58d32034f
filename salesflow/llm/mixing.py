"""Resample a corpus to target domain weights, using soft domain assignments.

A classifier gives each document a probability p for every domain. At sampling rate r, a document of n
tokens is expected to contribute ``r * n * p`` tokens to a domain. The rates are fitted by least squares
so that these contributions sum to the targets. A document's rate is its expected number of copies.

Tokens are split on ASCII whitespace. A null or empty text has no tokens and is sampled at rate 0.
Duplicate rows are counted separately but share one random value; a null id is sampled like any other.
The weight of a domain unknown to the classifier is redistributed to the other domains, and if the
remaining weights are all zero, sampling is uniform.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, struct, when

from salesflow.llm import datasets
from salesflow.llm.batches import (
    Columns,
    map_partitions,
    distribute_library,
    slice_batches,
    sum_arrays,
)
from salesflow.llm.domain_classifier import DomainClassifier, fit_domain_classifier
from salesflow.llm.frames import (
    stage,
    select_text_columns,
    deterministic_uniform,
    join_sampled_labels,
)
from salesflow.llm.words import hash_whitespace_tokens

# Target mix for the sample corpus: downsample English and exclude documents labelled as junk.
TARGET_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11, "junk": 0.0}


@dataclass(frozen=True)
class _GradientDescentState:
    """Sampling rates after a sequence of projected gradient descent steps.

    Each step holds one value per domain and updates a rate by its dot product with the document's
    posteriors. Rates can be recomputed from the steps, so they never need to be stored per document.
    """

    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, n_tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(n_tokens), min(self.first_rate, self.max_rate))
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.max_rate)
        return np.where(n_tokens > 0, rates, 0.0)


class Mixture:
    """Sampling rates that yield ``budget`` times the tokens in ``docs``, split across domains by ``weights``.

    Rates are capped at ``max_rate``; a cap of 1 disables upsampling. If the targets are infeasible, the rates
    approximate them as closely as possible. ``targets`` and ``expected`` hold the token counts per domain.
    """

    def __init__(
        self,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        budget: float = 1.0,
        max_rate: float = 4.0,
        seed: int = 0,
        tolerance: float = 1e-4,
        max_steps: int = 100,
    ):
        if min(budget, max_rate, *weights.values()) < 0:
            raise ValueError("weights, budget and max_rate cannot be negative")
        self._docs = docs
        self._classifier = classifier
        self._seed = seed
        self._memberships = stage(self._classified())

        available = self._expected_tokens(_GradientDescentState(1.0, 1.0))
        domain_weights = np.array(
            [weights.get(domain, 0.0) for domain in classifier.domains]
        )
        targets = budget * (
            available.sum() * domain_weights / domain_weights.sum()
            if domain_weights.any()
            else available
        )
        # The loss is the sum of (expected - target)^2 / available, and distances between rates are weighted
        # by token count. In that norm the gradient is 1-Lipschitz, so a step size of 1 guarantees descent.
        self._descent = _GradientDescentState(budget, max_rate)
        expected = min(budget, max_rate) * available
        for _ in range(max_steps):
            step = (targets - expected) / np.maximum(available, 1)
            self._descent = _GradientDescentState(
                budget, max_rate, (*self._descent.steps, step)
            )
            previous = expected
            expected = self._expected_tokens(self._descent)
            if np.abs(expected - previous).sum() <= tolerance * targets.sum():
                break
        self.targets = dict(zip(classifier.domains, targets.tolist(), strict=True))
        self.expected = dict(zip(classifier.domains, expected.tolist(), strict=True))

    def plan(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and the sampled ``n_copies``."""
        state = self._descent

        def add_sampling_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                rates = state.rates(*_memberships_to_numpy(batch))
                input_columns = {name: batch[name] for name in batch.column_names}
                yield input_columns | {
                    "rate": rates,
                    "n_copies": _copies(rates, batch["lot"]),
                }

        schema = "doc_id long, n_tokens long, posteriors array<double>, rate double, n_copies long"
        return map_partitions(self._memberships, add_sampling_columns, schema)

    def sample(self) -> DataFrame:
        """Return ``n_copies`` of each document (see ``plan``) with all its columns. Requires no shuffle."""
        state = self._descent
        classifier = self._classifier

        def resample_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                tokens = hash_whitespace_tokens(batch["document"].field("text"))
                n_copies = _copies(
                    state.rates(tokens.counts, classifier.posteriors(tokens)),
                    batch["lot"],
                )
                yield batch.take(np.repeat(np.arange(batch.num_rows), n_copies))

        distribute_library(self._docs.sparkSession)
        input_df = self._docs.select(struct("*").alias("document"), self._lot())
        return input_df.mapInArrow(resample_batches, input_df.schema).select(
            "document.*"
        )

    def _lot(self) -> Column:
        return deterministic_uniform(
            lit(self._seed), col("doc_id").cast("long"), "text"
        ).alias("lot")

    def _classified(self) -> DataFrame:
        classifier = self._classifier

        def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                tokens = hash_whitespace_tokens(batch["text"])
                membership_columns = {
                    "n_tokens": tokens.counts,
                    "posteriors": list(classifier.posteriors(tokens)),
                }
                yield membership_columns | {
                    "doc_id": batch["doc_id"],
                    "lot": batch["lot"],
                }

        schema = "doc_id long, lot double, n_tokens long, posteriors array<double>"
        return map_partitions(
            select_text_columns(self._docs).select("*", self._lot()),
            classify_batches,
            schema,
        )

    def _expected_tokens(self, state: _GradientDescentState) -> np.ndarray:
        def accumulate_tokens(batch: pa.RecordBatch, totals: np.ndarray) -> None:
            n_tokens, posteriors = _memberships_to_numpy(batch)
            totals += state.rates(n_tokens, posteriors) * n_tokens @ posteriors

        return sum_arrays(
            self._memberships.select("n_tokens", "posteriors"),
            accumulate_tokens,
            (len(self._classifier.domains),),
        )


def _memberships_to_numpy(memberships: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    flat = memberships["posteriors"].flatten().to_numpy()
    return memberships["n_tokens"].to_numpy(), flat.reshape(
        memberships.num_rows, len(flat) // memberships.num_rows
    )


def _copies(rates: np.ndarray, random_values: pa.Array) -> np.ndarray:
    """Stochastically round each rate, rounding up with probability equal to its fractional part."""
    return np.floor(rates + random_values.to_numpy()).astype(np.int64)


def build_domain_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> DataFrame:
    """Return training rows of ``text`` and ``domain``: a labelled document's ``lang``, or ``junk`` if its quality is 0.

    Documents are selected by a random sample of at most ``max_labels`` labels.
    """
    examples = join_sampled_labels(
        docs.select("doc_id", "text", "lang"), labels, "quality", max_labels
    )
    return examples.select(
        "text", when(col("quality") == 0, "junk").otherwise(col("lang")).alias("domain")
    )


def build_language_mixture(
    docs: DataFrame, labels: DataFrame, budget: float, max_rate: float
) -> Mixture:
    """Train a domain classifier on the labelled documents and fit a mixture to ``TARGET_WEIGHTS``."""
    classifier = fit_domain_classifier(
        build_domain_examples(docs, labels), list(TARGET_WEIGHTS)
    )
    return Mixture(docs, classifier, TARGET_WEIGHTS, budget, max_rate)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities, sampling rate and copy count for a mix the size of the corpus."""
    mixture = build_language_mixture(
        datasets.read_documents(spark, data_dir),
        datasets.labels(spark, data_dir),
        1.0,
        4.0,
    )
    posterior_by_domain = {
        domain: get("posteriors", index) for index, domain in enumerate(mixture.targets)
    }
    posteriors = (
        posterior_by_domain.get(domain, lit(0.0)).alias(f"p_{domain}")
        for domain in TARGET_WEIGHTS
    )
    return mixture.plan().select("doc_id", "n_tokens", *posteriors, "rate", "n_copies")
