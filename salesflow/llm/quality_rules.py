"""Heuristic quality rules, run as a cascade that short-circuits at the first rule a document fails.

Each rule is profiled on a sample of the corpus, and the rules then run in descending order of
rejections per second. The order affects only the cost and which rule a rejection is attributed to;
the same documents are kept in any order.

Words are split on ASCII whitespace. A null text is treated as empty, and so has too few words. Every
row is evaluated independently, regardless of its id, and other columns never affect the result.
"""

import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, isnull, lit

from salesflow.llm import datasets
from salesflow.llm.batches import map_rows, distribute_library, slice_batches
from salesflow.llm.blocklist import normalize_words, learn_blocklist
from salesflow.llm.frames import select_text_columns, deterministic_uniform

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_WINDOW_WORDS = 8


class TextMetrics:
    """Metrics of a single text, used by the quality rules. Each metric is computed lazily and cached."""

    def __init__(self, text: str | None):
        self._text = text or ""

    @cached_property
    def n_words(self) -> int:
        return len(self._words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self._text) - self._count(_WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self._count(_SYMBOLS)

    @cached_property
    def n_shouted_words(self) -> int:
        """The number of all-caps words, which contain A-Z but no a-z."""
        return sum(map(bytes.isupper, self._words))

    @cached_property
    def n_top_word(self) -> int:
        """The number of occurrences of the most frequent word."""
        return max(Counter(self._words).values(), default=0)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return self._lines.total() - len(self._lines)

    @cached_property
    def n_dup_line_words(self) -> int:
        """The number of words in lines that duplicate an earlier line."""
        return sum(
            (count - 1) * len(line.split())
            for line, count in self._lines.items()
            if count > 1
        )

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated 8-grams, including their first occurrence."""
        ngrams = list(zip(*(self._words[offset:] for offset in range(_WINDOW_WORDS))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts = Counter(ngrams)
        n_covered = 0
        covered_until = 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + _WINDOW_WORDS - max(start, covered_until)
                covered_until = start + _WINDOW_WORDS
        return n_covered

    def places_of(self, words: frozenset[bytes]) -> list[int]:
        """Return the positions of the text's words that are in ``words``, ignoring case and punctuation."""
        text_words = normalize_words(self._text)
        return list(
            compress(range(len(text_words)), map(words.__contains__, text_words))
        )

    @cached_property
    def _encoded(self) -> bytes:
        return self._text.encode()

    @cached_property
    def _words(self) -> list[bytes]:
        return self._encoded.split()

    @cached_property
    def _lines(self) -> Counter[bytes]:
        return Counter(filter(bytes.strip, self._encoded.split(b"\n")))

    def _count(self, characters: bytes) -> int:
        return len(self._encoded) - len(self._encoded.translate(None, characters))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], bool]


class RuleEstimate(NamedTuple):
    """A rule with its rejection rate and mean CPU time per document, estimated from a sample."""

    rule: Rule
    selectivity: float
    nanoseconds: float


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULES = (
    Rule("too_few_words", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    Rule(
        "repeated_lines",
        lambda text: 100 * text.n_dup_line_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    Rule(
        "one_word_dominates", lambda text: text.n_top_word > max(10, 0.3 * text.n_words)
    ),
    Rule("symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    Rule("shouting", lambda text: text.n_shouted_words > 0.4 * text.n_words),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
)


def blocklist_rule(
    words: Iterable[str],
    min_hits: int = 2,
    min_fraction: float = 0.01,
    window_size: int = 300,
) -> Rule:
    """Build a rule that rejects a text whose blocklist hits reach both ``min_hits`` and ``min_fraction`` of its words.

    The thresholds also apply to every sliding window of ``window_size`` words, so an abusive passage is not
    diluted by a long text. A single hit, or a few widely spaced ones, should not reject a document.
    """
    blocklist = frozenset(normalize_words(" ".join(words)))
    min_window_hits = max(min_hits, math.ceil(min_fraction * window_size), 1)

    def rejects(text: TextMetrics) -> bool:
        positions = text.places_of(blocklist)
        has_dense_window = any(
            last - first < window_size
            for first, last in zip(positions, positions[min_window_hits - 1 :])
        )
        return has_dense_window or len(positions) >= max(
            min_hits, min_fraction * text.n_words
        )

    return Rule("blocked_words", rejects)


def build_quality_rules(docs: DataFrame, labels: DataFrame) -> tuple[Rule, ...]:
    """Return ``RULES`` plus a blocklist rule learned from the documents marked ``toxic`` in ``labels``."""
    return *RULES, blocklist_rule(learn_blocklist(docs, labels))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    output_metrics: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Profile every rule on about ``sample_rows`` documents, and order the rules by rejections per unit of cost.

    The ``output_metrics`` are computed for all documents anyway, so they are excluded from each rule's cost.
    """

    def profile_rules(text: str | None) -> Iterator[tuple[int, bool, int]]:
        precomputed = TextMetrics(text)
        for name in output_metrics:
            getattr(precomputed, name)
        for index, rule in enumerate(rules):
            metrics = TextMetrics(text)
            vars(metrics).update(vars(precomputed))
            start_ns = time.thread_time_ns()
            rejected = rule.rejects(metrics)
            yield index, rejected, time.thread_time_ns() - start_ns

    texts = select_text_columns(docs)
    sample = texts.where(
        deterministic_uniform("doc_id", "text") * texts.count() < sample_rows
    ).select("text")
    profile_results = map_rows(
        sample, profile_rules, "number int, rejected boolean, nanoseconds long"
    )
    # Laplace smoothing lets rules that rejected nothing still be ordered by their cost.
    selectivity = (count_if("rejected") + 1) / (F.count("*") + 2)
    stats_rows = (
        profile_results.groupBy("number")
        .agg(selectivity, greatest(avg("nanoseconds"), lit(1.0)))
        .collect()
    )
    stats_by_rule = {index: stats for index, *stats in stats_rows}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(index, (0.5, 1.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.selectivity / estimate.nanoseconds
    )


def find_first_failed_rule(
    cascade: Sequence[RuleEstimate], metrics: TextMetrics
) -> str | None:
    """Return the name of the first rule that rejects the text, or None. Later rules and their metrics are skipped."""
    return next(
        (step.rule.name for step in cascade if step.rule.rejects(metrics)), None
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, output_metrics: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document: ``doc_id``, the ``output_metrics``, ``rejected_by`` and ``kept``."""
    cascade = plan_cascade(docs, rules, output_metrics)

    def evaluate_document(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        metrics = TextMetrics(text)
        yield doc_id, *(
            getattr(metrics, name) for name in output_metrics
        ), find_first_failed_rule(cascade, metrics)

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{name} long" for name in output_metrics),
            "rejected_by string",
        ]
    )
    return map_rows(select_text_columns(docs), evaluate_document, schema).withColumn(
        "kept", isnull("rejected_by")
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the documents that pass every rule, with all their columns. The documents are not shuffled."""
    cascade = plan_cascade(docs, rules)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.filter(
                [
                    find_first_failed_rule(cascade, TextMetrics(text)) is None
                    for text in batch["text"].to_pylist()
                ]
            )

    distribute_library(docs.sparkSession)
    return docs.mapInArrow(filter_batches, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    output_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs = datasets.read_documents(spark, data_dir)
    quality_df = evaluate_quality(
        docs,
        build_quality_rules(docs, datasets.labels(spark, data_dir)),
        output_metrics,
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return quality_df.select(
        "doc_id", *output_metrics, base_failed.alias("base_failed"), "kept"
    )
