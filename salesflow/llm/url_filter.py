"""Allow or block pages by URL using explicit rules, falling back to a trained classifier.

Only built-in SQL functions are used. The host runs from after the first ``://`` to the next ``/``,
``?``, ``#`` or the end, with A-Z lowercased. The path runs from there to ``?``, ``#`` or the end. Both
are empty if the URL is null or has no ``://``. Rows are classified independently, so duplicates are
preserved. Other columns pass through unless their names collide with an output column.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from salesflow.llm import datasets
from salesflow.llm.boosting import BoostedTrees, fit_boosted_trees
from salesflow.sources.parquet import materialize


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, restricted to the path prefix ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Hostname keywords that indicate gambling, drug, adult and tracking sites.
SPAM_WORDS = tuple(
    "ads adult bet bets casino loans pills poker porn spam track viagra xxx".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "path_depth": "regexp_count(path, '/[^/]')",
    "host_depth": "regexp_count(host, '[.]')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
}
# Suffixes to frequency- and target-encode: the top-level domain and the path's file extension.
_SUFFIXES = {
    "domain": "substring_index(host, '.', -1)",
    "ending": r"lower(regexp_extract(path, '[.]([^./]*+)\\z'))",
}
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_SUFFIX_SMOOTHING = 20
FEATURES = (
    *_LEXICAL_FEATURES,
    "entropy",
    "host_entropy",
    *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("frequency", "lift")),
)


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted trees plus a lookup table per suffix type, each with at most one row per training URL."""

    trees: BoostedTrees
    suffix_tables: dict[str, DataFrame]


def fit_url_classifier(
    labelled_urls: DataFrame, max_examples: int = 50_000
) -> UrlClassifier:
    """Train on a random sample of at most ``max_examples`` rows with a ``url`` and a boolean ``blocked`` label.

    Rows with a null URL or label are ignored. With no training rows, the classifier allows every URL.
    """
    valid_urls = labelled_urls.select("url", "blocked").dropna()
    sampled_urls = valid_urls.orderBy(xxhash64("url"), "blocked").limit(max_examples)
    examples = materialize(_with_host_and_path(sampled_urls))
    n_examples, base_rate = examples.agg(
        count("*"), avg(col("blocked").cast("double"))
    ).first()

    lift = (count_if("blocked") - count("*") * (base_rate or 0.0)) / (
        count("*") + _SUFFIX_SMOOTHING
    )
    suffix_tables = {}
    for suffix, suffix_sql in _SUFFIXES.items():
        by_suffix = examples.groupBy(xxhash64(expr(suffix_sql)).alias(suffix))
        frequency = (count("*") / max(n_examples, 1)).alias(f"{suffix}_frequency")
        suffix_tables[suffix] = materialize(
            by_suffix.agg(frequency, lift.alias(f"{suffix}_lift"))
        )
    training_data = materialize(
        _with_features(examples, suffix_tables).select(*FEATURES, "blocked")
    )
    return UrlClassifier(
        fit_boosted_trees(training_data, FEATURES, "blocked"), suffix_tables
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, the model's ``block_probability`` and the ``verdict``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL
    is blocked when its probability exceeds ``threshold``. The pages are not shuffled.
    """
    urls = pages.select(
        struct("*").alias("page"), coalesce("url", lit("")).alias("url")
    )
    scored_urls = _with_features(
        _with_host_and_path(urls), classifier.suffix_tables
    ).select(
        "page",
        "host",
        "path",
        _best_matching_rule(rules).alias("decided"),
        classifier.trees.probability().alias("p"),
    )
    model_verdict = when(col("p") > threshold, "block").otherwise("allow")
    page = (
        col("page")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("decided.rule"))
        .withField("verdict", coalesce("decided.verdict", model_verdict))
        .withField("block_probability", col("p"))
    )
    return scored_urls.select(page.alias("page")).select("page.*")


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if a word in its host is a keyword."""
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return _with_host_and_path(pages.select("url")).select(
        "url", has_keyword.alias("blocked")
    )


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    host = translate(
        regexp_extract("url", _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return urls.withColumns(
        {"host": host, "path": regexp_extract("url", _HOST_AND_PATH_PATTERN, 2)}
    )


def _with_features(urls: DataFrame, suffix_tables: dict[str, DataFrame]) -> DataFrame:
    for suffix, table in suffix_tables.items():
        urls = urls.withColumn(suffix, xxhash64(expr(_SUFFIXES[suffix]))).join(
            broadcast(table), suffix, "left"
        )
        urls = urls.fillna(0.0, table.columns[1:])
    lexical_features = {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    return urls.withColumns(
        lexical_features
        | {"entropy": _entropy("url"), "host_entropy": _entropy("host")}
    )


def _entropy(column: str) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    distinct_chars = array_remove(array_distinct(split(column, "")), "")
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(column, char)) / length(column)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    best_match = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_result)
    return best_match


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict, using the site rules with a spam-host classifier as fallback."""
    pages = datasets.read_pages(spark, data_dir).select("page_id", "url")
    classified_pages = classify_urls(
        pages, fit_url_classifier(label_by_host_words(pages)), SITE_RULES
    )
    return classified_pages.drop("url").withColumn(
        "block_probability", F.round("block_probability", 4)
    )


URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT *, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || parts.host, '.' || r.host) AND starts_with(parts.path, r.path)
) AS rule
FROM parts
"""
