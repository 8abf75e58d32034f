"""Tests for URL parsing, site rule matching and the boosted-tree URL classifier."""

import random
import re
import string

from pyspark.sql.functions import col, expr

from salesflow.llm.boosting import fit_boosted_trees
from salesflow.llm.url_filter import (
    SITE_RULES,
    SPAM_WORDS,
    URL_RULES_SQL,
    fit_url_classifier,
    classify_urls,
    url_verdicts,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    get_executed_plan,
    generate_words,
    query_corpus,
    with_clashing_columns,
)
from tests.samples import make_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic (url, blocked) rows. Blocked URLs have a random host, a suspicious TLD or many query parameters."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        domain, *path_segments = generate_words(rng.getrandbits(32), rng.randint(2, 4))
        tld = rng.choice(["example", "test"])
        query = rng.choice(["", "?page=2"])
        variant = rng.randrange(6)
        if variant == 0:
            domain = "".join(
                rng.choices(string.ascii_lowercase + string.digits * 2, k=18)
            )
        elif variant == 1:
            tld = "invalid"
        elif variant == 2:
            query = "?" + "&".join(f"{name}=1" for name in "abcd")
        rows.append(
            (f"https://{domain}.{tld}/{'/'.join(path_segments)}{query}", variant < 3)
        )
    return rows


def test_boosting_learns_feature_interaction(spark):
    grid = spark.range(900).selectExpr(
        "id % 30 AS x", "id div 30 AS y", "1 AS constant"
    )
    examples = grid.withColumn("label", expr("x > 9 AND y <= 19 OR x > 24"))
    model = fit_boosted_trees(examples, ["constant", "x", "y"], "label", n_trees=3)
    assert examples.where((model.probability() > 0.5) != col("label")).isEmpty()


def test_classifies_held_out_urls_without_python_udf_or_shuffle(spark):
    classifier = fit_url_classifier(
        make_df(
            spark,
            [*generate_labelled_urls(0, 1500), (None, True), ("x", None)],
            LABELLED_URL_SCHEMA,
        ),
        1200,
    )
    predictions = classify_urls(
        make_df(spark, generate_labelled_urls(1, 500), LABELLED_URL_SCHEMA), classifier
    )
    assert (
        predictions.where((col("verdict") == "block") == col("blocked")).count() >= 490
    )
    assert not re.search("Python|Arrow|Exchange hash", get_executed_plan(predictions))


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "a/" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "http://WWW.Example.NET/en/x?a#b",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://É\n.ORG/fr/\n#://example.net/", "É\n.org", "/fr/\n", "org/fr/", "allow"),
        ("://a.example.com/de/", "a.example.com", "/de/", "example.com/de/", "block"),
        (f"http://cabinet{long_path}", "cabinet", long_path, None, "allow"),
    ] * 2
    untrained_model = fit_url_classifier(make_df(spark, [], LABELLED_URL_SCHEMA))
    pages = with_clashing_columns(
        make_df(spark, [case[:1] for case in cases], "url string"),
        "host",
        "length",
        "page",
    )
    predictions = classify_urls(pages, untrained_model, SITE_RULES).where(
        "length = 'mine' AND page = 'mine'"
    )
    assert_rows(predictions.select("url", "host", "path", "rule", "verdict"), cases)
    assert_rows(classify_urls(pages.limit(0), untrained_model), [])
    trained_model = fit_url_classifier(
        make_df(
            spark,
            [(case[0], case[-1] == "block") for case in cases * 9],
            LABELLED_URL_SCHEMA,
        )
    )
    assert classify_urls(pages, trained_model).where(
        col("block_probability").between(0, 1)
    ).count() == len(cases)


def test_sample_pages_match_reference_sql_and_expected_verdicts(spark, medium_dir):
    verdicts = url_verdicts(spark, medium_dir)
    assert_rows(
        verdicts.select("page_id", "host", "path", "rule"),
        query_corpus(medium_dir, URL_RULES_SQL),
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in SITE_RULES}
    for page in verdicts.collect():
        is_spam = not set(SPAM_WORDS).isdisjoint(re.split("[.-]", page.host))
        assert page.verdict == verdict_by_rule.get(
            page.rule, "block" if is_spam else "allow"
        )
