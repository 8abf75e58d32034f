"""Pseudonymise PII with synthetic values of the same kind, using only built-in SQL functions.

A surrogate is derived from a secret and the entity's value, so it is consistent across documents and
mention variants, and guesses cannot be verified without the secret. It preserves the format: case,
separators, country code, top-level domain, a card's network digit and a valid check digit. A given
name maps to another of the same gender and script, and any other name keeps its script, vowel
pattern and gendered suffix. Different entities never share a surrogate, and apart from given
names no surrogate collides with a real value in the corpus.

A null text stays null, and a text without PII is unchanged. Every row is rewritten from its own
text, regardless of its id. Other columns pass through, except ``n_replaced``, which is overwritten.
"""

import hashlib
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    least,
    left,
    length,
    lit,
    map_from_entries,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    row_number,
    sha2,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from salesflow.llm import datasets
from salesflow.llm.frames import with_row_key, stage
from salesflow.llm.pii_entities import (
    COUNTRY_CODE_PATTERN,
    GIVEN_NAMES,
    REPLACEABLE_PATTERN,
    split_characters,
    find_mentions,
    luhn_sum,
    may_have_mentions,
)

# Replacement alphabet for each character class. The first matching class applies.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αειο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجدرسفكلمن",
    r"\p{IsHan}": "安白方高何江金林明宁石田文夏叶",
    r"\p{L}": "bcdfghklmnprstvz",
}
# Slavic, Greek and Icelandic family name suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = (
    r"(?<=..)(?:[ое]ва?|ина?|ская|ский|ος|ης|ας|ου|sk[ai]|ov[aá]?|dóttir|son)\z"
)
# After this many collisions a format is considered exhausted, and each further retry adds one character.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def replace_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Replace each PII mention in ``text`` with a surrogate, and add the replacement count as ``n_replaced``.

    Only documents with a match are shuffled. A key derived from ``secret`` appears in the query
    plans, so the job's logs are as sensitive as the secret.
    """
    is_candidate = may_have_mentions(col("text"))
    unchanged = struct("*").withField("n_replaced", lit(0).cast("long"))
    clean_docs = (
        docs.where(~is_candidate)
        .select(unchanged.alias("document"))
        .select("document.*")
    )
    return _replace_mentions(
        stage(with_row_key(docs.where(is_candidate))),
        hashlib.sha256(secret.encode()).hexdigest(),
    ).union(clean_docs)


def _replace_mentions(candidate_docs: DataFrame, secret_key: str) -> DataFrame:
    mentions = stage(find_mentions(candidate_docs.select("key", "document.text")))
    variants = stage(mentions.drop("key").distinct())
    surrogates = assign_surrogates(
        variants.select("kind", "value").distinct(), secret_key
    )
    replacements = variants.join(surrogates, ["kind", "value"]).select(
        "mention", _match_mention_format().alias("spelled")
    )
    # Both sides are plain scans, so adaptive execution can split the skewed partition of a very common mention.
    doc_replacements = stage(
        mentions.select("key", "mention").join(stage(replacements), "mention")
    )
    entries = collect_set(struct("mention", "spelled"))
    replacement_maps = doc_replacements.groupBy("key").agg(
        map_from_entries(entries).alias("table")
    )

    text = col("document.text")
    replacement_map = col("table")
    matches = when(
        replacement_map.isNotNull(),
        regexp_extract_all(text, lit(REPLACEABLE_PATTERN), 0),
    )
    docs_with_matches = candidate_docs.join(replacement_maps, "key", "left").select(
        "document", "table", matches.alias("found")
    )
    segments = zip_with(
        split(text, REPLACEABLE_PATTERN),
        "found",
        lambda prefix, mention: concat(
            prefix, coalesce(try_element_at(replacement_map, mention), mention, lit(""))
        ),
    )
    n_replaced = array_size(
        F.filter(
            "found",
            lambda mention: try_element_at(replacement_map, mention).isNotNull(),
        )
    )
    document = (
        col("document")
        .withField(
            "text",
            when(replacement_map.isNull(), text).otherwise(array_join(segments, "")),
        )
        .withField("n_replaced", coalesce(n_replaced, lit(0)).cast("long"))
    )
    return docs_with_matches.select(document.alias("document")).select("document.*")


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Add a ``surrogate`` to distinct rows of ``kind`` and ``value``.

    A candidate is generated for each entity and accepted unless it collides with a real value, an assigned
    surrogate, or the candidate of an entity that sorts first. The few collisions are retried until none remain.
    """
    name_mapping = _build_given_name_mapping(secret_key)
    is_given_name = col("value").isin(*name_mapping)
    mapped_name = try_element_at(
        str_to_map(lit(",".join(map(":".join, name_mapping.items())))), col("value")
    )
    assigned = [entities.where(is_given_name).withColumn("surrogate", mapped_name)]
    pending = entities.where(~is_given_name)
    reserved = entities.select(col("value").alias("surrogate"))

    collision_window = Window.partitionBy("surrogate").orderBy(
        asc_nulls_first("kind"), "value"
    )
    is_accepted = (row_number().over(collision_window) == 1) & ~col("surrogate").isin(
        *name_mapping
    )
    candidate = _generate_surrogate(secret_key)
    for attempt in count():
        candidates = pending.withColumn("attempt", lit(attempt)).select(
            "kind", "value", candidate.alias("surrogate")
        )
        combined = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).withColumn("wins", is_accepted)
        checked_candidates = stage(combined.where(col("kind").isNotNull()))
        assigned.append(checked_candidates.where("wins").drop("wins"))
        pending = checked_candidates.where("NOT wins")
        reserved = reserved.union(assigned[-1].select("surrogate"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)


def _build_given_name_mapping(secret_key: str) -> dict[str, str]:
    """Map each given name to the next of the same gender and script, in a cycle ordered by a keyed hash."""
    cycles = (
        sorted(
            map(str.lower, names),
            key=lambda name: hashlib.sha256(f"{secret_key}|{name}".encode()).digest(),
        )
        for names in GIVEN_NAMES.values()
    )
    return dict(
        chain.from_iterable(
            zip(cycle, [*cycle[1:], cycle[0]], strict=True) for cycle in cycles
        )
    )


def _generate_surrogate(secret_key: str) -> Column:
    """Generate a deterministic candidate surrogate from the row's ``kind``, ``value`` and ``attempt``."""
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")

    def keyed_hash(seed: Column, index: Column) -> Column:
        digest = sha2(concat_ws("|", lit(secret_key), seed, index), 256)
        return conv(substring(digest, 1, 7), 16, 10).cast("int")

    def substitute_characters(text: Column, seed: Column) -> Column:
        def replace(character: Column, index: Column) -> Column:
            alphabet = coalesce(
                *(
                    when(character.rlike(char_class), letters)
                    for char_class, letters in _ALPHABETS.items()
                )
            )
            return coalesce(
                substr(
                    alphabet, keyed_hash(seed, index) % length(alphabet) + 1, lit(1)
                ),
                character,
            )

        return array_join(transform(split_characters(text), replace), "")

    def pad_and_substitute(
        text: Column, pad_chars: str, seed: Column = value
    ) -> Column:
        padding = left(
            repeat(lit(pad_chars), attempt),
            attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1,
        )
        return substitute_characters(
            concat(text, padding), concat_ws("|", kind, seed, attempt)
        )

    def generate_octet(digits: Column, index: Column) -> Column:
        width = when(
            attempt < _MAX_FORMAT_PRESERVING_ATTEMPTS, length(digits)
        ).otherwise(4)
        range_start, range_size = (
            element_at(lit(lookup), width)
            for lookup in ([1, 10, 100, 1], [9, 90, 124, 223])
        )
        return (
            range_start + keyed_hash(concat_ws("|", value, attempt), index) % range_size
        ).cast("string")

    suffix = regexp_extract(value, _GENDERED_SUFFIX_PATTERN, 0)
    stem = regexp_replace(value, _GENDERED_SUFFIX_PATTERN, "")
    local_part, domain, tld = (
        regexp_extract(value, r"(.*)(@.*)(\.[^.]*)", group) for group in (1, 2, 3)
    )
    account = concat(
        left(value, lit(1)), pad_and_substitute(substr(value, lit(3)), "0")
    )
    check_digit = pmod(-luhn_sum(concat(account, lit("0"))), lit(10)).cast("string")
    # Avoid a leading 0, 1 or 9, so the digit is valid for both telephone area codes and social security numbers.
    leading_digit = (2 + keyed_hash(value, attempt) % 7).cast("string")
    # Once an IP address's format is exhausted, octets may have any width. If collisions persist, append a port.
    port = when(
        attempt >= 2 * _MAX_FORMAT_PRESERVING_ATTEMPTS,
        concat(lit(":"), keyed_hash(value, attempt) % 65536),
    )
    return (
        when(kind == "name", concat(pad_and_substitute(stem, "na", seed=stem), suffix))
        .when(
            kind == "email",
            concat(
                pad_and_substitute(local_part, "0"),
                substitute_characters(domain, domain),
                tld,
            ),
        )
        .when(
            kind == "ip",
            concat_ws(
                "",
                array_join(transform(split(value, r"\."), generate_octet), "."),
                port,
            ),
        )
        .when(kind == "card", concat(account, check_digit))
        .otherwise(
            concat(leading_digit, pad_and_substitute(substr(value, lit(2)), "0"))
        )
    )


def _match_mention_format() -> Column:
    """Format the row's ``surrogate`` with the case, or the country code and separators, of its ``mention``."""
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")

    def match_case(character: Column, index: Column) -> Column:
        original_char = substr(mention, least(index + 1, length(mention)), lit(1))
        return when(original_char.rlike(r"\p{Lu}"), upper(character)).otherwise(
            character
        )

    country_code = regexp_extract(mention, rf"\A{COUNTRY_CODE_PATTERN}", 0)
    number = substr(mention, length(country_code) + 1)

    def replace_digit(character: Column, index: Column) -> Column:
        digit_position = regexp_count(left(number, index + 1), lit(r"\d"))
        return when(
            character.rlike(r"\d"), substr(surrogate, digit_position, lit(1))
        ).otherwise(character)

    formatted_text = array_join(transform(split_characters(surrogate), match_case), "")
    formatted_number = array_join(
        transform(split_characters(number), replace_digit), ""
    )
    extra_digits = substr(surrogate, length("value") + 1)
    return when(kind.isin("name", "email", "ip"), formatted_text).otherwise(
        concat(country_code, formatted_number, extra_digits)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of mentions replaced.

    The secret is read from ``spark.salesflow.surrogateSecret``; the default is only suitable for sample data.
    """
    secret = spark.conf.get("spark.salesflow.surrogateSecret", "sample data")
    return replace_pii(
        datasets.read_documents(spark, data_dir).select("doc_id", "text"), secret
    )
