"""Detect PII in text with built-in SQL functions: contact details, account numbers and names.

A *mention* is a matched span of text. Its *value* is the mention normalised for case and separators, so
all variants of an entity share one value. Names are detected by a preceding title or a known given
name, and each word of a name is a separate mention.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    translate,
    upper,
    when,
)

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika Olivia
        Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alexander Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George
        Hans Jacques James Javier John José Joseph Juan Klaus Louis Lukas Manuel Matthew Michael Miguel Nicolas
        Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}
# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Monsieur",
    "Madame",
    "Sr",
    "Sra",
)

COUNTRY_CODE_PATTERN = r"\+(?:\d{1,3}(?=\D)|\d)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
# Issuer prefixes and lengths of Visa, Mastercard, American Express and Discover cards.
_CARD_ISSUER_PATTERN = (
    r"\A(?:4\d{15}|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|6(?:011|5\d\d)\d{12})\z"
)
# The first matching pattern determines the kind. A card number must also pass the Luhn check or match an
# issuer's format, since a number with one mistyped digit fails the check but still leaks the other digits.
PATTERNS = {
    "email": rf"[\p{{L}}\p{{N}}]{_EMAIL_LOCAL_CHAR}{{0,63}}+@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
    "ip": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
}

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NUMERIC_PII_PATTERN = "|".join(
    pattern for kind, pattern in PATTERNS.items() if kind != "email"
)
_STRUCTURED_PII_PATTERN = rf"{PATTERNS['email']}|(?=[\d+(])(?:{_NUMERIC_PII_PATTERN})"
_NAME_WORD_PATTERN = rf"\p{{Lu}}\p{{L}}{{1,40}}+(?!{_EMAIL_LOCAL_CHAR}{{0,63}}+@)"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME_PATTERN = (
    f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)}) "
)
_FAMILY_NAME_PATTERN = (
    rf"(?:\p{{Lu}}\. |[OD]['’])?{_NAME_WORD_PATTERN}(?:-{_NAME_WORD_PATTERN})?"
)
_FULL_NAME_PATTERN = rf"(?=\p{{Lu}})(?:(?:{_TITLE_PATTERN}){{1,3}}(?:{_NAME_WORD_PATTERN} )?|(?:{_GIVEN_NAME_PATTERN}){{1,2}}){_FAMILY_NAME_PATTERN}"

# The first pattern detects a document's entities; the second matches candidate references to them anywhere in it.
DETECTION_PATTERN = rf"{_START}(?:{_STRUCTURED_PII_PATTERN}|{_FULL_NAME_PATTERN}){_END}"
REPLACEABLE_PATTERN = (
    rf"{_START}(?:{_STRUCTURED_PII_PATTERN}|{_NAME_WORD_PATTERN}){_END}"
)
# A number labelled as a reference (order, invoice, etc.) counts as a card only if it passes the Luhn check.
_REFERENCE_NUMBER_PATTERN = rf"(?i)\b(?:order|invoice|tracking|serial)(?: (?:no|number|id))?[ .:#]{{1,3}}({PATTERNS['card']}){_END}"
# Every detected entity contains one of these fragments, which are several times faster to search for.
_PREFILTER_PATTERN = rf"(?=[@+\d\p{{Lu}}])(?:@|\+\d|\d\d\d|\d\.\d|{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN})"


def may_have_mentions(text: Column) -> Column:
    """Return whether the text may contain PII. False means it is null or ``find_mentions`` would find nothing."""
    return when(
        text.rlike(_PREFILTER_PATTERN), text.rlike(DETECTION_PATTERN)
    ).otherwise(False)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Given rows of ``key`` and ``text``, return one row per mention: ``key``, ``mention``, ``kind`` and ``value``."""
    reference_numbers = F.filter(
        regexp_extract_all("text", lit(_REFERENCE_NUMBER_PATTERN)),
        lambda number: ~_passes_luhn(number),
    )
    matches = array_except(
        regexp_extract_all("text", lit(DETECTION_PATTERN), 0), reference_numbers
    )
    matches_df = texts.select("key", explode(matches).alias("match"))
    match = col("match")
    kind = col("kind")
    mention = col("mention")
    kind_cases = (
        when(match.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in PATTERNS.items()
    )
    name_words = array_except(
        regexp_extract_all(match, lit(_NAME_WORD_PATTERN), 0), lit(list(TITLES))
    )
    # A name may also appear in uppercase, for example in a heading.
    variants = when(
        kind == "name",
        array_union(name_words, transform(name_words, lambda word: upper(word))),
    )
    mentions = matches_df.withColumn("kind", coalesce(*kind_cases, lit("name"))).select(
        "key", "kind", explode(variants.otherwise(array(match))).alias("mention")
    )
    digits = regexp_replace(mention, rf"\A{COUNTRY_CODE_PATTERN}|\D", "")
    value = when(kind.isin("email", "name", "ip"), lower(mention)).otherwise(digits)
    is_card = col("value").rlike(_CARD_ISSUER_PATTERN) | _passes_luhn(mention)
    return mentions.withColumn("value", value).where(
        when(kind == "card", is_card).otherwise(True)
    )


def _passes_luhn(number: Column) -> Column:
    return luhn_sum(regexp_replace(number, r"\D", "")) % 10 == 0


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, doubling every second digit from the right. A valid number's sum is divisible by 10."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return aggregate(
        transform(split_characters(reverse(digits)), luhn_term),
        lit(0),
        lambda acc, term: acc + term,
    )
