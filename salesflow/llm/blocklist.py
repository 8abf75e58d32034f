"""Learn the blocklist for the toxicity quality rule from human-labelled documents.

Case and ASCII punctuation are ignored, and null text is treated as empty. Labels with a null value or
no matching document are skipped. Exact duplicates and most near duplicates count once, so their ordinary
words do not appear predictive. The blocklist is empty unless there are both toxic and non-toxic examples.

Every language with toxic examples also needs non-toxic ones, or its common words would be blocklisted.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode

from salesflow.llm.batches import Columns, map_partitions, map_rows
from salesflow.llm.frames import stage, select_text_columns, join_sampled_labels
from salesflow.llm.words import build_shingle_sets, hash_whitespace_tokens

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_MAX_WORD_BYTES = 64
_SHINGLE_WORDS = 5


def normalize_words(text: str | None) -> list[bytes]:
    """Split text into lowercase UTF-8 words without punctuation, for matching against a blocklist."""
    return (text or "").lower().encode().translate(_PUNCTUATION_TO_SPACES).split()


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    min_docs: int = 5,
    min_ratio: float = 10.0,
    max_words: int = 5_000,
) -> list[str]:
    """Return words found in at least ``min_docs`` toxic documents and ``min_ratio`` times rarer in non-toxic ones.

    ``labels`` has ``doc_id`` and ``toxic`` columns, and at most ``max_labels`` rows are sampled. The result has
    at most ``max_words`` words of up to 64 bytes each, in descending order of toxic document frequency.
    """

    def extract_distinct_words(text: str | None, toxic: bool) -> Iterator[tuple]:
        yield [
            word for word in set(normalize_words(text)) if len(word) <= _MAX_WORD_BYTES
        ], toxic

    labelled = join_sampled_labels(
        select_text_columns(docs), labels, "toxic", max_labels
    )
    examples = stage(
        _dedup_examples(labelled.select("text", col("toxic").cast("boolean")))
    )
    count_exprs = count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias(
        "n_harmless"
    )
    n_toxic, n_harmless = examples.agg(*count_exprs).first()
    if not n_toxic or not n_harmless:
        return []

    words = map_rows(
        examples, extract_distinct_words, "words array<binary>, toxic boolean"
    )
    doc_freqs = (
        words.select(explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(*count_exprs)
    )
    # Add-one smoothing on the non-toxic counts keeps a common word from looking rare when labels are few.
    ratio = (col("n_toxic") / n_toxic) / ((col("n_harmless") + 1) / (n_harmless + 1))
    toxic_words = doc_freqs.where((col("n_toxic") >= min_docs) & (ratio >= min_ratio))
    return [
        row.word.decode()
        for row in toxic_words.orderBy(desc("n_toxic"), "word")
        .limit(max_words)
        .collect()
    ]


def _dedup_examples(examples: DataFrame) -> DataFrame:
    """Keep one ``text`` per label and MinHash (minimum shingle hash), which near duplicates usually share."""

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles = build_shingle_sets(
                hash_whitespace_tokens(batch["text"]), _SHINGLE_WORDS
            )
            minhashes = [
                shingles.of(row)[:1].tobytes() for row in range(batch.num_rows)
            ]
            yield {"family": minhashes, "toxic": batch["toxic"], "text": batch["text"]}

    hashed = map_partitions(
        examples, add_minhash, "family binary, toxic boolean, text string"
    )
    return (
        hashed.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )
