"""Helpers for reading the corpus tables in a data directory and locating the vocabulary."""

import os

from pyspark.sql import DataFrame, SparkSession

from salesflow.sources.datasets import get_dataset_path
from salesflow.sources.parquet import parquet_scan


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return parquet_scan(spark, get_dataset_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
    return parquet_scan(spark, get_dataset_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return parquet_scan(spark, get_dataset_path(data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data: ``item_id`` and ``text``."""
    return parquet_scan(spark, get_dataset_path(data_dir, "benchmark"))


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
