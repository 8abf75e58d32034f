"""Turn crawled documents into token shards for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input schema, including any extra columns. Empty input produces empty output.
See ``salesflow.llm`` for details of each method.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm import datasets
from salesflow.llm.decontamination import drop_contaminated
from salesflow.llm.frames import stage
from salesflow.llm.jaccard_join import drop_near_duplicates
from salesflow.llm.mixing import build_language_mixture
from salesflow.llm.quality_rules import drop_low_quality, build_quality_rules
from salesflow.llm.token_shards import export_and_verify
from salesflow.session import create_session_builder
from salesflow.sources.parquet import create_scratch_dir

# Fraction of the cleaned tokens to keep in the mixture. The remainder is headroom for meeting the
# target weights without repeating documents.
MIX_BUDGET = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (junk, toxic, null or empty text). Duplicates get the same result."""
    return drop_low_quality(
        docs, build_quality_rules(docs, datasets.labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with no id or no words never match."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts are kept, and duplicates get the same result."""
    return drop_contaminated(docs, datasets.read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the language weights. Texts with no words are excluded."""
    return build_language_mixture(
        docs, datasets.labels(spark, sf_dir), MIX_BUDGET, max_rate=1.0
    ).sample()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token shards and return each row's location and checksum. Null text is treated as empty.

    Shards go to the new directory set by ``spark.salesflow.tokenFolder``, or to a scratch directory if unset.
    """
    output_dir = (
        spark.conf.get("spark.salesflow.tokenFolder", None)
        or f"{create_scratch_dir(spark)}/tokens"
    )
    return export_and_verify(docs, output_dir)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_shards", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each stage's output as Parquet."""
    docs = datasets.read_documents(spark, sf_dir)
    for _, stage_fn in PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into token shards for training."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    args = parser.parse_args()
    spark = (
        create_session_builder("corpus-pipeline")
        .config("spark.salesflow.tokenFolder", args.output)
        .getOrCreate()
    )
    n_docs, n_tokens = (
        run_pipeline(spark, args.data_dir)
        .selectExpr("count(*)", "zeroifnull(sum(n_tokens))")
        .first()
    )
    print(f"wrote {n_docs} documents with {n_tokens} tokens to {args.output}")


if __name__ == "__main__":
    main()
