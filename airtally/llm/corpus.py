"""Readers for a corpus folder, which contains one Parquet file or folder per table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{corpus_dir}/pages.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels table (`doc_id`, `quality` and `toxic`), excluding the holdout set."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet").filter(~is_held_out())


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 25% holdout set, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def tokenizer_file(name: str) -> str:
    """Return the path of `name` in the folder given by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
