"""Readers for corpus tables and the BPE vocabulary file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm.bpe import Vocabulary

DEFAULT_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read the table at ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from ``path``, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary, or set TOKENIZER_DIR to find {DEFAULT_VOCABULARY}"
        )
    return Vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
