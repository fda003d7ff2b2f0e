"""Read tokenizer files once and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from keelstar.sources.filesystem import SharedPath

# Bytes of text to tokenize at a time. Larger slices have a higher proportion of duplicate words.
ENCODING_SLICE_BYTES = 8 * 1024 * 1024


def tokenizer_path(name: str) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the JSON of a ``tokenizers`` file. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(SharedPath(spark, path).read_text())
