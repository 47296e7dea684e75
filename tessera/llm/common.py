"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def utf8(column: str | Column) -> Column:
    """The column's text as UTF-8 bytes; null counts as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def word_tokenizer() -> str:
    """Path of the BPE file with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)


def stored_compactly(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Zstandard-compressed Parquet in the shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def send_small_batches(spark: SparkSession) -> None:
    """Send at most 1,000 rows at a time to Python workers, from now on in this session: texts are long rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
