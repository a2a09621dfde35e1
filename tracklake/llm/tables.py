"""Input tables and files for the corpus queries and pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.byte_bpe import BytePairTokenizer
from tracklake.llm.toxicity import ToxicityModel
from tracklake.sources.folder import Folder

VOCABULARY = "byte_bpe_50k.tiktoken"

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. A single small file is repartitioned to use all cores instead of one."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, data_dir).size(f"{name}.parquet") <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def held_out() -> Column:
    """Flag the 25% of documents held out from all model training for evaluation."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2)).alias(
        "held_out"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the `documents` in `data_dir` that have `labels` and are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return ToxicityModel.fit(
        read_table(spark, data_dir, "documents"), labels.filter(~held_out())
    )


def load_standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the 50k byte-level BPE tokenizer from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return BytePairTokenizer(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
