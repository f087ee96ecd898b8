"""Raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the rows for the next
one; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabspark.llm.common import read_table, tokenizer_path
from tabspark.llm.decontamination import drop_contaminated
from tabspark.llm.near_duplicates import keep_one_per_group
from tabspark.llm.packing import pack_documents
from tabspark.llm.personal_data import mask_personal_data
from tabspark.llm.toxicity import drop_toxic
from tabspark.session import work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's rows are written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
