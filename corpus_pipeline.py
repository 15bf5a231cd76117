"""Turn raw documents into training tokens, stage by stage.

Each stage takes the documents its predecessor kept and returns the same
columns; the last one adds the tokens. ``run`` writes every stage as Parquet
to the shared work folder and reads it again, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.compression import keep_good_documents
from tallyspark.llm.mixing import mix_documents
from tallyspark.llm.near_copies import drop_near_copies
from tallyspark.llm.surrogates import replace_personal_data
from tallyspark.llm.transducer import encode_documents
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table

# Secret behind the surrogates. Without one, each run draws its own; set and keep one if runs must agree.
SURROGATE_KEY: str | None = None


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or incompressible."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_personal_data(docs, SURROGATE_KEY).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources, languages and topics by their target weights."""
    return mix_documents(docs).where("kept").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
