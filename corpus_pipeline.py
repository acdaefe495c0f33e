"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept.  All but the last return the
columns of ``documents``; the last returns the pieces of the training sequences with their
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.language import fit_language_model, identify_language, sample_labelled
from spendscope.llm.packing import pack_documents
from spendscope.llm.quality_rules import judge_quality
from spendscope.llm.secrets import find_secrets, learn_secrets, redact
from spendscope.llm.shared import shared_folder
from spendscope.llm.simhash import first_of_each_group
from spendscope.llm.word_ids import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    model = fit_language_model(*sample_labelled(docs, "doc_id", "text", "lang"))
    return identify_language(docs, model).where(~F.col("rejected")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each_group(docs, shingle_words=3, max_distance=2)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of each secret."""
    masked = redact(find_secrets(docs, learn_secrets(docs)))
    return masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, keeping each result as Parquet in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
