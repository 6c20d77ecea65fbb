"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns the documents
it keeps, with the columns of ``documents``; the last one returns the packed
pieces.  ``run`` writes every stage's result as Parquet below the session's
shared folder and starts the next stage from those files, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import remove_contaminated
from tessera.llm.packing import pack_documents
from tessera.llm.pseudonyms import pseudonym_key, pseudonymise
from tessera.llm.quality_model import keep_good_documents
from tessera.llm.simhash import keep_one_of_each_group
from tessera.session import run_folder
from tessera.sources.tables import read_table

END_ID = 1


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones among them, predicts to be good."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms and n_chars brought in line."""
    changed = pseudonymise(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in pieces packed into sequences of at most 2048 tokens."""
    return pack_documents(docs, end_id=END_ID)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_documents),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
