"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, data folder).  Its result is stored as
Parquet and read again as the next stage's documents, so a stage that fails can be run
again by itself.  All stages but the last return documents with their columns as they were.
Documents without any letter, null texts among them, go with the unknown languages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.language_id import language_of, train_languages
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.sequence_packing import packed_documents, tokenizer_path
from tessera.llm.source_mixing import mix_documents
from tessera.llm.toxicity import THRESHOLD, labelled_texts, toxicity_of, train_toxicity
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _in_small_batches(spark: SparkSession) -> None:
    """Let Spark send at most 2000 texts at once to Python, unless the session says otherwise.

    Its own default of 10,000 rows is meant for numbers; whole texts fill the workers' memory.
    """
    if spark.conf.get(_BATCH_ROWS, None) is None:
        spark.conf.set(_BATCH_ROWS, "2000")


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that read like those labelled toxic."""
    _in_small_batches(spark)
    model = train_toxicity(labelled_texts(documents, read_table(spark, data_dir, "labels")))
    return documents.where(toxicity_of(documents, model)["score"] < THRESHOLD)


def drop_unknown_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents without letters, and those that fit none of the known languages."""
    _in_small_batches(spark)
    return documents.where(~language_of(documents, train_languages(documents))["rejected"])


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _in_small_batches(spark)
    return drop_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Place all token pieces in sequences of fixed length."""
    _in_small_batches(spark)
    return packed_documents(documents, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of ``data_dir``."""
    folder = new_work_dir(spark, "corpus")
    documents = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{k}")
        documents = spark.read.parquet(f"{folder}/{k}")
    return documents
