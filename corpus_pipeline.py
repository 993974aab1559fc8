"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``docs``; ``run`` writes every stage's result under
the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacsloom.llm import decontamination, language_id, near_duplicates, packing, secrets
from pacsloom.llm.text import text_key
from pacsloom.session import work_path
from pacsloom.sources.tables import read_table


def _keyed(found: DataFrame) -> DataFrame:
    """Results by document row, under names that no table of documents uses."""
    return found.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})


def _same_row() -> F.Column:
    return F.col("doc_id").eqNullSafe(F.col("_doc")) & (text_key() == F.col("_key"))


def _row_columns(doc_id: F.Column, key: F.Column) -> list[F.Column]:
    """Columns without nulls that name a document row."""
    return [F.coalesce(doc_id, F.lit(0)).alias("_doc"), doc_id.isNull().alias("_no_doc"), key.alias("_key")]


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    found = language_id.identify_language(docs, language_id.train(docs))
    rejected = _keyed(found.filter("rejected").select("doc_id", "text_key"))
    return docs.join(rejected, _same_row(), "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the least id of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = found.groupBy("group_key").agg(F.min(order).alias("first"))
    # Joined and told apart by the same columns, the texts are shuffled once.
    row = ["_doc", "_no_doc", "_key"]
    kept = first.select(*_row_columns(F.col("first.doc_id"), F.col("first.text_key")))
    rows = docs.select("*", *_row_columns(F.col("doc_id").cast("long"), text_key()))
    return rows.join(kept, row).dropDuplicates([*row, "text"]).drop(*row)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = read_table(spark, folder, "benchmark", ["item_id", "text"])
    found = decontamination.find_contamination(docs, benchmark)
    return docs.join(_keyed(found.filter("contaminated").select("doc_id", "text_key")), _same_row(), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    model = secrets.train(secrets.labelled_tokens(docs))
    return secrets.redact_documents(docs, model)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", drop_unknown_language),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
