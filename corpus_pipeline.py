"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm import jobs, secrets
from ordercast.llm.mixing import mix_layout, mixed_documents
from ordercast.llm.quality import score_quality
from ordercast.llm.simhash import simhash_groups
from ordercast.session import work_folder
from ordercast.sources.tables import read_table


def with_lengths(docs: DataFrame) -> DataFrame:
    """Let n_chars follow a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def row_key() -> Column:
    """Tells documents apart by id and text, as ids may be null or repeat; null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("mark"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose quality score reaches the acceptance level.

    Without labels of both kinds for these documents nothing can be told apart, which is an error.
    """
    model = jobs.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    if model.weights is None and not docs.isEmpty():
        raise ValueError("the labels mark no good or no bad documents to learn from")
    return (score_quality(docs, model).where(F.col("quality_score") >= jobs.ACCEPT)
            .drop("quality_score"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of repeated rows one stays.  A document without an id stays if its whole group has none.
    """
    keyed = docs.withColumn("__row", row_key())
    first = (simhash_groups(keyed, key="__row").where("__row = component_id")
             .select("__row").distinct())
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret by a mark; every document stays."""
    return with_lengths(secrets.redact_secrets(docs, secrets.learn_randomness(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight gives it; texts taken twice are two rows."""
    keyed = docs.withColumn("__row", row_key())
    mixed = mixed_documents(keyed, mix_layout(keyed, key="__row"), key="__row")
    return with_lengths(mixed.select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the token ids of all documents out in sequences of 1,024.

    A sequence is the ``ids`` of the rows with its sequence_id, in the order of offset.
    """
    return jobs.pack_tokens(docs)


STAGES = [("quality", drop_poor_texts), ("near_duplicates", drop_near_duplicates),
          ("secrets", redact_secrets), ("mixing", mix_to_weights), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
