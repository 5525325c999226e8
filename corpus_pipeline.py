"""From raw documents to packed training sequences, as stages that are written and read again.

``python corpus_pipeline.py TABLES OUTPUT`` runs it on the ``documents`` of a folder of tables.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm import benchmark_leaks, language_id, near_duplicates, packing, personal_data
from bankwatch.llm.texts import documents, saved


# Stages decide on rows, not on ids, which can repeat.
ROW = "_pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, written so that the keys stay the same."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(keyed: DataFrame, removed: DataFrame) -> DataFrame:
    """Drop the rows with these keys; the few keys are written first, so that Spark knows how many."""
    return keyed.join(saved(removed.select(ROW).distinct()), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    keyed = _keyed(docs)
    found = language_id.identify(keyed, language_id.train_model(keyed, ROW), ROW, declared=F.col("lang"), host=F.col("source"))
    return _without(keyed, found.where(~F.col("kept")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed = _keyed(docs)
    return _without(keyed, near_duplicates.near_duplicate_groups(keyed, id_column=ROW).where(~F.col("kept")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    keyed = _keyed(docs)
    return _without(keyed, benchmark_leaks.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and place them in training sequences."""
    return packing.pack_pieces(packing.tokenized_pieces(docs, packing.default_vocabulary()))


STAGES = [("language", known_language), ("near_duplicates", one_of_each), ("benchmark", without_benchmarks),
          ("personal_data", redacted), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each on what the one before it wrote."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    from bankwatch.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
