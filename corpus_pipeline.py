"""From raw documents to a training mix: drop toxic ones, near duplicates and benchmark leaks, redact secrets, and mix.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from buyerscope.llm.decontamination import drop_contaminated
from buyerscope.llm.frames import read_corpus_table
from buyerscope.llm.mixing import mix_sources
from buyerscope.llm.near_duplicates import drop_near_duplicates
from buyerscope.llm.queries import alternating_weights, toxicity_model
from buyerscope.llm.secret_scan import redact_secrets
from buyerscope.llm.toxicity import drop_toxic
from buyerscope.session import build_session
from buyerscope.sources.scratch import resolve_output_folder
from buyerscope.sources.sinks import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on the data folder's labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the data folder's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources by weight to match the input's word count, and return passages in shuffled shards."""
    return mix_sources(docs, alternating_weights).passages()


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents`` and return the training mix. Each stage writes to ``output/<stage name>``.

    ``output`` defaults to a new folder in ``spark.checkpoint.dir``. Null and empty texts pass every filter but add no
    words to the mix. Rows are deduplicated by ID. Empty input produces an empty mix.
    """
    folder = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
