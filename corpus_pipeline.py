"""Corpus preparation pipeline: quality classification, rule filtering, near-deduplication and sequence packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last
filter their input and preserve its schema. Null and empty texts are dropped no later than the rules
stage, and duplicate rows are dropped during deduplication. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.llm import near_dedup, packing, quality_classifier, quality_rules
from faturix.llm.queries import read_corpus_table, training_labels
from faturix.runtime.scratch import materialize_result


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    model = quality_classifier.train_quality_model(docs, training_labels(spark, sf_dir))
    return quality_classifier.filter_by_quality_score(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return quality_rules.filter_by_quality_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a 4,096-token sequence."""
    return packing.pack_chunks(
        packing.chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
