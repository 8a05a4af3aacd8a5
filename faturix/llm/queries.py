"""Queries that run the text operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.llm import (
    byte_bpe,
    language_model,
    licenses,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
)
from faturix.llm.columns import in_fold
from faturix.runtime import files
from faturix.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table without enforcing a schema."""
    return spark.read.parquet(files.literal(table_path(data_dir, name)))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the third held out for evaluating the classifier."""
    return read_corpus_table(spark, data_dir, "labels").where(~in_fold(1, 3))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences and the CRC-32 of its token ids."""
    chunks = packing.chunk_documents(read_corpus_table(spark, data_dir))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = byte_bpe.ByteBpe(spark)
    return byte_bpe.encode_documents(
        read_corpus_table(spark, data_dir), tokenizer, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir)
    model = quality_classifier.train_quality_model(
        docs, training_labels(spark, data_dir)
    )
    scored = quality_classifier.score_quality(docs, model)
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a three-word shingle similarity of at least 0.85."""
    minhash = near_dedup.BBitMinHash(shingle_words=3, threshold=0.85)
    return near_dedup.find_near_duplicates(read_corpus_table(spark, data_dir), minhash)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 10)
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the quality rules."""
    return quality_rules.evaluate_quality_rules(read_corpus_table(spark, data_dir))
