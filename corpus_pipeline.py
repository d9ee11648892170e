"""Corpus pipeline: quality filtering, language filtering, near-duplicate removal, sequence packing.

Each stage consumes the previous stage's output. Filter stages drop rows without modifying the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm import language, packing, quality
from tradewatch.llm.near_duplicates import drop_near_duplicates
from tradewatch.llm.queries import (
    DOCUMENT_SITE,
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read,
)
from tradewatch.llm.vocabularies import tokenizer_path
from tradewatch.workspace import generate_run_subdir_path, reclaiming


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Trains on the `labels` table in `sf_dir`. If no document is labelled, all non-blank texts are kept.
    """
    scores = quality.score_quality(docs, read(spark, sf_dir, "labels"), *DOCUMENT_SITE)
    return quality.drop_rejected(docs, scores)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose predicted language is ambiguous.

    Trains on documents with a non-null `lang`. If there are none, every document is dropped.
    """
    texts_df = docs.select(F.struct("*").alias("document"), "text")
    predictions_df = language.identify_language(
        texts_df, language.learn_dictionaries(docs)
    )
    return predictions_df.filter("accepted").select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with the same id are also deduplicated. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each segment with its ids."""
    return packing.explode_pieces(
        packing.pack(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = generate_run_subdir_path(spark, name)
        with reclaiming(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
