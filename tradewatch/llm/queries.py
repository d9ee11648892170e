"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm import language, packing
from tradewatch.llm.embedding_duplicates import group_near_vectors
from tradewatch.llm.graph_search import nearest_neighbours
from tradewatch.llm.near_duplicates import group_near_duplicates
from tradewatch.llm.quality import score_quality
from tradewatch.llm.segmentation import encode_n_best
from tradewatch.llm.shingles import SimilarityConfig
from tradewatch.llm.token_counts import count_tokens
from tradewatch.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tradewatch.llm.vocabularies import tokenizer_path
from tradewatch.llm.warc_reader import index_pages, read_warc
from tradewatch.llm.warc_writer import write_warc
from tradewatch.sources.tables import table_path
from tradewatch.workspace import generate_run_subdir_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Documents have no URL, so the source is used as the host and the language as the path.
DOCUMENT_SITE = ("source", "lang")

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good from its text and its source's prior."""
    docs_df = read(spark, data_dir, "documents")
    labels_df = read(spark, data_dir, "labels")
    return score_quality(docs_df, labels_df, *DOCUMENT_SITE).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, with 20% `held_out` of training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = read(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    dictionaries = language.learn_dictionaries(docs_df.filter("NOT held_out"))
    return language.identify_language(
        docs_df.select("doc_id", "held_out", "text"), dictionaries
    ).drop("text")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three best SentencePiece encodings, each with a round-trip check."""
    return encode_n_best(
        read(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the records."""
    archive_dir = generate_run_subdir_path(spark, "archives")
    write_warc(read(spark, data_dir, "pages"), archive_dir)
    return index_pages(read_warc(spark, archive_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    docs_df = read(spark, data_dir, "documents")
    sequences_df = packing.pack(
        docs_df, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.explode_pieces(sequences_df).drop("token_ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 80% Jaccard similarity on four-word shingles."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES` or by its similarity to the URLs they match."""
    return filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component at cosine similarity >= 0.95."""
    return group_near_vectors(read(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    embeddings_df = read(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id % 50 = 0"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed 4,096 tokens."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs_df, tokenizer_path(PIECE_MODEL)).drop("text")
