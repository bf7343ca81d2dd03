"""Queries that run each operator on a full table. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.llm.documents import is_held_out
from funnelmill.llm.exact_dedup import find_exact_duplicates
from funnelmill.llm.html_extraction import extract_main_text
from funnelmill.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from funnelmill.llm.neighbours import find_approximate_neighbours
from funnelmill.llm.ngram_model import score_documents, train_trigram_model
from funnelmill.llm.segmentation import n_best_segmentations
from funnelmill.llm.simhash import find_near_duplicates
from funnelmill.llm.tokenizing import vocabulary_path
from funnelmill.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from funnelmill.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from funnelmill.workspace import new_temp_path

CLASSIFIER_FOLDS = 5
NGRAM_FOLDS = 10

EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on ``docs``, excluding the held-out split."""
    return train_language_model(docs.filter(~is_held_out(CLASSIFIER_FOLDS)))


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on ``labels``, excluding the held-out split."""
    return train_toxicity_model(docs, labels.filter(~is_held_out(CLASSIFIER_FOLDS)))


def ngram_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(
        docs, train_trigram_model(docs.filter(~is_held_out(NGRAM_FOLDS)))
    )
    return scored.select(
        "doc_id", is_held_out(NGRAM_FOLDS).alias("held_out"), *scored.columns[1:]
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate cluster."""
    clustered = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clustered.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the one with the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("text_hash")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, build_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out(CLASSIFIER_FOLDS).alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with revisit records for duplicates, make the files seekable, and read back the metadata."""
    temp_dir = new_temp_path(spark, "warc")
    archives = write_archives(
        read_table(spark, data_dir, "pages"), f"{temp_dir}/streams"
    )
    records = read_records(
        read_index(normalise_archives(archives, f"{temp_dir}/members"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best SentencePiece encodings of each document, and whether each decodes to the original text."""
    return n_best_segmentations(
        read_table(spark, data_dir, "documents"),
        vocabulary_path("piece_bpe_32k.model"),
        n=4,
    )


def hashed_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_approximate_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in characters."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, build_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", predicted
    )
