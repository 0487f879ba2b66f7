"""The corpus operators over a folder of tables, with production settings.

Each function reads its whole tables and returns one compact row per document,
piece or sequence, for comparing and monitoring runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.common import held_out
from riskline.llm.contamination import find_contamination
from riskline.llm.exact_dedup import deduplicate, open_index
from riskline.llm.fill_in_middle import fill_in_middle, restored
from riskline.llm.language_id import identify_languages
from riskline.llm.language_model import score_texts
from riskline.llm.packing import pack_documents
from riskline.llm.personal_data import find_personal_data
from riskline.llm.shards import write_shards
from riskline.llm.simhash import near_duplicates
from riskline.llm.token_counts import count_tokens
from riskline.llm.toxicity import score_toxicity
from riskline.llm.url_filters import filter_urls
from riskline.session import scratch_path

#: The address rules in use.
URL_RULES = """
SELECT * FROM VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def new_index(spark: SparkSession) -> str:
    """An empty digest index in the shared folder."""
    folder = scratch_path(spark, "digest-index")
    table = "text_digests_" + folder.rsplit("-", 1)[1]
    open_index(spark, table, folder)
    return table


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is never learned from."""
    kept = held_out("doc_id", 4, 2)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(documents(spark, folder), labels, learn=~kept).select(
        "doc_id", kept.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards in training order and list every sequence's slot."""
    return write_shards(documents(spark, folder), scratch_path(spark, "training-order"), key=2024)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents is never learned from."""
    kept = held_out("doc_id", 10, 0)
    return score_texts(documents(spark, folder), learn=~kept).select(
        "doc_id", kept.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a quarter of the documents is never learned from."""
    kept = held_out("doc_id", 4, 2)
    return identify_languages(documents(spark, folder), learn=~kept).select(
        "doc_id", kept.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [F.expr(f"bigint(size(filter(base, x -> x.kind = '{k}')))").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return find_personal_data(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(F.expr(listed("base")), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    return deduplicate(documents(spark, folder), new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(documents(spark, folder))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(documents(spark, folder), benchmark).select(
        "doc_id", "item_id", "shared", "item_shingles", "containment")


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of that text and of the one rebuilt from it."""
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which address rule decides about every page, and whether it may stay."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.sql(URL_RULES))
