"""The operators applied to whole tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.chats import format_chats
from tidewater.llm.fingerprints import edited_fingerprints
from tidewater.llm.languages import held_out, identify, language_samples
from tidewater.llm.licenses import scan_licenses
from tidewater.llm.manifest import FIELDS, beside, folded, manifest, row_digest, with_lower_case_letters
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.packing import pack
from tidewater.llm.personal import personal_data
from tidewater.llm.pieces import encode
from tidewater.llm.ranking import rank_documents
from tidewater.llm.repeats import without_repeats
from tidewater.llm.secrets import scan_secrets
from tidewater.llm.tables import read_table, stored, tokenizer_file, vocabulary_words
from tidewater.llm.topk import quantized, top_k


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 4096."""
    docs = read_table(spark, data_dir, "documents")
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, in ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = stored(quantized(read_table(spark, data_dir, "embeddings")), "vectors")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))


def found_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs.select("doc_id", "text"), language_samples(docs)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-like words of every document, judged by a random forest."""
    words = vocabulary_words(tokenizer_file("word_bpe_49k.json"))
    return scan_secrets(read_table(spark, data_dir, "documents"), dictionary=words)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's vocabulary pieces."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, checked on a copy in which some texts were changed.

    In a third of the copy's documents, capital letters have become small.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, with_lower_case_letters(F.col("text")))
    changed = [F.coalesce(text, F.col("text")) if name == "text" else F.col(name) for name in FIELDS]
    return manifest(docs, {"received": row_digest(changed)}).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(beside(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
