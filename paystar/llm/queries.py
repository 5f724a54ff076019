"""The operators applied to the tables of a folder, each with settings for production.

Every function takes the session and a folder with Parquet tables. The tokenizer files are those in
the folder that the environment variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import (decontamination, fill_in_middle, language_id, near_duplicates, packing, ranked_search, repeated_bytes, secrets, sharding,
                         token_count, token_files, vector_duplicates, vector_search)
from paystar.session import fresh_dir
from paystar.sources.records import read_table


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else where TOKENIZER_DIR says."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    found = language_id.predict(docs, language_id.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return sharding.shuffle_into_shards(read_table(spark, sf_dir, "documents")).select(
        "doc_id", (F.length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds 4096 tokens."""
    return token_count.token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizers))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the best matching window."""
    return decontamination.contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 bytes that occur more than once."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return vector_duplicates.near_vectors(read_table(spark, sf_dir, "embeddings"))


def document_token_files(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compact files, and list what the files hold."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers), path)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold keys, tokens or passwords, with the forest's probability."""
    return secrets.find_secrets(read_table(spark, sf_dir, "documents")).drop("row")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles are similar by 0.75 or more."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def documents_with_moved_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of all documents rearranged for learning to fill in the middle, and of the texts restored from them."""
    digest = lambda name: F.sha2(F.col(name).cast("binary"), 256)
    made = fill_in_middle.restore(fill_in_middle.fill_in_middle(read_table(spark, sf_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"))


def documents_for_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    index = ranked_search.build_index(read_table(spark, sf_dir, "documents"))
    return ranked_search.search(index, read_table(spark, sf_dir, "benchmark"))
