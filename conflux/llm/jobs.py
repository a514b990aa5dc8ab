"""Jobs that prepare a text corpus for model training.

Each takes a session and a folder with the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``pages`` (page_id, url, html) or ``embeddings`` (vec_id, embedding), and returns one
row per document, page, piece or neighbour. Hashes and checksums in the results let a reader
compare large outputs without moving them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm import byte_bpe, conversation_trie, exact_search, filter_audit, html_extraction, jaccard_join, language_model, packing, quality_rules, repeated_bytes, secret_scan, sharding, surrogates
from conflux.llm.storage import small_batches
from conflux.session import new_work_folder
from conflux.sources.tables import scan


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents in random order, written as shards with equal numbers of rows.

    A document's size is its UTF-8 bytes and 16 more. ``grown_shard`` is NULL, as another number
    of shards gives another order.
    """
    docs = scan(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.withColumn("size", F.octet_length(text).cast("long") + 16)
    written = sharding.write_shuffled(sized, new_work_folder(spark, "shards"), shards, ("doc_id", "text"), "size")
    return written.select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and the verdict of the quality rules for each document."""
    docs = scan(spark, folder, "documents")
    return docs.select("doc_id", quality_rules.quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def pseudonymous_documents(spark: SparkSession, folder: str, key: bytes = b"conflux") -> DataFrame:
    """Each document with its personal data replaced by surrogates, and how many there were.

    Production runs pass a secret ``key`` of their own.
    """
    return surrogates.replaced(scan(spark, folder, "documents"), key).select("doc_id", F.col("clean_text").alias("text"), "n_entities")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, and its length in characters."""
    pages = html_extraction.main_text(scan(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each document under a model trained on six sevenths of them, chosen by id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return language_model.scored(scan(spark, folder, "documents"), held_out)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document encoded to byte-level BPE ids and decoded again: number of ids, and hashes of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    ids = small_batches(scan(spark, folder, "documents")).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: counts by known kind, and all spans as kind:start:end."""

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    found = scan(spark, folder, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    known = ("assign", "access", "hex")
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in known),
        F.sha2(listed(of(*known)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, named by its smallest id."""
    return jaccard_join.similar_groups(scan(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4096 ids."""
    pieces = packing.packed_pieces(scan(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    vectors = scan(spark, folder, "embeddings")
    return exact_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, at each step of every order of applying them."""
    return filter_audit.audited(scan(spark, folder, "documents"), scan(spark, folder, "labels"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every beginning that conversations share or end with: its size, its children and the words that sharing saves."""
    return conversation_trie.prefix_nodes(scan(spark, folder, "conversations"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, in passages of 200 bytes or more, and a hash of the rest."""
    found = repeated_bytes.deduplicated(scan(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
