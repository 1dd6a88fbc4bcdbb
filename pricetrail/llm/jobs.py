"""Jobs of (spark, data_dir) that run the operators over the tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.byte_bpe import decode_ids, encode_texts
from pricetrail.llm.extraction import extract_pages
from pricetrail.llm.groups import join_groups
from pricetrail.llm.language import fit_languages, identify_languages
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_duplicates import near_duplicate_groups
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.quality import quality_verdicts
from pricetrail.llm.search import top_matches
from pricetrail.llm.sharding import shard_documents
from pricetrail.llm.storage import stored
from pricetrail.llm.substrings import repeated_passages
from pricetrail.llm.token_links import align_texts, count_links
from pricetrail.llm.vector_codes import compress_vectors

#: Every fiftieth vector is a search query.
QUERY_STEP = 50
SHARDS = 40
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_pages(_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_sources(_table(spark, data_dir, "documents"))[0].drop("source")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long passages that earlier documents hold."""
    return repeated_passages(_table(spark, data_dir, "documents")).drop("removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of SHARDS shards of near equal bytes."""
    placed = shard_documents(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences; TOKENIZER_DIR names the tokenizers' folder."""
    return pack_documents(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product of every QUERY_STEP-th vector."""
    return top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, 5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_texts(_table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE), os.path.join(folder, PIECES_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return count_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors, the errors of each label and the codebooks' digest."""
    codes, codebooks = compress_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # A null label is a group of its own, so the key is never null itself.
    codes = stored(codes.withColumn("group", F.to_json(F.struct("label"))).drop("label"), "codes")
    errors = stored(codes.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("group_size")), "errors")
    return join_groups(codes, errors, "group").select(
        "vec_id",
        F.lower(F.array_join(F.transform("codes", lambda x: F.lpad(F.hex(x), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
