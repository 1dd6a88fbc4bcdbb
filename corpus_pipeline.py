"""From raw documents to packed training sequences.

STAGES lists the steps. Each takes (spark, docs, sf_dir) and returns the documents that it keeps, in
the columns of `documents`; the last returns their places in sequences. `run` applies them in order
and writes every step's result, so a lost executor never costs more than one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.bitmaps import bitmap, rows_among
from pricetrail.llm.jobs import RANKS_FILE
from pricetrail.llm.language import fit_languages, identify_languages
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_duplicates import near_duplicate_groups
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.storage import stored
from pricetrail.llm.substrings import repeated_passages, without_passages


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts far from every language."""
    return identify_languages(docs, fit_languages(docs)).where("not rejected").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays. Only documents to leave out and ids that come more than once are
    dealt out to find them; all other texts stay where they are.
    """
    ids = near_duplicate_groups(docs).groupBy("doc_id").agg(F.count_if("kept").alias("_rows"))
    ids = stored(ids.where("_rows <> 1"), "not-once")
    bits = bitmap(ids.select("doc_id"))
    rows = rows_among(docs, bits).join(ids, "doc_id", "left")
    again = rows.where("_rows > 1").dropDuplicates(["doc_id", "text"])
    once = rows_among(docs, bits, inside=False)
    return once.unionByName(rows.where("_rows is null").unionByName(again).select(*docs.columns))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out long passages that an earlier document holds."""
    rest = without_passages(docs, repeated_passages(docs))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their weights.

    A document comes as often as the mix takes its words; a part of a time is a chance of one more.
    """
    taken = mix_sources(docs)[0].where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).alias("times"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    copies = F.explode(F.array_repeat(F.lit(True), F.floor(F.col("times") + chance).cast("int")))
    return docs.join(taken.select("doc_id", copies.alias("_copy")), "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places in training sequences; TOKENIZER_DIR names the tokenizers' folder."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
