"""Prepares a document table for training: language, near copies, personal data, source mix, packing.

``run(spark, folder)`` applies the :data:`STAGES` to ``documents.parquet`` of a folder.  Each stage
takes the session, the documents that the stage before it kept, and the folder; its result is
written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.cross_parse_language import UNKNOWN, identify_language, learn_languages
from roadlens.llm.disclosure import remove_personal_data
from roadlens.llm.pattern_packing import pack_documents
from roadlens.llm.queries import tokenizer_file
from roadlens.llm.simhash_groups import near_duplicate_groups
from roadlens.llm.storage import read_table, stored
from roadlens.llm.temperature_mix import mix_sources


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as texts without letters."""
    rows = docs.select(_row(docs), "text")
    return identify_language(rows, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def _row(docs: DataFrame) -> Column:
    """All columns as one struct, so that none clashes with those that a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows are told apart by a hash of all their columns, so documents without an id or with one that is
    used twice are judged by their own text.  Of rows that repeat exactly one stays.  Should different rows share
    a hash, which a second one shows, all of them stay.  Only hashes are grouped and joined; the texts
    move where so many are dropped that their hashes cannot be sent to every executor.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(_row(docs), F.xxhash64(*columns).alias("key"))
    check = F.xxhash64(F.lit(1), *columns).alias("check")
    keys = stored(docs.select(F.xxhash64(*columns).alias("key"), check, F.col("doc_id").alias("id")), "document-keys")
    groups = near_duplicate_groups(rows.select("key", "row.text"), id_col="key").select("key", "component_id").distinct()
    known = keys.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), (F.min("check") != F.max("check")).alias("mixed"))
    order = F.struct(F.col("id").isNull().alias("nameless"), "id", "key")
    joined = stored(known.join(groups, "key").select("key", "component_id", "copies", "mixed", order.alias("order")), "document-groups")
    first = joined.groupBy("component_id").agg(F.min("order").alias("first")).select("component_id", "first.key")
    dropped = joined.join(first.select("key"), "key", "left_anti").where("not mixed").select("key")
    repeated = joined.join(first.select("key"), "key").where("copies > 1 and not mixed").select("key")
    aside = stored(dropped.select("key", F.lit(False).alias("kept")).unionByName(repeated.select("key", F.lit(True).alias("kept"))), "dropped-keys")
    once = rows.join(aside.where("kept").select("key"), "key").dropDuplicates(["key"])
    return rows.join(aside.select("key"), "key", "left_anti").select("row.*").unionByName(once.select("row.*"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the terms that give it away."""
    return remove_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns])


def even_out_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read every document once, and those of small sources up to half as often again."""
    mixed = mix_sources(docs.select(_row(docs), "source", "text"), max_repeats=1.5)
    return mixed.select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", even_out_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
