"""The training-data operators applied to the tables of a folder.

Every function takes a session and a folder that holds ``documents.parquet`` and its
sibling tables, and returns its result over all their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.cross_parse_language import identify_language, learn_languages
from roadlens.llm.disclosure import KINDS, find_personal_data
from roadlens.llm.divergence_rules import judge_by_divergence, learn_references
from roadlens.llm.licence_scan import find_licences
from roadlens.llm.pairwise_quality import learn_quality, score_quality
from roadlens.llm.pattern_packing import pack_documents
from roadlens.llm.periodic_runs import find_runs
from roadlens.llm.pivot_search import nearest_by_permutation
from roadlens.llm.simhash_groups import near_duplicate_groups
from roadlens.llm.storage import read_table, stored
from roadlens.llm.temperature_mix import mix_sources, word_count
from roadlens.llm.token_alignment import align_tokens, rate_links
from roadlens.llm.vector_packing import pack_examples


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer, by default the byte-level BPE, in a folder that is by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fold number that depends on the id alone, so that held-out rows stay held out in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document, and whether its histograms fit a language."""
    docs = read_table(spark, folder, "documents")
    return judge_by_divergence(docs, learn_references(docs))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its differences from the known wording."""
    return find_licences(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a mix that evens out the sources and reads none more than four times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("tokens"))
    mixed = mix_sources(stored(docs, "document-tokens"), tokens=F.col("tokens"))
    return mixed.withColumnsRenamed({"_pass": "pass", "_position": "position"})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    found = identify_language(docs.drop("lang"), learn_languages(docs.where("not held_out")), score_as="score")
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from preferences among four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(_fold(5) != 0))
    return score_quality(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind, and of terms that give it away."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in KINDS]
    every = F.array_sort(F.concat("personal", "terms"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("personal")), 256).alias("base_sha256"), listed(every).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near copies."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_permutation(vectors, vectors.where("vec_id % 20 = 0"))


def packed_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of at most 2048 tokens without padding."""
    return pack_examples(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in all of them."""
    docs = read_table(spark, folder, "documents")
    found = align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"), groups_as_text=True)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    row = F.monotonically_increasing_id().alias("row")
    aligned = stored(found.select(row, "doc_id", "n_a", "n_b", "n_groups", "links", digest), "aligned-tokens")
    n_links = F.aggregate("links", F.lit(0).cast("long"), lambda total, link: total + link["pairs"]).alias("n_links")
    rows = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", n_links, "groups_sha256").join(rate_links(aligned), "row", "left")
    rated = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *rated, "groups_sha256")


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs in every document, its strongest one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    exponent = F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli")
    digests = [F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")]
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*", exponent, *digests)
