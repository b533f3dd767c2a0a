"""Prepare the documents table for training a language model, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before
it kept. All but the last return the columns of documents. Rows may repeat and any
column may be null; an empty table passes through every stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe, decontamination, jaccard, language, pii
from reviewlake.session import checkpoint_dir
from reviewlake.sources.tables import read_table


def _carried(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, so that an operator can carry them, with their text beside."""
    return docs.select(F.struct(*docs.columns).alias("_row"), F.col("text").alias("_text"))


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, which no language can be told of. The model learns from all others."""
    model = language.learn(docs, language.default_pieces())
    found = language.identify(_carried(docs), model, key="_row", text="_text")
    return found.filter(F.col("lang_pred") != language.UNKNOWN_LANGUAGE).select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep, of each group of near copies, the document with the smallest id; texts without words all stay."""
    # Id and text digest together name a row even where ids repeat or are null.
    name = F.struct("doc_id", F.md5("text").alias("digest"))
    groups = jaccard.link_groups(docs.select(name.alias("_name"), "text"), key="_name")
    kept = groups.filter(F.col("component_id") == F.col("_name")).select("_name").distinct()
    named = docs.withColumn("_name", name)
    return named.join(kept, "_name", "left_semi").dropDuplicates(["_name"]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    found = decontamination.find_items(_carried(docs), read_table(spark, tables_dir, "benchmark"), key="_row", text="_text")
    clean = ~decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))
    # A filter would be moved below the search and split each text again; rows of an array stay above it.
    return found.select(F.explode(F.when(clean, F.array("_row"))).alias("_row")).select("_row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data, and count the characters anew."""
    found = pii.replace_entities(_carried(docs), pii.default_secret(), key="_row", text="_text")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[new.get(c, F.col(f"_row.{c}")).alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text and decode it again; a text that doesn't come back as it was fails the job."""
    vocabulary = bpe.default_vocabulary()
    back = bpe.decode(bpe.encode(_carried(docs), vocabulary, key="_row", text="_text"), vocabulary, key="_row")
    same = F.col("text") == F.coalesce(F.col("_row.text"), F.lit(""))
    ids = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("a text changed in encoding")).cast("binary"))
    return back.select("_row.doc_id", "_row.lang", "_row.source", ids.alias("ids"),
                       (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language", keep_known_language),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps in the shared folder."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
