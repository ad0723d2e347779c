"""From raw documents to packed training sequences.

Five stages, each of which works on all that the one before it kept:

1. quality rules reject documents that are too short, repeat themselves or read
   unlike trusted text;
2. of equal texts one stays;
3. of near-duplicate texts one stays;
4. personal data is replaced by its kind;
5. the texts are tokenised and packed into sequences.

Stages exchange Parquet tables with the columns of ``documents``; the last one
returns one row per piece of a document with its place in a sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm import exact, near, packing, personal_data, quality
from meteoflux.llm.tables import documents, saved, texts
from meteoflux.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value, which operators hand through as the id."""
    return docs.select(F.struct("*").alias("doc"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; ratios are learnt from these documents."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    ratios = quality.fit_ratios(texts(docs), trusted)
    return quality.score_quality(_whole_rows(docs), ratios, id_col="doc").where("kept").select("doc_id.*")


def _keep(docs: DataFrame, operator) -> DataFrame:
    """The rows of ``docs`` that a de-duplicating ``operator`` keeps; columns of any name stay as they are."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = saved(docs.select(whole, F.monotonically_increasing_id().alias("row")), "pipeline")
    # Rows may share an id, so the row's number goes with it.
    key = F.struct(F.col("doc.doc_id").isNull().alias("last"), "doc.doc_id", "row").alias("key")
    found = operator(rows.select(key, "row", F.col("doc.text").alias("text")), id_col="key", row_col="row")
    # Stored numbers have a known size, so that Spark sends them to the documents while they are few.
    dropped = saved(found.where("not kept").select("doc_id.row"), "pipeline")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return _keep(docs, exact.deduplicate)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _keep(docs, near.near_duplicates)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = personal_data.redact(_whole_rows(docs), personal_data.fit_tagger(docs), id_col="doc")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids in pieces, each with its sequence and its offset there."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; each stage's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
