"""A training corpus from raw documents in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the tables. The first stage numbers the rows, and the stages after it tell documents apart by that number, as
doc_id may be null or repeat. ``run`` writes what every stage returns to the shared checkpoint folder and goes on from there,
so that a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import decontamination, language_id, near_duplicates, secrets
from paystar.llm.packing import pack
from paystar.llm.queries import held_out, tokenizer_path
from paystar.llm.tasks import staged, unused_name
from paystar.sources.records import read_table


ROW = "_row_number"


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without those that ``rows`` lists by number."""
    return docs.join(rows.select(ROW).distinct(), ROW, "left_anti")


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the documents, and drop those in no known language: those with no letter or no text, and those that parse like unknown text.

    Held-out documents in the learned languages take up to 4.7 bits a character, and other languages 6.4 or more. Short texts vary
    more, so they are given more.
    """
    docs = staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")  # written, as a second scan might number them otherwise
    found = language_id.predict(docs, language_id.fit(docs.where(~held_out())), id_col=ROW)
    verdict = unused_name(docs, "language")
    unknown = (F.col(f"{verdict}.lang_pred") == language_id.UNDETERMINED) | (F.col(f"{verdict}.bits") > 6 + 100 / F.length("text"))
    return docs.join(found.select(ROW, F.struct("lang_pred", "bits").alias(verdict)), ROW).where(~unknown).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs, id_col=ROW).select(ROW, "component_id").join(docs.select(ROW, "doc_id"), ROW)
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"), id_col=ROW))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts; no document goes."""
    return secrets.redact(docs, secrets.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' token ids into sequences of 2048, similar documents side by side."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_readable),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
