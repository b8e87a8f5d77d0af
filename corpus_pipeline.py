"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept. Its result is written as Parquet
under the cluster's shared folder and read again, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.language_id import fit_languages, identify_languages
from ebbtide.llm.line_dedup import drop_repeated_lines
from ebbtide.llm.ngram_join import link_near_copies
from ebbtide.llm.packing import pack, token_pieces
from ebbtide.llm.secret_scan import mask_secrets
from ebbtide.llm.storage import shared_folder

SEQUENCE_LENGTH = 2048
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _bound_batches(spark: SparkSession) -> None:
    """Sets the session to send texts to Python by 8 MB, as ten thousand long ones at once may not fit in memory."""
    spark.conf.set(BATCH_BYTES, "8m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognised language; others get the predicted one where they had none.

    A corpus without any labelled text teaches no language, and all documents stay.
    """
    _bound_batches(spark)
    model = fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if not model.languages:
        return docs
    known = identify_languages(docs, model).filter("lang_pred != 'und' and score >= 0.5")
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_known_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that earlier documents have, and documents of which nothing is left."""
    _bound_batches(spark)
    return _with_text(docs, drop_repeated_lines(docs).filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    _bound_batches(spark)
    kept = link_near_copies(docs, words=5, percent=80).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in every text."""
    return _with_text(docs, mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    _bound_batches(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(docs, vocabulary, SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("languages", keep_known_languages),
    ("passages", drop_known_passages),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", hide_secrets),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed sequences."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
