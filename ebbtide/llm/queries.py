"""Jobs over a folder of tables (documents, embeddings, pages), each taking ``(spark, data_dir)``.

Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.exact_search import top_products
from ebbtide.llm.language_id import fit_languages, fold, identify_languages
from ebbtide.llm.line_dedup import drop_repeated_lines
from ebbtide.llm.ngram_join import link_near_copies
from ebbtide.llm.packing import pack, token_pieces
from ebbtide.llm.piece_codec import decode_pieces, encode_pieces
from ebbtide.llm.secret_scan import find_secrets
from ebbtide.llm.sharding import shard_by_bytes
from ebbtide.llm.slack_packing import pack_tightly
from ebbtide.llm.token_alignment import align_tokenizers
from ebbtide.llm.tree_search import nearest_neighbours
from ebbtide.llm.url_templates import Rule, judge_urls
from ebbtide.llm.vectors import usable

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, a digest of its sentence pieces and of the text that they decode to, to compare tokenizer builds."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"),
        F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(0)).cast("long").alias("text_bytes"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048, as few as best-fit packing finds."""
    capacity = 2048
    return pack(token_pieces(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), capacity), capacity)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each form it holds and where every secret lies, for review and masking."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, listed(F.col("spans")).alias("spans"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, for readers that take one shard each."""
    dealt = shard_by_bytes(_table(spark, data_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 10 best matches of every hundredth vector on a fixed-point scale, the reference for approximate searches."""
    scaled = F.transform("embedding", lambda x: F.floor(x * 1024))
    vectors = usable(_table(spark, data_dir, "embeddings")).withColumn("embedding", scaled)
    return top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest neighbours of every twentieth vector, found without comparing all pairs."""
    vectors = usable(_table(spark, data_dir, "embeddings")).filter(F.exists("embedding", lambda x: x != 0))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page again: by rule where one fits its url, else by what is known of similar urls."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have, and how many lines went."""
    return drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning to measure accuracy."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id") == 2)
    model = fit_languages(docs.filter(~F.col("held_out")), _tokenizer("piece_bpe_32k.model"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are the same text but for small edits, to keep one of each."""
    return link_near_copies(_table(spark, data_dir, "documents"), words=4, percent=85)


def padding_free_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1024 without padding, with as few cuts as the lengths allow."""
    return pack_tightly(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), 1024)


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how well two tokenizers' tokens match, to carry vocabularies and embeddings from one to the other."""
    aligned = align_tokenizers(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
