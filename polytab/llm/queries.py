"""Jobs over a folder of tables (``documents``, ``pages``, ``labels``), each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.llm import (domain_mixing, exact_dedup, host_quality, html_wrappers, phrase_trees, piece_sampling,
                         repeated_passages, secret_scan, simhash_pivots, source_divergence, token_files, toxicity, url_filter)
from polytab.session import new_output_dir

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]
#: Wanted part of the tokens for each domain of documents.
DOMAIN_TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(folder: str | None = None) -> piece_sampling.Pieces:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return piece_sampling.Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, domain``: toxic, poor or good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
                         .when(F.col("quality") == 1, "good").alias("domain"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, checked by decoding it."""
    return piece_sampling.encode(_table(spark, folder, "documents"), piece_model())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_wrappers.extract_main_text(_table(spark, folder, "pages"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document in a mixture that meets the domains' target weights."""
    return domain_mixing.mix_to_targets(_table(spark, folder, "documents"),
                                        domain_labels(_table(spark, folder, "labels")), DOMAIN_TARGETS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_pivots.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, judged with its host."""
    return host_quality.apply_quality_rules(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document. A fifth of the ids is held out of training, to test the scores on."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(toxicity.bounded_sample(docs, labels.where(~held_out)))
    return toxicity.score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def split_at_middle(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows below and from the middle of the range of ids, as an earlier snapshot and a new batch."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    early = F.coalesce(F.col("doc_id") < ((low or 0) + (high or 0)) // 2, F.lit(False))
    return docs.where(early), docs.where(~early)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a secret in the documents with its score. The words of ``benchmark`` serve as dictionary."""
    dictionary = _table(spark, folder, "benchmark").select(F.explode(F.split("text", r"[^\p{L}]+")).alias("word")).distinct()
    model = secret_scan.train(_table(spark, folder, "secret_findings"), dictionary)
    return secret_scan.scan_secrets(_table(spark, folder, "documents"), model, dictionary)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: the later half of the ids as a new batch against the earlier half."""
    return exact_dedup.deduplicate(*split_at_middle(_table(spark, folder, "documents")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    return phrase_trees.mine_phrases(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source differs from the others of its language, and the terms that mark it."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))


def tokens_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files they were written to."""
    path = new_output_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL))
    return token_files.with_checksums(token_files.read_tokens(spark, path))
