"""Queries that run each operator with production settings on a data directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.expressions import split_on_whitespace
from tillflow.llm.html_extraction import extract_main_text
from tillflow.llm.language_model import fit_language_model, score_texts
from tillflow.llm.license_signatures import SIGNATURES, Signature
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.mixing import mix_sources
from tillflow.llm.near_duplicates import find_near_duplicates
from tillflow.llm.quality_rules import apply_quality_rules
from tillflow.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tillflow.llm.tables import assign_fold, read_table
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.token_shards import read_token_shards, write_token_shards
from tillflow.llm.tokenizer_files import resolve_tokenizer_path

SHARD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
SHARDS_PATH_SETTING = "spark.tillflow.tokenShards"
COUNT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.3

# The license report includes every match of these phrases, regardless of the other signatures.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on six of seven folds, and score all documents with it and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 7) == 2
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def store_token_ids(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to shards, then read back a summary of each document.

    Shards go to the new directory set in the session config, or to a work directory if unset.
    """
    spark = docs.sparkSession
    path = spark.conf.get(SHARDS_PATH_SETTING, None) or storage.new_work_folder(
        spark, "token-shards"
    )
    write_token_shards(docs, path, resolve_tokenizer_path(SHARD_TOKENIZER), END_ID)
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as compressed token ids, and read back their offsets and checksums."""
    return store_token_ids(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check documents against the quality thresholds and a baseline length and repetition rule."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=count_columns
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    passed = F.col("kept") & ~base_failed
    return evaluated.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "failed_rules"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNT_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of base phrase matches."""
    base_signatures = [
        Signature(label, phrase, phrase) for phrase, label in BASE_PHRASES.items()
    ]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), [*base_signatures, *SIGNATURES]
    )
    base_matches = F.filter(
        "detections", lambda detection: detection["signature"] < len(base_signatures)
    )
    base_labels = F.array_distinct(base_matches["label"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "licenses")), ",").alias(
            "labels"
        ),
        F.col("confidence").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, using the corpus word count as the budget."""
    word_count = (
        F.size(split_on_whitespace(F.col("text"))).cast("bigint").alias("n_tokens")
    )
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count
    )
    return mix_sources(storage.materialize(sizes, "document-sizes"), F.col("n_tokens"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a rule ensemble trained on labels from four of five folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(F.col("doc_id"), 5) == 0
    scored = score_quality(docs, fit_rule_ensemble(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "kept")


QUERIES = (
    language_model_scores,
    stored_token_ids,
    quality_verdicts,
    document_token_counts,
    page_texts,
    license_report,
    source_mix,
    benchmark_overlap,
    quality_scores,
    near_duplicate_classes,
)
