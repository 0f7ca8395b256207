"""Report queries that run each corpus operator with standard settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censario.llm import (
    decontamination,
    language,
    repetition,
    sharding,
    simhash,
    toxicity,
)
from censario.llm.bpe import codec, counting
from censario.llm.corpus import read_documents, read_table
from censario.llm.substrings.removal import remove_repeated_passages
from censario.llm.url_filter import ALLOW, BLOCK, filter_urls

# File names relative to TOKENIZER_DIR.
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"

CONTEXT_TOKENS = 1024
N_SHARDS = 16

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_documents(spark, folder).select("doc_id", "text", _is_held_out())
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    return toxicity.score_toxicity(docs, model).drop("text")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    metrics_df = repetition.add_repetition_metrics(read_documents(spark, folder))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_columns = ["base_failed", "kept", "covered_fraction", "longest_repeat"]
    return metrics_df.select("doc_id", *count_columns, *quality_columns)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    bpe_codec = codec.BpeCodec.from_file(ENCODING_VOCABULARY)
    return codec.round_trip(read_documents(spark, folder), bpe_codec).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", _is_held_out()
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).drop("text", "lang")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark passages and count the matched items."""
    docs = read_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.array_min("matches.item_id").alias("first_item"),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document and return per-document statistics."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counter = counting.TokenCounter.from_file(COUNTING_VOCABULARY)
    counts_df = counting.count_tokens(read_documents(spark, folder), counter)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", _text_byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by applying the rules to its URL and aliases."""
    values_sql = ", ".join(map(str, URL_RULES))
    rules = spark.sql(f"VALUES {values_sql} AS rules(verdict, host, path)")
    return filter_urls(read_table(spark, folder, "pages"), rules)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, folder))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards with balanced row counts, stratified by source."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = read_table(spark, folder, "documents")
    docs = docs.select(
        "doc_id", "source", (_text_byte_length() + 1).alias("size"), checksum
    )
    # Shards are balanced by row count. Adding shards requires moving rows between existing ones.
    sharded_df = sharding.assign_shards(docs.withColumn("law", F.lit("rows")), N_SHARDS)
    return sharded_df.drop("source").withColumn("grown_shard", F.lit(None).cast("int"))


def _is_held_out() -> Column:
    """Flag the holdout split: about a third of the documents, whose labels no model trains on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
