"""Run the operators with their production settings on the Parquet tables of a corpus directory.

==================  ====================================
``documents``       doc_id, text, lang, source, n_chars
``labels``          doc_id, quality
``benchmark``       item_id, text
``pages``           page_id, url
``conversations``   conv_id, turn, role, text
==================  ====================================

Reports replace long values with digests, so that two runs are cheap to compare. Digests are
SHA-256 in lowercase hexadecimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.attention import GatedAttentionModel
from rowtide.llm.bpe import load_tokenizer, encode_and_decode
from rowtide.llm.chat import build_chat_windows, digest_chat_windows
from rowtide.llm.decontamination import benchmark_hits
from rowtide.llm.exact_dedup import find_exact_duplicates
from rowtide.llm.license_scan import find_licenses
from rowtide.llm.quality import fit_quality_model, score_quality
from rowtide.llm.sharding import assign_shards
from rowtide.llm.simhash import near_copies
from rowtide.llm.texts import sha256
from rowtide.llm.url_filter import RULE_SCHEMA, apply_url_rules
from rowtide.plans.staging import create_small_df

NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
DEDUP_KEEP_POLICY = "largest"
QUALITY_THRESHOLD = 0.7
WINDOW_WORDS = 10

# Typical size of a Parquet row group, the smallest unit of a file that one task can read.
ROW_GROUP_BYTES = 128 << 20

# Rules for entire sites and site sections. They take priority over the blocklists below.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
# Host keywords that indicate advertising, gambling, adult content or spam, and paths with no prose.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
BLOCKED_PATHS = ("/cart/", "/cgi-bin/", "/wp-admin/")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-bound work that takes far longer than the scan.

    A single file no larger than a row group would run on one core, so it is repartitioned across
    all cores. Directories and larger files keep their input partitioning.
    """
    docs = read_table(spark, data_dir, "documents")
    metadata = (
        docs.select(docs.metadataColumn("_metadata").alias("file"))
        .select("file.*")
        .first()
    )
    if (
        metadata
        and metadata.file_name == "documents.parquet"
        and metadata.file_size <= ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot within that shard.

    The ``law`` column names the balancing criterion: shards have equal ``bytes``. The plan gives no
    guarantee about assignments when a shard is added, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = assign_shards(docs, SHARD_DIMENSIONS, shards=NUM_SHARDS)
    criterion_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return plan.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        criterion_expr,
        "shard",
        "slot",
        grown_shard_expr,
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text."""
    tokenizer = load_tokenizer(docs.sparkSession, TOKENIZER_FILE, tokenizer_dir)
    return encode_and_decode(docs, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        sha256(F.col("decoded")).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and its near-duplicate component."""
    docs = read_repartitioned_documents(spark, data_dir)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_copies(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE).withColumn(
        "fingerprint", fingerprint_hex
    )


def chat_report(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as training windows and return digests of the content read back from them."""
    tokenizer = load_tokenizer(turns.sparkSession, TOKENIZER_FILE, tokenizer_dir)
    return digest_chat_windows(build_chat_windows(turns, tokenizer))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. ``rule`` is the site rule that determined the verdict, if any."""
    host_patterns = [
        f"{prefix}{word}{suffix}"
        for word in BLOCKED_HOST_WORDS
        for prefix in ("", "*-")
        for suffix in ("-*", ".*")
    ]
    rules = [(pattern, verdict, 1) for pattern, verdict in SITE_RULES]
    rules += [
        (pattern, "block", 0)
        for pattern in host_patterns + [f"*{path}" for path in BLOCKED_PATHS]
    ]
    pages = read_table(spark, data_dir, "pages")
    return apply_url_rules(
        pages, create_small_df(spark, rules, RULE_SCHEMA)
    ).selectExpr(
        "page_id", "host", "path", "IF(priority = 1, pattern, NULL) AS rule", "verdict"
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate of each document is kept: the one with the largest id."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), DEDUP_KEEP_POLICY
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and flag whether it is ``held_out`` from training."""
    docs = read_repartitioned_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> GatedAttentionModel:
    """Train on the labelled documents, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, maximum coverage, and notice spans as ``license:start:end``."""
    spans = F.transform(
        "notices", lambda n: F.concat_ws(":", n["license"], n["start"], n["end"])
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.array_max("notices.coverage").alias("coverage"),
        F.array_join(spans, ",").alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    docs = read_repartitioned_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return benchmark_hits(docs, benchmark, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(F.array_join(sorted_item_ids, ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
