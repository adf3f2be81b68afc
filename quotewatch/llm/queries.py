"""Predefined queries over the corpus operators, each taking a Spark session and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Large outputs, such as ids or
decoded texts, are returned as SHA-256 digests; call the operators directly to get the full values.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.llm.decontamination import find_contamination
from quotewatch.llm.main_text import extract_main_text, stock_extractor
from quotewatch.llm.near_duplicates import MinHash, group_near_duplicates
from quotewatch.llm.pieces import PieceModel, encode_pieces
from quotewatch.llm.pii import replace_personal_data
from quotewatch.llm.quality import fit_quality_model, judge_quality
from quotewatch.llm.repeats import find_repeats, kept_text
from quotewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from quotewatch.llm.urls import judge_urls
from quotewatch.session import repartition_small_scan

log = logging.getLogger(__name__)

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# The Spark config entry for the surrogate key, and a public default intended only for trial runs.
SURROGATE_KEY_CONF = "spark.quotewatch.surrogates.secret"
DEFAULT_SURROGATE_KEY = "trial"

# The crawl's URL policy: (verdict, host, path) rules, and a domain blocklist that applies when no rule matches.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. Configure a secret key for any corpus that will be shared."""
    if (
        key := spark.conf.get(SURROGATE_KEY_CONF, DEFAULT_SURROGATE_KEY)
    ) == DEFAULT_SURROGATE_KEY:
        log.warning(
            "Surrogates are drawn with the public trial key; set %s to protect them.",
            SURROGATE_KEY_CONF,
        )
    return key


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and flag contaminated documents."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the labelled documents, then score all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to token ids and decode them back to text."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    return encode_pieces(docs, load_piece_model(tokenizer_dir), decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page's URL as allowed or blocked according to the crawl's policy."""
    rule_structs = [F.struct(*map(F.lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )
    domains = spark.range(1).select(
        F.explode(F.lit(list(BLOCKED_DOMAINS))).alias("domain")
    )
    return judge_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules, domains
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus, and return the remaining text.

    Passages of more than 50 words shared with another document are also reported, even if too short to be removed.
    """
    return find_repeats(
        read_table(spark, data_dir, "documents"), shared_words=51
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"),
        kept_text().alias("text"),
        (F.col("n_shared_bytes") > 0).alias("shares_passage"),
        "n_shared_bytes",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII and secrets replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of at least 85%."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=3, percent=85)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"), stock_extractor()
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier chain on the labelled documents, then score all documents in each category."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")
