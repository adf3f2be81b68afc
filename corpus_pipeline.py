"""Corpus pipeline: quality filtering, near-deduplication, decontamination, PII masking and tokenization.

Each stage takes the previous stage's output and the data directory containing its auxiliary tables. All but the
last preserve the ``documents`` schema. The first stage drops null, empty and very short texts; later stages pass
null or empty texts through unchanged, and tokenization produces no ids for them. The second stage also removes
exact duplicates. Empty input produces empty output, and extra columns are preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.llm.decontamination import decontaminate
from quotewatch.llm.near_duplicates import drop_near_duplicates
from quotewatch.llm.pieces import encode_pieces
from quotewatch.llm.pii import replace_personal_data
from quotewatch.llm.quality import fit_quality_model, keep_good_documents
from quotewatch.llm.queries import load_piece_model, read_table, get_surrogate_key
from quotewatch.session import new_work_dir_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a quality model fitted on the labelled documents."""
    return keep_good_documents(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with five-word shingle similarity of at least 80%, keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars`` for the modified texts."""
    masked_df = replace_personal_data(
        docs.select(F.struct("*").alias("row"), "text"), get_surrogate_key(spark)
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_replaced") > 0, updated_row).otherwise(F.col("row"))
    return masked_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and a ``round_trip`` flag for lossless decoding."""
    checks = {
        "n_tokens": F.size("ids").cast("bigint"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return (
        encode_pieces(docs, load_piece_model(), decode=True)
        .withColumns(checks)
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
