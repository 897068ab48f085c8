"""Training corpus pipeline: filter toxic documents, remove near duplicates, redact secrets, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last return the
``documents`` schema and drop extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import bpe
from tallystar.llm.batches import sanitize_text
from tallystar.llm.mixing import sample_mix
from tallystar.llm.near_duplicates import drop_near_duplicates
from tallystar.llm.queries import TRAINING_MIX, severity_model, load_standard_vocabulary
from tallystar.llm.secret_scan import redact_secrets
from tallystar.llm.tables import read_table
from tallystar.llm.toxicity import grade_toxicity
from tallystar.llm.words import word_count
from tallystar.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus's labelled documents. Only the text is scored."""
    return (
        grade_toxicity(docs, severity_model(spark, sf_dir))
        .filter("NOT toxic")
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (80% five-word shingle overlap), plus all rows with no words or no ID."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets pass through unchanged."""
    n_chars = F.expr("IF(size(secrets) > 0, length(text), n_chars)")
    return redact_secrets(docs).withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents zero, one or two times according to the training mix, excluding those with no words."""
    return sample_mix(docs, TRAINING_MIX, word_count("text")).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether decoding restores the text (``round_trip``)."""
    n_tokens = F.size("token_ids").cast("long")
    round_trip = F.col("decoded") == sanitize_text("text")
    return bpe.round_trip(docs, load_standard_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
