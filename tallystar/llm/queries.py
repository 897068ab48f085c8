"""Queries that apply each operator to a full table in a corpus directory, with the same settings as the pipeline.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. Where a result can be
expressed in plain SQL, a DuckDB reference query is defined alongside it, and the tests compare the two.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import bpe
from tallystar.llm.backoff import score_documents
from tallystar.llm.mixing import MixConfig, plan_mix
from tallystar.llm.multi_index import find_nearest_neighbours
from tallystar.llm.near_duplicates import group_near_duplicates
from tallystar.llm.quality import fit_quality, score_quality
from tallystar.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallystar.llm.similar_vectors import group_similar_vectors
from tallystar.llm.tables import read_table
from tallystar.llm.toxicity import SeverityModel, fit_severity, grade_toxicity
from tallystar.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    host_word_rules,
    classify_urls,
    site_rules,
)
from tallystar.llm.words import word_count
from tallystar.sources.scratch import materialize

#: Explicit site rules as (host, path prefix, verdict).
SITES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
#: Hostname keywords that indicate gambling, pharmacy spam and adult sites.
SPAM_WORDS = ["bets", "betting", "casino", "poker", "pills", "viagra", "porn", "xxx"]
#: File extensions of binary downloads.
BINARY_SUFFIXES = ["apk", "dmg", "exe", "iso", "zip"]


def cycling_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Assign the repeating weights 3, 1, 2 to the sources in order."""
    return dict(zip(sources, cycle((3, 1, 2))))


#: A mix 1.5 times the size of the corpus, with no text used more than twice.
TRAINING_MIX = MixConfig(cycling_weights, share=1.5, max_repeats=2)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """``byte_bpe_50k.json`` from a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a toxicity model on the corpus documents, using ``labels.toxic`` as the target."""
    grades = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity(read_table(spark, data_dir, "documents"), grades)


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len(list_filter(regexp_extract_all(
        translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
    ), lambda found: length(found) >= 6)) AS n_assign,
    len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20)) AS n_access,
    len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the purely pattern-based ones."""

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(f'filter(secrets, s -> s.kind IN {PATTERN_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and a Jaccard threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=2, threshold=0.8
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose ``vec_id`` is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    ).rows


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is rejected as toxic."""
    graded = grade_toxicity(
        read_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )
    return graded.select(
        "doc_id", "expected_severity", "grade", "toxic_probability", "toxic"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, accepting 0.7 or above. A quarter of the labels are held out for evaluation."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 = 2")
    documents = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    scored = score_quality(documents, fit_quality(documents, trusted))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.7) AS predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    word_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return plan_mix(
        materialize(word_counts, "word-counts"), TRAINING_MIX, F.col("size")
    ).drop("source")


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity edges and group, using a cosine threshold of 0.95."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    ).rows


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        load_standard_vocabulary(tokenizer_dir),
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


SITE_RULES_SQL = """
SELECT page_id, host, path, arg_max(site || folder, length(site || folder)) AS rule
FROM (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
LEFT JOIN (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
    AS sites (site, folder) ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the longest site ``rule`` matching its raw URL, falling back to a ``pattern``.

    The fallback patterns are the site rules, spam keywords and binary extensions, matched on the normalised URL.
    """
    explicit_rules = site_rules(SITES)
    download_rules = [
        Rule(f".{suffix}", f"*/**.{suffix}", BLOCK) for suffix in BINARY_SUFFIXES
    ]
    pages = classify_urls(
        read_table(spark, data_dir, "pages"),
        [*explicit_rules, *host_word_rules(SPAM_WORDS, BLOCK), *download_rules],
    )
    pages = pages.selectExpr(
        "page_id", "url", "rule AS pattern", "verdict AS by_pattern"
    )
    verdict = "IF(rule IS NULL, by_pattern, verdict) AS verdict"
    pattern = "IF(rule IS NULL, pattern, NULL) AS pattern"
    return classify_urls(pages, explicit_rules, normalise=False).selectExpr(
        "page_id", "host", "path", "rule", verdict, pattern
    )
