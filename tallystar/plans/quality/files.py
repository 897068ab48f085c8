"""Audits of the landing archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.fields import is_blank
from tallystar.model import FEEDS, Feed
from tallystar.operators.joins import join_on_hash, skew_aware_join
from tallystar.operators.parsing import infer_types, parse_lines, filter_well_formed
from tallystar.sources.archive import feed_files, feed_lines
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.landing import SUFFIX
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store


def load_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Report the load status and line counts of every landed file.

    ``status`` is ``loaded``, ``other_folder`` or ``other_suffix``. Each line of a loaded file is counted as
    ``staged``, ``malformed`` or ``blank``.
    """
    dataset = Dataset(spark, data_dir)
    parse_results = [
        parse_lines(feed_lines(dataset, [feed]), feed).selectExpr(
            "file_id", "reason IS NULL AS fits"
        )
        for feed in FEEDS
    ]
    counts = (
        union_all([*parse_results, dataset.table("landed_lines").select("file_id")])
        .groupBy("file_id")
        .agg(
            F.expr("count_if(fits IS NULL) AS line_count"),
            F.expr("count_if(fits) AS staged"),
            F.expr("count_if(NOT fits) AS malformed"),
        )
    )
    status = f"""CASE
        WHEN folder NOT IN {tuple(feed.name for feed in FEEDS)} THEN 'other_folder'
        WHEN NOT endswith(file_name, '{SUFFIX}') THEN 'other_suffix'
        ELSE 'loaded'
    END"""
    audit = (
        dataset.table("landed_files")
        .join(counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "folder",
            "file_name",
            f"{status} AS status",
            "line_count",
            "staged",
            "malformed",
        )
        .selectExpr(
            "*", "IF(status = 'loaded', line_count - staged - malformed, 0) AS blank"
        )
    )
    return Store(spark, out).write("load_audit", audit)


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each feed file and flag schema drift in ``drifts``.

    A table without a declared schema takes its types from its first file, so a later file with different
    types would not load as expected.
    """
    dataset = Dataset(spark, data_dir)
    types = union_all(
        infer_types(feed_lines(dataset, [feed]), feed, ["file_id"]) for feed in FEEDS
    )
    types = materialize(
        types.join(feed_files(dataset.table("landed_files")), "file_id"), "file-types"
    )
    baseline_types = types.groupBy("feed", "column_name").agg(
        F.expr("min_by(inferred_type, (landed_at, file_id)) AS first_type")
    )
    return types.join(baseline_types, ["feed", "column_name"]).selectExpr(
        "feed",
        "file_name",
        "column_name",
        "null_count",
        "inferred_type",
        "inferred_type <> first_type AS drifts",
    )


def landed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load: count each feed file's lines that lack an id, are new, or duplicate or change a staged row."""
    dataset = Dataset(spark, data_dir)
    landed = materialize(
        union_all(
            filter_well_formed(parse_lines(feed_lines(dataset, [feed]), feed))
            .groupBy("file_id", *feed.columns)
            .agg(F.expr("count(*) AS lines"), F.lit(feed.name).alias("feed"))
            for feed in FEEDS
        ),
        "landed-rows",
    )
    compared = union_all(
        _compare_with_staging(landed.filter(f"feed = '{feed.name}'"), staged, feed)
        for feed, staged in dataset.staging.items()
    )
    change_types = ["no_id", "new_rows", "repeated_rows", "changed_rows"]
    counts = compared.groupBy("file_id").agg(
        *(
            F.expr(f"sum(lines) FILTER (WHERE class = '{name}') AS {name}")
            for name in change_types
        )
    )
    files = feed_files(dataset.table("landed_files"))
    return (
        files.join(counts, "file_id", "left")
        .fillna(0)
        .select("feed", "file_name", *change_types)
    )


def _compare_with_staging(
    landed: DataFrame, staged: DataFrame, feed: Feed
) -> DataFrame:
    # Staging is far larger than a batch. Filtering to the incoming ids first still scans it, but shuffles little.
    incoming_ids = landed.select(feed.key).distinct()
    matched = (
        skew_aware_join(staged, incoming_ids, [feed.key], "left_semi")
        .select(feed.columns)
        .distinct()
    )
    existing_ids = matched.groupBy(feed.key).agg(F.expr("count(*) > 0 AS is_known"))
    compared = join_on_hash(
        landed,
        matched.selectExpr("*", "true AS is_repeat"),
        feed.columns,
        nulls_match=True,
    )
    return skew_aware_join(compared, existing_ids, [feed.key], like=landed).selectExpr(
        "file_id",
        "lines",
        f"""CASE
            WHEN {feed.key} IS NULL THEN 'no_id'
            WHEN is_repeat THEN 'repeated_rows'
            WHEN is_known THEN 'changed_rows'
            ELSE 'new_rows'
        END AS class""",
    )


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate feed files: those with the same non-blank lines, in any order, as an earlier file.

    Loading such a file would duplicate its facts. One pass computes an order-independent fingerprint per
    file; only files with matching fingerprints are then compared line by line.
    """
    dataset = Dataset(spark, data_dir)
    lines = dataset.table("landed_lines").filter(~is_blank("line_text"))
    hash_sums = ", ".join(
        f"sum(xxhash64({seed}, line_text) & {2**24 - 1})" for seed in range(5)
    )
    files = (
        lines.groupBy("file_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"array({hash_sums}) AS fingerprint"),
        )
        .join(feed_files(dataset.table("landed_files")), "file_id")
    )
    content_key = ["feed", "line_count", "fingerprint"]
    originals = files.groupBy(content_key).agg(
        F.expr("min((landed_at, file_id, file_name)) AS original")
    )
    candidates = materialize(
        files.join(originals, content_key).filter("file_id <> original.file_id"),
        "suspects",
    )

    file_signs = candidates.selectExpr(
        "file_id AS suspect",
        "inline(array((file_id, 1 AS sign), (original.file_id, -1 AS sign)))",
    )
    false_positives = (
        skew_aware_join(lines, file_signs, ["file_id"], "inner")
        .groupBy("suspect", "line_text")
        .agg(F.expr("sum(sign) AS surplus"))
        .filter("surplus <> 0")
        .selectExpr("suspect AS file_id")
        .distinct()
    )
    duplicates = candidates.join(false_positives, "file_id", "left_anti")
    return duplicates.selectExpr(
        "feed", "file_name", "original.file_name AS original_name", "line_count"
    )
