"""Jobs that replay a dataset's landing archive through the file loaders.

Each job restores the archived files to a new landing directory, runs the same loader as a scheduled load, and
reports on the stored tables. Use them to rebuild a warehouse from its source files, or to test monthly
loads, crash recovery or a stricter violation policy on real files before rollout.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.model import CHARGEBACKS, FEEDS, FLAT_COLUMNS, PAYMENTS, STAR_KEYS, Feed
from tallystar.operators.distinct import distinct_ids
from tallystar.operators.parsing import PARSE_ERROR_COLUMNS, parse_lines
from tallystar.plans.loading.checksums import fact_checksums, staging_checksums
from tallystar.plans.loading.inference import stage_with_inferred_types
from tallystar.plans.loading.intake import REFUSED_FILES, stage_files
from tallystar.plans.loading.ledger import LOADED_FILES
from tallystar.plans.loading.staging import stage_rows
from tallystar.plans.loading.star import LoadOptions, OnViolation, Star
from tallystar.plans.loading.warehouse import load_warehouse
from tallystar.session import run_concurrently
from tallystar.sources.archive import Replay, archive_landing, feed_files
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import empty_frame, local_frame, union_all
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.store import Store


def landing_inventory(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Scan a landing directory into a new archive and return each feed file's line count and text size in bytes.

    On a replay, this verifies that the archive restores every file in full.
    """
    archive = archive_landing(
        spark, Replay(Dataset(spark, data_dir)).deliver(), out
    ).snapshot()
    sizes_df = (
        archive.read("landed_lines")
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(octet_length(line_text)) AS text_bytes"),
        )
    )
    files_df = feed_files(archive.read("landed_files")).join(
        sizes_df, "file_id", "left"
    )
    return files_df.select("feed", "file_name", "line_count", "text_bytes").fillna(0)


def _ingest(dataset: Dataset, feed: Feed, out: str | None) -> DataFrame:
    replay = Replay(dataset, under=feed.name)
    store = stage_files(
        dataset.spark, replay.deliver(), out, feeds=[feed], arrivals=replay.arrivals
    )
    return store.read(feed.staging_table).select("file_name", *feed.columns)


def ingest_payment_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage each well-formed payment line with its file name, without validation or deduplication."""
    return _ingest(Dataset(spark, data_dir), PAYMENTS, out)


def ingest_chargeback_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage each well-formed chargeback line with its file name, without validation or deduplication."""
    return _ingest(Dataset(spark, data_dir), CHARGEBACKS, out)


def ingest_inferred_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage both feeds with schemas inferred from their first files, and profile the staged columns.

    Returns one row per feed and column: its ``staged_type``, the ``staged_rows`` and ``null_count`` of the stored
    table, and ``misfit_lines``, the number of lines quarantined for a type mismatch in that column.
    """
    replay = Replay(Dataset(spark, data_dir))
    store = Store(spark, out)
    feeds = stage_with_inferred_types(
        spark, replay.deliver(), store.root, FEEDS, replay.arrivals
    )
    snapshot = store.snapshot()
    counts_schema = "staged_rows bigint, null_count bigint, misfit_lines bigint"
    report_dfs = [
        empty_frame(
            spark,
            f"feed string, column_name string, staged_type string, {counts_schema}",
        )
    ]
    for feed in feeds:
        column_stats = ", ".join(
            f"struct('{field.name}' AS column_name, '{field.type}' AS staged_type,"
            f" count(*) AS staged_rows, count_if({field.name} IS NULL) AS null_count)"
            for field in feed.fields
        )
        profile_df = snapshot.read(feed.staging_table).selectExpr(
            f"'{feed.name}' AS feed", f"inline(array({column_stats}))"
        )
        mismatches_df = (
            snapshot.read(feed.malformed_table)
            .groupBy("column_name")
            .agg(F.expr("count(*) AS misfit_lines"))
        )
        report_dfs.append(
            profile_df.join(mismatches_df, "column_name", "left").fillna(
                {"misfit_lines": 0}
            )
        )
    return union_all(report_dfs)


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine lines that do not match their feed's schema, storing the raw text and the failure reason."""
    landing = Replay(Dataset(spark, data_dir)).deliver()
    malformed_df = union_all(
        parse_lines(landing.read(feed), feed)
        .filter("reason IS NOT NULL")
        .selectExpr(f"'{feed.name}' AS feed", "file_name", *PARSE_ERROR_COLUMNS)
        for feed in FEEDS
    )
    return Store(spark, out).write("malformed_lines", malformed_df.hint("rebalance"))


def prepare_incremental_replay(dataset: Dataset, store: Store) -> Replay:
    """Copy missing staging tables from the dataset to the store, and prepare a replay of the files landed since."""
    with store.transaction() as transaction:
        missing_feeds = [
            feed for feed in FEEDS if feed.staging_table not in transaction.tables
        ]
        copy_tasks = [
            partial(stage_rows, transaction, feed, dataset.staging[feed])
            for feed in missing_feeds
        ]
        return run_concurrently(dataset.spark, [partial(Replay, dataset), *copy_tasks])[
            0
        ]


def staging_append(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import existing staging tables with their history, and append newly landed files.

    Processed files are moved out of the landing directory once their rows are stored. Returns checksums per load day.
    """
    store = Store(spark, out)
    replay = prepare_incremental_replay(Dataset(spark, data_dir), store)
    processed_dir = new_scratch_path(spark, "processed")
    stage_files(
        spark,
        replay.deliver(),
        store.root,
        arrivals=replay.arrivals,
        processed=processed_dir,
    )
    return staging_checksums(store.snapshot(), "load_day")


def warehouse_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a full load: stage both feeds, quarantine invalid rows, and write dimensions and facts.

    Returns all stored facts of both feeds, with foreign keys resolved to their dimension values.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out)
    replay = Replay(dataset)
    options = LoadOptions(OnViolation.QUARANTINE, dataset.codes)
    load_warehouse(
        spark, replay.deliver(), store.root, options, arrivals=replay.arrivals
    )
    star = Star(store.snapshot())
    facts_df = union_all(
        star.decoded(feed).selectExpr(
            f"'{feed.name}' AS feed", f"{feed.key} AS fact_id", "*"
        )
        for feed in FEEDS
    )
    return facts_df.select("feed", "fact_id", "source_id", *FLAT_COLUMNS)


def warehouse_load_incremental(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_times: Sequence[datetime] = (datetime(2022, 11, 1), datetime(2022, 12, 1)),
) -> DataFrame:
    """Load a warehouse incrementally: at each of ``run_times``, then with all files, then with no new files.

    Returns one row per run and star table, with the number of rows added and the table's total row count and
    distinct key count after that run.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out)
    replay = Replay(dataset)
    options = LoadOptions(OnViolation.QUARANTINE, dataset.codes)
    added_counts, key_dfs = [], []
    for run, run_time in enumerate([*run_times, None, None], start=1):
        report = load_warehouse(
            spark,
            replay.deliver(run_time),
            store.root,
            options,
            arrivals=replay.arrivals,
        )
        snapshot = store.snapshot()
        for table, key in STAR_KEYS.items():
            added_counts.append((run, table, report.added[table]))
            key_dfs.append(
                snapshot.read(table).selectExpr(
                    f"{run} AS run", f"'{table}' AS table_name", f"{key} AS key"
                )
            )
    totals_df = distinct_ids(
        union_all(key_dfs),
        ["run", "table_name"],
        "key",
        "distinct_keys",
        rows_total=F.count("*"),
    )
    runs_df = local_frame(
        spark, added_counts, "run int, table_name string, rows_added bigint"
    )
    return (
        runs_df.join(totals_df, ["run", "table_name"], "left")
        .select(*runs_df.columns, "rows_total", "distinct_keys")
        .fillna(0)
    )


class _SimulatedCrash(Exception):
    """Raised to abort a load at a point where a real crash could occur."""


def _crash_before(stop_at: str, table: str) -> None:
    if table == stop_at:
        raise _SimulatedCrash(table)


def warehouse_load_restart(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_run_time: datetime = datetime(2022, 12, 1),
    stop_at: str = CHARGEBACKS.fact_table,
) -> DataFrame:
    """Test crash recovery: abort the second load just before it writes the ``stop_at`` table, then rerun it.

    Returns checksums per feed and payment date of the facts visible to readers in each phase: ``stopped`` has
    only the first load's facts, and ``recovered`` has every fact exactly once.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out)
    replay = Replay(dataset)
    options = LoadOptions(OnViolation.QUARANTINE, dataset.codes)
    run_load = partial(
        load_warehouse, spark, replay.landing, store.root, arrivals=replay.arrivals
    )

    replay.deliver(first_run_time)
    run_load(options)
    replay.deliver()
    with suppress(_SimulatedCrash):
        run_load(replace(options, before_write=partial(_crash_before, stop_at)))
    star_by_phase = {"stopped": Star(store.snapshot())}
    run_load(options)
    star_by_phase["recovered"] = Star(store.snapshot())

    facts_df = union_all(
        star.facts(feed, payment_date="payment_date.fecha").selectExpr(
            f"'{phase}' AS phase",
            f"'{feed.name}' AS feed",
            "payment_date",
            f"{feed.key} AS key",
            "amount",
        )
        for phase, star in star_by_phase.items()
        for feed in FEEDS
    )
    return fact_checksums(facts_df, ["phase", "feed"], ["payment_date"])


def warehouse_load_strict(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each file atomically. A file with any invalid line stays in the landing directory for repair.

    Returns one row per feed file: its line and violation counts, whether it was accepted, and how many of its
    lines were loaded as facts or rejected as ``undated``.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out)
    replay = Replay(dataset)
    options = LoadOptions(OnViolation.REFUSE_FILE, dataset.codes)
    load_warehouse(
        spark, replay.deliver(), store.root, options, arrivals=replay.arrivals
    )
    snapshot = store.snapshot()
    audit_dfs = [
        snapshot.read(LOADED_FILES).selectExpr(
            "feed", "file_name", "staged AS line_count"
        ),
        snapshot.read(REFUSED_FILES).select(
            "feed", "file_name", "line_count", "violations"
        ),
        *(
            snapshot.read(table).selectExpr(
                f"'{feed.name}' AS feed", "file_name", f"true AS {flag}"
            )
            for feed in FEEDS
            for table, flag in (
                (feed.fact_table, "is_fact"),
                (feed.rejects_table, "is_undated"),
            )
        ),
    ]
    return (
        union_all(audit_dfs)
        .groupBy("feed", "file_name")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("coalesce(sum(violations), 0) AS violations"),
            F.expr("count(violations) = 0 AS accepted"),
            F.expr("count(is_fact) AS facts"),
            F.expr("count(is_undated) AS undated"),
        )
    )
