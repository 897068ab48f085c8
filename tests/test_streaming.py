"""Tests for streaming jobs across micro-batches, restarts and replays. All data is synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from tallystar import CHARGEBACKS, PAYMENTS, Star, Store
from tallystar.cli import main
from tallystar.functions.dates import utc_now
from tallystar.model import FEEDS
from tallystar.session import MAX_GROUP_ROWS, settings
from tallystar.streaming import alerts, links, loading, payments
from tallystar.streaming.inbox import read_staging_stream
from tallystar.streaming.live import LIVE_JOBS
from tests.comparing import (
    assert_matches_definition,
    assert_one_to_one,
    assert_consecutive_keys,
)
from tests.datasets import chargeback, write_landing_file, payment, write_table


class StreamHarness:
    """Staging directories, input streams and an output store for testing a streaming job."""

    def __init__(self, spark, root: Path):
        self.root = root
        self.store = Store(spark, root / "store")
        self._files = count()
        for feed in FEEDS:
            (root / feed.name).mkdir()
        self.streams = {
            feed: read_staging_stream(spark, root / feed.name, feed) for feed in FEEDS
        }

    def add(self, feed, *rows: dict) -> None:
        write_table(
            self.root / feed.name / f"{next(self._files)}.parquet",
            feed.staging_table,
            list(rows),
        )

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between the store commit and Spark's commit."""
        (commits_dir,) = (self.root / "store" / "_checkpoints").glob("*/commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def inbox(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_streaming_star_load_writes_each_valid_row_exactly_once(
    spark, awkward_dir, tmp_path
):
    totals_df = loading.stream_star_load(spark, awkward_dir, tmp_path)
    assert_matches_definition(
        totals_df.drop("id_tiempo"), awkward_dir, "daily_fact_totals"
    )
    assert_one_to_one((row.id_tiempo, row.fecha) for row in totals_df.collect())
    star = Star.open(spark, tmp_path)
    assert star.tables.notes["last_batch.star_load"] == 2
    assert star.key_violations().isEmpty()
    assert_consecutive_keys(row.payment_id for row in star.facts(PAYMENTS).collect())


def test_batch_replay_is_idempotent(inbox):
    inbox.add(PAYMENTS, payment(1))
    loading.start_star_load(inbox.streams, inbox.store).awaitTermination()
    versions = inbox.store.versions()
    inbox.forget_last_batch()
    loading.start_star_load(inbox.streams, inbox.store).awaitTermination()
    assert inbox.store.versions() == versions
    assert inbox.store.read("fact_payments").count() == 1


def test_stream_restart_without_checkpoint_raises(inbox):
    with inbox.store.transaction() as transaction:
        transaction.notes["last_batch.daily_totals"] = 4
    with pytest.raises(FileNotFoundError):
        payments.start_daily_totals(inbox.streams[PAYMENTS], inbox.store)


def test_files_are_ingested_once_regardless_of_modification_time(spark, tmp_path):
    def run_ingest() -> list[int]:
        loading.start_ingest(tmp_path / "in", store).awaitTermination()
        return sorted(row.payment_id for row in store.read("stg_payments").collect())

    store = Store(spark, tmp_path / "store")
    write_landing_file(
        tmp_path / "in", "payments/a.csv", "1;BRL;;;20220103;tok_a;t;f;1", "cut;off"
    )
    assert run_ingest() == run_ingest() == [1]
    os.utime(
        write_landing_file(
            tmp_path / "in", "payments/b.csv", "1;BRL;;;20220103;tok_a;t;f;1"
        ),
        (1, 1),
    )
    assert run_ingest() == [1, 1]
    assert store.read("malformed_payments").select(
        "file_name", "line_text"
    ).collect() == [("a.csv", "cut;off")]


def test_all_live_jobs_share_landing_dir_and_store(spark, tmp_path):
    command = ["watch", str(tmp_path / "in"), str(tmp_path / "out"), *LIVE_JOBS]
    started_at = utc_now()
    write_landing_file(
        tmp_path / "in", "payments/a.csv", "1;BRL;;;20220103;tok_a;t;f;5", "cut;off"
    )
    assert main(command) == 0
    write_landing_file(
        tmp_path / "in", "payments/b.csv", "1;BRL;;;20220103;tok_a;t;f;5"
    )
    write_landing_file(
        tmp_path / "in",
        "chargebacks/a.csv",
        *(f"{id};20220103;20220110;0;BRL;tok_a;5;t" for id in (7, 8, 9)),
    )
    assert main(command) == 0

    snapshot = Store(spark, tmp_path / "out").snapshot()
    assert [
        snapshot.read(table).count() for table in ("stg_payments", "malformed_payments")
    ] == [2, 1]
    assert snapshot.read(payments.DAILY_TOTALS).select(
        "payments", "amount"
    ).collect() == [(2, 10)]
    (unique_payment,) = snapshot.read(payments.UNIQUE_PAYMENTS).collect()
    assert started_at <= unique_payment.first_loaded_at <= utc_now()
    assert snapshot.read(alerts.WATCH_LIST).collect() == [
        ("tok_a", date(2022, 1, 10), 3, 3)
    ]
    assert sorted(row[:2] for row in snapshot.read(links.LINKS).collect()) == [
        (7, 1),
        (8, 1),
        (9, 1),
    ]


def test_running_query_updates_daily_totals_with_late_data(inbox):
    def await_totals() -> dict:
        query.processAllAvailable()
        return dict(
            inbox.store.read(payments.DAILY_TOTALS).select("fecha", "amount").collect()
        )

    inbox.add(PAYMENTS, payment(1), payment(2, payment_date=20320103))
    query = payments.start_daily_totals(
        inbox.streams[PAYMENTS], inbox.store, every="100 milliseconds"
    )
    try:
        assert await_totals() == {date(2022, 1, 3): 10, date(2032, 1, 3): 10}
        inbox.add(PAYMENTS, payment(3, amount=0.125, loaded_at=datetime(2022, 9, 1)))
        assert await_totals() == {date(2022, 1, 3): 10.13, date(2032, 1, 3): 10}
    finally:
        query.stop()


def test_deduplication_recovers_from_failures_before_and_after_commit(
    inbox, monkeypatch
):
    def run_deduplication() -> None:
        payments.start_deduplication(
            inbox.streams[PAYMENTS], inbox.store
        ).awaitTermination()

    earlier = datetime(2022, 1, 1)
    later = datetime(2022, 9, 1)
    inbox.add(PAYMENTS, payment(1), payment(1, loaded_at=earlier))
    run_deduplication()
    inbox.forget_last_batch()
    run_deduplication()
    inbox.add(
        PAYMENTS, payment(1, loaded_at=later), payment(1, loaded_at=later, amount=11.0)
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(Store, "_publish", lambda *_: 1 / 0)
        run_deduplication()
    run_deduplication()
    deduplicated_df = inbox.store.read(payments.UNIQUE_PAYMENTS).select(
        "amount", "first_loaded_at"
    )
    assert sorted(deduplicated_df.collect()) == [(10, earlier), (11, later)]


def test_late_row_can_remove_customer_from_watch_list(inbox):
    def run_alerts(*rows: dict) -> list:
        inbox.add(CHARGEBACKS, *rows)
        alerts.start_alerts(inbox.streams[CHARGEBACKS], inbox.store).awaitTermination()
        return inbox.store.read(alerts.WATCH_LIST).collect()

    assert run_alerts(chargeback(1), chargeback(2), chargeback(2)) == []
    assert run_alerts(chargeback(3, notification_date=20220208)) == [
        ("tok_a", date(2022, 2, 8), 3, 3)
    ]
    assert run_alerts(chargeback(1, notification_date=20220109)) == []


def test_chargeback_links_to_late_payment_only_within_join_window(inbox):
    def run_linking() -> list:
        links.start_linking(inbox.streams, inbox.store).awaitTermination()
        return inbox.store.read(links.LINKS).collect()

    cutoff = chargeback(1)["loaded_at"] + timedelta(days=180)
    inbox.add(CHARGEBACKS, chargeback(1))
    assert run_linking() == []
    inbox.add(
        PAYMENTS,
        payment(8, loaded_at=cutoff),
        payment(7, loaded_at=cutoff + timedelta(microseconds=1)),
    )
    assert run_linking() == [(1, 8, 1, cutoff)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_linking_handles_edge_cases_with_and_without_broadcast(
    spark, inbox, broadcast_limit
):
    def run_linking() -> list:
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
                MAX_GROUP_ROWS: "20",
            },
        ):
            links.start_linking(inbox.streams, inbox.store).awaitTermination()
        return sorted(inbox.store.read(links.LINKS).collect())

    chargeback_loaded_at = chargeback(1)["loaded_at"]
    next_year = datetime(2023, 6, 1)
    inbox.add(
        PAYMENTS,
        payment(None),
        payment(1, token_customer=None),
        payment(2, amount=float("nan")),
    )
    inbox.add(
        CHARGEBACKS,
        chargeback(None),
        chargeback(1, token_customer=None),
        chargeback(2, amount=float("nan")),
    )
    assert run_linking() == []
    inbox.add(
        PAYMENTS,
        *map(payment, range(10, 40)),
        payment(10),
        payment(3, amount=-0.0, token_customer=""),
    )
    assert run_linking() == []
    inbox.add(
        CHARGEBACKS,
        chargeback(3, amount=0.0, token_customer=""),
        chargeback(4),
        chargeback(4),
    )
    assert run_linking() == [
        (3, 3, 1, chargeback_loaded_at),
        (4, 10, 30, chargeback_loaded_at),
    ]
    inbox.add(
        PAYMENTS,
        *(
            payment(payment_id, amount=11.0, loaded_at=next_year)
            for payment_id in (10, 40)
        ),
    )
    inbox.add(CHARGEBACKS, chargeback(4, amount=11.0, loaded_at=next_year))
    assert run_linking() == [
        (3, 3, 1, chargeback_loaded_at),
        (4, 10, 31, chargeback_loaded_at),
    ]


def test_skewed_join_key_stores_one_row_per_input_and_link(inbox):
    times = [datetime(2022, 2, 1) + timedelta(minutes=minute) for minute in range(1000)]
    inbox.add(PAYMENTS, *(payment(i, loaded_at=time) for i, time in enumerate(times)))
    inbox.add(
        CHARGEBACKS, *(chargeback(i, loaded_at=time) for i, time in enumerate(times))
    )
    links.start_linking(inbox.streams, inbox.store).awaitTermination()
    snapshot = inbox.store.snapshot()
    assert sorted(snapshot.read(links.LINKS).collect()) == [
        (i, 0, 1000, time) for i, time in enumerate(times)
    ]
    assert sum(snapshot.read(table).count() for table in snapshot.tables) == 3000


def test_alerts_aggregate_skewed_token_by_day_and_ignore_duplicate_cases(inbox):
    for _ in range(2):
        inbox.add(CHARGEBACKS, *map(chargeback, range(500)))
        alerts.start_alerts(inbox.streams[CHARGEBACKS], inbox.store).awaitTermination()
    assert inbox.store.read(alerts.DAILY_CASES).collect() == [
        ("tok_a", date(2022, 1, 10), 500)
    ]
    assert inbox.store.read(alerts.CASES).count() == 500


def test_deduplication_preserves_negative_zero(inbox):
    inbox.add(PAYMENTS, payment(1, amount=-0.0))
    payments.start_deduplication(
        inbox.streams[PAYMENTS], inbox.store
    ).awaitTermination()
    assert [
        str(row.amount) for row in inbox.store.read(payments.UNIQUE_PAYMENTS).collect()
    ] == ["-0.0"]
