"""Reconciliation of row counts and amounts between staging and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import as_doubles, total
from tallystar.model import DATES, FEEDS, Feed
from tallystar.plans.loading.tables import build_tables
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.store import Snapshot

_LAYERS = ("staged", "fact", "reject")


def reconcile(staging: Mapping[Feed, DataFrame], warehouse: Snapshot) -> DataFrame:
    """Return staged, fact and reject row counts and amounts per feed, load day and currency.

    After a complete load, the staged totals equal the fact totals plus the reject totals.
    """
    group_keys = ["feed", "load_day", "currency_code"]
    layer_dfs = []
    for feed, staged in staging.items():
        facts = warehouse.read(feed.fact_table).withColumn(
            "currency_code", F.col("source_currency")
        )
        for layer, table in zip(
            _LAYERS, (staged, facts, warehouse.read(feed.rejects_table)), strict=True
        ):
            labels = [f"'{feed.name}' AS feed", f"'{layer}' AS place"]
            layer_dfs.append(
                table.selectExpr(
                    *labels, "date(loaded_at) AS load_day", "currency_code", "amount"
                )
            )
    layer_totals = (
        union_all(layer_dfs)
        .groupBy(*group_keys, "place")
        .agg(F.expr("count(*) AS rows"), total().alias("amount"))
    )
    pivoted = layer_totals.groupBy(group_keys).agg(
        *(
            F.expr(f"sum(IF(place = '{layer}', {measure}, 0)) AS {layer}_{measure}")
            for measure in ("rows", "amount")
            for layer in _LAYERS
        )
    )
    return pivoted.withColumns(as_doubles(*(f"{layer}_amount" for layer in _LAYERS)))


def load_reconciliation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load both fact tables from staging and :func:`reconcile` the result with the staged data."""
    dataset = Dataset(spark, data_dir)
    star = build_tables(
        dataset, [DATES.table, *(feed.fact_table for feed in FEEDS)], out
    )
    return reconcile(dataset.staging, star.tables)
