"""Job input tables, read from a single directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallystar.functions.codes import STANDARD_CODES, ListedCodes
from tallystar.model import CHARGEBACKS, DATES, FEEDS, PAYMENTS, Feed
from tallystar.sources.frames import empty_frame
from tallystar.sources.store import Store

#: Metadata key under which a warehouse stores the code list used to assign its keys.
CODES_METADATA_KEY = "listed_codes"

SCHEMAS = {
    PAYMENTS.staging_table: PAYMENTS.staging_schema,
    CHARGEBACKS.staging_table: CHARGEBACKS.staging_schema,
    "listed_codes": "code string, kind string, code_id bigint",
    "stored_dates": "id_tiempo bigint, fecha date",
    "landed_files": (
        "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "landed_lines": "line_id bigint, file_id bigint, line_text string",
    "inferred_payments": (
        "payment_id bigint, currency_code string, gateway_code string, payment_method string, payment_date double,"
        " token_customer string, is_credit bigint, is_debit double, amount double"
    ),
    "inferred_chargebacks": (
        "chargebacks_id bigint, payment_date bigint, notification_date double, debit_date double,"
        " currency_code string, token_customer string, amount string, is_fraud bigint"
    ),
}


class Dataset:
    """A directory with one ``<table>.parquet`` per table in :data:`SCHEMAS`, or a warehouse written by a load.

    Only the tables that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._warehouse = Store(spark, folder).snapshot()

    def table(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read a table defined in :data:`SCHEMAS`. In a warehouse, ``stored_dates`` maps to the date dimension.

        Set ``all_columns`` to include columns added by the warehouse, such as a staged row's ``file_name``.
        """
        warehouse_table = DATES.table if name == "stored_dates" else name
        if warehouse_table in self._warehouse.tables:
            df = self._warehouse.read(warehouse_table)
            return (
                df
                if all_columns
                else df.select(empty_frame(self.spark, SCHEMAS[name]).columns)
            )
        path = self._warehouse.root / f"{name}.parquet"
        return self.spark.read.schema(SCHEMAS[name]).parquet(path.pattern)

    @cached_property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS.staging_table)

    @cached_property
    def chargebacks(self) -> DataFrame:
        return self.table(CHARGEBACKS.staging_table)

    @cached_property
    def staging(self) -> dict[Feed, DataFrame]:
        return {feed: self.table(feed.staging_table) for feed in FEEDS}

    @cached_property
    def codes(self) -> ListedCodes:
        """The code list the warehouse was loaded with, or the ``listed_codes`` table for a Parquet directory."""
        if self._warehouse.tables:
            return ListedCodes(
                self._warehouse.notes.get(CODES_METADATA_KEY, STANDARD_CODES.by_kind)
            )
        return ListedCodes.from_table(self.table("listed_codes"))


def last_load_day(staging_df: DataFrame) -> Column:
    """Return a staging table's latest load date as a scalar subquery. Reports use it as their as-of date."""
    return staging_df.selectExpr("date(max(loaded_at))").scalar()
