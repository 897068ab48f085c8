"""Declarative warehouse model: two feeds, four dimensions and two fact tables.

The star schema uses the Spanish table and column names familiar to its users: ``tiempo`` (time), ``fecha`` (date),
``anio`` (year), ``mes`` (month), ``dia`` (day), ``divisa`` (currency), ``metodopago`` (payment method).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from dataclasses import field as dataclass_field


@dataclass(frozen=True)
class Field:
    """A feed column and its declared constraints."""

    name: str
    type: str
    max_length: int | None = None
    #: Rows missing this value are rejected from the fact table.
    required: bool = False
    #: The source contract requires this value, but rows missing it are still loaded.
    required_at_source: bool = False
    #: The value is a date encoded as a YYYYMMDD integer.
    is_date: bool = False
    #: The source uses 0 for a date that is not yet set, which the warehouse stores as its default date.
    zero_is_default: bool = False


@dataclass(frozen=True)
class Feed:
    """A source feed of delimited files. Its name is also its directory under the landing root."""

    name: str
    #: Fields in file order. The first is the source system's record id.
    fields: tuple[Field, ...]
    #: Tie-breaker columns, compared first when two versions of a record have the same load time.
    newer_if_greater: tuple[str, ...] = ()
    #: Whether header lines are skipped rather than treated as malformed. Does not affect feed equality.
    has_header: bool = dataclass_field(default=False, compare=False)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def dates(self) -> list[Field]:
        return [field for field in self.fields if field.is_date]

    @property
    def staging_schema(self) -> str:
        """The staging schema as DDL: the feed's columns plus the timestamp of the run that staged the row."""
        return ", ".join(
            [*(f"{f.name} {f.type}" for f in self.fields), "loaded_at timestamp_ntz"]
        )

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def backlog_table(self) -> str:
        return f"unbuilt_{self.name}"

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"

    @property
    def malformed_table(self) -> str:
        return f"malformed_{self.name}"

    @property
    def rejects_table(self) -> str:
        return f"rejected_{self.name}"


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each distinct value of ``column`` to a surrogate ``key``."""

    table: str
    key: str
    column: str
    schema: str


@dataclass(frozen=True)
class CodeDimension(Dimension):
    """A dimension of string codes. Codes in the reference list for its ``kind`` have fixed keys."""

    kind: str
    max_length: int
    #: Feeds that supply members, each with a SQL predicate that filters its rows.
    sources: tuple[tuple[Feed, str], ...]


PAYMENTS = Feed(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("currency_code", "string", max_length=3, required_at_source=True),
        Field("gateway_code", "string", max_length=20),
        Field("payment_method", "string", max_length=20),
        Field("payment_date", "bigint", is_date=True),
        Field("token_customer", "string", max_length=50),
        Field("is_credit", "string", max_length=1, required=True),
        Field("is_debit", "string", max_length=1, required=True),
        Field("amount", "double"),
    ),
)

CHARGEBACKS = Feed(
    "chargebacks",
    (
        Field("chargebacks_id", "bigint"),
        Field("payment_date", "bigint", is_date=True),
        Field("notification_date", "bigint", is_date=True),
        Field("debit_date", "bigint", is_date=True, zero_is_default=True),
        Field("currency_code", "string", max_length=3),
        Field("token_customer", "string", max_length=50),
        Field("amount", "double"),
        Field("is_fraud", "string", max_length=1, required=True),
    ),
    newer_if_greater=("debit_date",),
)

FEEDS = (PAYMENTS, CHARGEBACKS)

#: The non-id columns of both feeds, in the order used by the combined flat table.
FLAT_COLUMNS = (
    "currency_code",
    "gateway_code",
    "payment_method",
    "payment_date",
    "notification_date",
    "debit_date",
    "token_customer",
    "is_credit",
    "is_debit",
    "is_fraud",
    "amount",
)

DATES = Dimension(
    table="tiempo_dim",
    key="id_tiempo",
    column="fecha",
    schema="id_tiempo bigint, fecha date, anio bigint, mes bigint, dia bigint, dia_semana string",
)

CURRENCIES = CodeDimension(
    table="divisa_dim",
    key="id_currency",
    column="currency_code",
    schema="id_currency bigint, currency_code string, listed boolean",
    kind="currency",
    max_length=3,
    sources=((PAYMENTS, "gateway_code IS NOT NULL"), (CHARGEBACKS, "true")),
)

GATEWAYS = CodeDimension(
    table="gateway_dim",
    key="id_gateway",
    column="gateway_code",
    schema="id_gateway bigint, gateway_code string, listed boolean",
    kind="gateway",
    max_length=20,
    sources=((PAYMENTS, "true"),),
)

METHODS = CodeDimension(
    table="metodopago_dim",
    key="id_paymentmethod",
    column="payment_method",
    schema="id_paymentmethod bigint, payment_method string, listed boolean",
    kind="method",
    max_length=20,
    sources=((PAYMENTS, "true"),),
)

CODE_DIMENSIONS = (CURRENCIES, GATEWAYS, METHODS)
DIMENSIONS = (DATES, *CODE_DIMENSIONS)

#: Primary key of each of the six star schema tables.
STAR_KEYS = {dim.table: dim.key for dim in DIMENSIONS} | {
    feed.fact_table: feed.key for feed in FEEDS
}

#: Payment methods that reverse an earlier payment.
REVERSAL_METHODS = ("REFUND", "ANNULMENT")


def foreign_keys(feed: Feed) -> dict[str, Dimension]:
    """Map each foreign key column in a feed's fact table to the dimension it references."""
    code_dimensions = {
        dim.column: dim for dim in CODE_DIMENSIONS if dim.column in feed.columns
    }
    return code_dimensions | {field.name: DATES for field in feed.dates}


def feeds_with_headers(has_header: bool) -> list[Feed]:
    """Return both feeds, configured for files with or without a header line."""
    return [replace(feed, has_header=has_header) for feed in FEEDS]
