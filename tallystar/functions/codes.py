"""Reference codes for the currencies, gateways and payment methods that have fixed surrogate keys."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.model import CodeDimension


@dataclass(frozen=True)
class ListedCodes:
    """Code-to-key mappings for each kind of code. Matching is case- and whitespace-sensitive.

    The list is manually maintained configuration, embedded in query plans as literals. Codes do not need to be
    listed just because they appear in the data: the dimension tables can hold any number of unlisted codes.
    """

    by_kind: Mapping[str, Mapping[str, int]]

    @classmethod
    def from_table(cls, codes_df: DataFrame) -> ListedCodes:
        """Read the code list from a table with the columns ``kind``, ``code`` and ``code_id``."""
        by_kind: dict[str, dict[str, int]] = {}
        for kind, code, code_id in sorted(
            codes_df.select("kind", "code", "code_id").collect()
        ):
            by_kind.setdefault(kind, {})[code] = code_id
        return cls(by_kind)

    def of(self, dimension: CodeDimension) -> dict[str, int]:
        """Return the code-to-key mapping for a dimension."""
        return dict(self.by_kind.get(dimension.kind, {}))

    def is_listed(self, dimension: CodeDimension) -> Column:
        """Check whether the dimension's column holds a listed code. Supports Parquet predicate pushdown."""
        return F.col(dimension.column).isin(list(self.of(dimension)))

    def text(self, dimension: CodeDimension) -> Column:
        """Replace unlisted codes in the dimension's column with null, keeping the column name."""
        return F.when(self.is_listed(dimension), F.col(dimension.column)).alias(
            dimension.column
        )

    def key(self, dimension: CodeDimension) -> Column:
        """Look up the fixed surrogate key for the code in the dimension's column. Unlisted codes return null."""
        key_map = F.from_json(
            F.lit(json.dumps(self.of(dimension))), "map<string, bigint>"
        )
        return F.try_element_at(key_map, dimension.column)

    def place(self, dimension: CodeDimension) -> Column:
        """Return the code's 1-based list index: 0 if unlisted, null for null input. Unlike keys, indexes are dense."""
        return F.array_position(self._as_array(dimension), F.col(dimension.column))

    def code_at(self, dimension: CodeDimension, index: str) -> Column:
        """Return the code at an index from :meth:`place`, aliased to the dimension's column; null if out of range."""
        return F.get(self._as_array(dimension), F.expr(f"int({index} - 1)")).alias(
            dimension.column
        )

    def _as_array(self, dimension: CodeDimension) -> Column:
        return F.from_json(F.lit(json.dumps(list(self.of(dimension)))), "array<string>")


#: The default code list for a warehouse.
STANDARD_CODES = ListedCodes(
    {
        "currency": {"BRL": 1, "UYP": 2, "ARS": 3},
        "gateway": {
            "SLOPE_PROVIDER": 1,
            "SPREEDLY_PAYU": 2,
            "SPREEDLY_ADYEN": 3,
            "WOMPI": 4,
            "ADYEN": 5,
            "KALA": 6,
            "GOD-PAY": 7,
            "WALLET": 8,
            "PAYMENT": 9,
        },
        "method": {
            "ADJUSTMENT": 1,
            "TRANSFER": 2,
            "TRANSFER_LINK": 3,
            "CREDIT": 4,
            "BONO": 5,
            "CASH": 6,
            "REFUND": 7,
            "SMART_LINK": 8,
            "CREDIT_CARD": 9,
            "BOLETO_BANCARIO": 10,
            "LENDING": 11,
            "ANNULMENT": 12,
        },
    }
)
