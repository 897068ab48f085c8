"""A payments and chargebacks warehouse on Apache Spark that builds a star schema and reports from delimited files."""

from tallystar.functions.codes import STANDARD_CODES, ListedCodes
from tallystar.model import CHARGEBACKS, PAYMENTS
from tallystar.plans.loading.star import LoadOptions, OnViolation, Star, ViolationError
from tallystar.plans.upkeep.withdrawals import withdraw_files
from tallystar.session import build_session
from tallystar.sources.database import Database
from tallystar.sources.landing import Landing
from tallystar.sources.store import Store

__all__ = [
    "CHARGEBACKS",
    "PAYMENTS",
    "STANDARD_CODES",
    "Database",
    "Landing",
    "ListedCodes",
    "LoadOptions",
    "OnViolation",
    "Star",
    "Store",
    "ViolationError",
    "build_session",
    "withdraw_files",
]
