"""Airline booking data on Spark: ingestion, seat allocation, reporting and normalization."""

from seatledger.cabins import STANDARD_LAYOUT, Cabin, Layout
from seatledger.relations import Dependency, Relation

__all__ = ["STANDARD_LAYOUT", "Cabin", "Dependency", "Layout", "Relation"]
