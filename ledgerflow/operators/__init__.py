"""Relational operators on transaction tables."""
from ledgerflow.operators.projections import flatten_transactions
from ledgerflow.operators.tables import preview, union_tables

__all__ = [
    "flatten_transactions",
    "preview",
    "union_tables",
]
