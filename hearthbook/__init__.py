"""Spark analytics, reports and load jobs for multi-household financial ledgers."""

from hearthbook.ledger import Ledger

__all__ = ["Ledger"]
