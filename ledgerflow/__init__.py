"""ledgerflow: a Spark engine for a stream of payment transactions.

Parse, convert, shift, filter and flatten JSON transaction messages into a
checkpointed Parquet table, then publish, mirror or archive it. See
``ledgerflow.plans.clean.clean_transactions`` for the core job.
"""

from ledgerflow.schema import CLEAN, DEFAULT_RULES, ENVELOPE, INTENDED_RULES, LANDED, TRANSACTION, Rules

__all__ = ["CLEAN", "DEFAULT_RULES", "ENVELOPE", "INTENDED_RULES", "LANDED", "TRANSACTION", "Rules"]
