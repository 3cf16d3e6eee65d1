"""The clean job: raw topic messages to the flat euro transaction table.

Steps, in order: decode the value, parse it against the fixed schema, lift the
nested fields, convert USD amounts, coerce and shift the time, drop failed
payments, drop placeholder places. Every step is a row-wise built-in
expression, so the plan is one narrow stage with no shuffle and no Python, on
a batch table or a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codec import object_keys, parse_transactions, value_text
from ledgerflow.functions.currency import convert_currency
from ledgerflow.functions.timestamps import normalize_timestamp, shift_timestamp
from ledgerflow.operators.filters import kept, payment_kept, place_kept
from ledgerflow.operators.projections import flatten_transactions
from ledgerflow.schema import CLEAN_COLUMNS, DEFAULT_RULES, INTENDED_RULES, Rules


def parsed_flat(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelope rows parsed once and flattened to the 14 columns (plus ``keep``)."""
    return flatten_transactions(parse_transactions(envelope, keep=keep), keep=keep)


def transform(flat: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conversion and time steps on flat parsed rows; no row is dropped."""
    out = convert_currency(flat, rules)
    out = normalize_timestamp(out, rules.time_column)
    return shift_timestamp(out, rules.time_column, rules.shift_hours, rules.zone)


def clean_transactions(envelope: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """The whole stateless clean pipeline over envelope rows, batch or stream.

    One output row per kept input row, repeats included. Unparsable messages
    have a null payment method and are dropped without failing the job.
    """
    out = transform(parsed_flat(envelope, keep), rules).where(kept(rules))
    return out.select(*keep, *CLEAN_COLUMNS)


def clean_transactions_intended(envelope: DataFrame) -> DataFrame:
    """The clean job with the rules as designed: the ``None`` placeholder is
    dropped and times become Europe/Paris wall-clock time with daylight saving."""
    return clean_transactions(envelope, INTENDED_RULES)


def _reason(rules: Rules) -> Column:
    unparsable = object_keys(value_text("value")).isNull()
    return (
        F.when(unparsable, F.lit("unparsable"))
        .when(~payment_kept(rules), F.lit("payment"))
        .otherwise(F.lit("place"))
    )


def rejected_messages(envelope: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every message the clean job drops, with the first rule that rejects it.

    ``unparsable``: no value, empty, or not one JSON object; ``payment``: the
    payment rule; ``place``: the placeholder rule. Kept rows are exactly those
    ``clean_transactions`` keeps, so the two counts add up to the input.
    """
    return rejections(parsed_flat(envelope, keep=("partition", "offset", "value")), rules)


def rejections(flat: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rejected rows of parsed flat messages that kept ``partition``, ``offset``
    and ``value``, with their reason."""
    dropped = flat.where(~kept(rules))
    return dropped.select(
        "partition",
        "offset",
        value_text("value").alias("raw"),
        _reason(rules).alias("reason"),
    )


def keep_counts(envelope: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many messages each rule keeps, alone and together, in one pass.

    One global aggregate: each task sums its rows and only those partial sums
    are shuffled.
    """
    flat = parsed_flat(envelope)
    intended = Rules(placeholder=INTENDED_RULES.placeholder, place_columns=rules.place_columns)
    is_source = F.coalesce(F.col(rules.currency_column) == F.lit(rules.source_currency), F.lit(False))

    def count_if(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    return flat.agg(
        F.count(F.lit(1)).cast("long").alias("input_rows"),
        count_if(payment_kept(rules)).alias("kept_payment"),
        count_if(place_kept(rules)).alias("kept_place"),
        count_if(place_kept(intended)).alias("kept_place_intended"),
        count_if(kept(rules)).alias("kept"),
        count_if(is_source).alias("converted"),
    )


def write_clean_and_quarantine(
    envelope: DataFrame, table: str, quarantine: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Clean the messages into ``table`` and every dropped one into ``quarantine``.

    Each output is one pass over the messages, so nothing is held between them.
    Both paths must be new, so a rerun after a failure refuses to write
    instead of adding the same rows twice; the streaming form,
    ``run_ingest_with_quarantine``, appends exactly once through checkpoints.
    """
    clean_transactions(envelope, rules).write.mode("errorifexists").parquet(table)
    rejected_messages(envelope, rules).write.mode("errorifexists").parquet(quarantine)
