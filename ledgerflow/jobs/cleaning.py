"""Jobs over the raw topic dump: parsing, each cleaning step, the whole clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions.codec import decode_value as decode
from ledgerflow.functions.codec import encode_json as encode
from ledgerflow.functions.codec import extra_keys, inspect_json, parse_transactions, value_text
from ledgerflow.functions.currency import convert_currency as convert
from ledgerflow.functions.timestamps import local_wall_time, shifted, to_timestamp_strict
from ledgerflow.operators.filters import drop_containing, drop_value
from ledgerflow.plans import clean, profile
from ledgerflow.schema import DEFAULT_RULES, INTENDED_RULES, TRANSACTION_FIELDS, Rules
from ledgerflow.sources.tables import load_table, spread


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return spread(load_table(spark, tables_dir, "topic_messages"))


def _flat(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return clean.parsed_flat(_topic(spark, tables_dir), keep)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message through the clean job, default rules."""
    return clean.clean_transactions(_topic(spark, tables_dir))


def clean_transactions_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message through the clean job with the intended rules."""
    return clean.clean_transactions_intended(_topic(spark, tables_dir))


def decode_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message value as UTF-8 text."""
    return decode(_topic(spark, tables_dir))


def expand_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed into the nine transaction fields."""
    return parse_transactions(_topic(spark, tables_dir))


def flatten_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed and flattened to the 14 columns, values unchanged."""
    return _flat(spark, tables_dir)


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed message serialised again as JSON."""
    parsed = parse_transactions(_topic(spark, tables_dir), keep=("partition", "offset"))
    return encode(parsed, TRANSACTION_FIELDS, keep=("partition", "offset"))


def drop_failed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed flat messages whose payment method is present and not 'erreur'."""
    return drop_value(_flat(spark, tables_dir), DEFAULT_RULES.payment_column, DEFAULT_RULES.failed_payment)


def drop_placeholder_addresses(spark: SparkSession, tables_dir: str, needle: str = "none") -> DataFrame:
    """Parsed flat messages whose place and user address hold no ``needle``."""
    return drop_containing(_flat(spark, tables_dir), DEFAULT_RULES.place_columns, needle)


def drop_placeholder_addresses_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``drop_placeholder_addresses`` with the 'None' placeholder."""
    return drop_placeholder_addresses(spark, tables_dir, INTENDED_RULES.placeholder)


def convert_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed flat messages with USD amounts converted to EUR."""
    return convert(_flat(spark, tables_dir), DEFAULT_RULES)


def convert_currency_with_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``convert_currency``, converting the unit price too."""
    return convert(_flat(spark, tables_dir), Rules(amounts=("montant", "prix_unitaire")))


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date field's text of each message, and that text as a timestamp."""
    topic = _topic(spark, tables_dir)
    text = value_text("value")
    # The field as a variant: only a JSON string counts as date text.
    field = F.from_json(text, "date variant").getField("date")
    date_text = F.when(F.schema_of_variant(field) == F.lit("STRING"), F.variant_get(field, "$", "string"))
    return topic.select("partition", "offset", date_text.alias("date_text")).withColumn(
        "date", to_timestamp_strict(F.col("date_text"))
    )


def shift_timestamp(spark: SparkSession, tables_dir: str, hours: int = 1) -> DataFrame:
    """Each parsed time and the time an exact number of hours later."""
    flat = _flat(spark, tables_dir, keep=("partition", "offset"))
    return flat.select("partition", "offset", "date", shifted(F.col("date"), hours).alias("shifted"))


def shift_timestamp_paris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed time and its Europe/Paris wall-clock time."""
    flat = _flat(spark, tables_dir, keep=("partition", "offset"))
    local = local_wall_time(F.col("date"), "Europe/Paris")
    return flat.select("partition", "offset", "date", local.alias("local_date"))


def inspect_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message decoded without a schema and flagged when not valid JSON."""
    return inspect_json(_topic(spark, tables_dir), keep=("partition", "offset"))


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose JSON object has top-level keys the fixed schema lacks."""
    topic = _topic(spark, tables_dir)
    keys = topic.select("partition", "offset", extra_keys(value_text("value")).alias("extra_keys"))
    return keys.where(F.size("extra_keys") > 0)


def message_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types of values that producers send, and since when."""
    return profile.message_schema_profile(_topic(spark, tables_dir))


def clean_keep_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages each cleaning rule keeps, alone and together."""
    return clean.keep_counts(_topic(spark, tables_dir))

