"""Sales by month, refunds beyond what was paid, and what became of failed payments."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.currency import convert_currency
from ledgerflow.plans.clean import parsed_flat
from ledgerflow.schema import CLEAN_COLUMNS, DEFAULT_RULES, Rules

PURCHASE, REFUND = "achat", "remboursement"
USER = "utilisateur_id_utilisateur"


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text with each accent joined to its letter, which Spark has no function for."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def town(place: Column) -> Column:
    """What follows the last comma of a place; null without one."""
    return F.when(place.contains(", "), F.substring_index(place, ", ", -1))


def _total(kind: str) -> Column:
    """Amounts of one kind of transaction added up exactly, so that the order of rows makes no difference."""
    return F.coalesce(F.sum(F.when(F.col("type_transaction") == kind, F.col("montant").cast("decimal(28, 10)"))), F.lit(0)).cast("double")


def sales_report(committed: DataFrame) -> DataFrame:
    """Purchases, refunds and distinct buyers for each month and currency: in total, by town, by product, and by both.

    ``by_town`` and ``by_product`` tell which of the two divide a row. Equal
    rows are one transaction, in whatever files they are.
    """
    rows = committed.where(F.col("type_transaction").isin(PURCHASE, REFUND)).select(*CLEAN_COLUMNS).distinct()
    place = town(F.col("lieu"))
    rows = rows.select(
        F.trunc(F.col("date").cast("date"), "month").alias("month"), "devise", place.alias("town"), "produit", "type_transaction", "montant", USER)
    # Only accents need composing, and most towns have none.
    plain = F.col("town").isNull() | F.col("town").rlike(r"^[\x00-\x7F]*$")
    rows = rows.where(plain).unionByName(rows.where(~plain).withColumn("town", _composed("town")))
    sets = [[], ["town"], ["produit"], ["town", "produit"]]
    groups = rows.groupingSets([[F.col(c) for c in ["month", "devise", *s]] for s in sets], "month", "devise", "town", "produit")
    purchase = F.col("type_transaction") == PURCHASE
    report = groups.agg(
        (F.grouping("town") == 0).alias("by_town"), (F.grouping("produit") == 0).alias("by_product"),
        F.count_if(purchase).alias("purchases"), _total(PURCHASE).alias("purchase_total"),
        F.count_if(F.col("type_transaction") == REFUND).alias("refunds"), _total(REFUND).alias("refund_total"),
        F.count_distinct(F.when(purchase, F.col(USER))).alias("buyers"))
    return report.select("month", "devise", "by_town", "by_product", "town", "produit", "purchases", "purchase_total",
                         "refunds", "refund_total", "buyers")


def excess_refunds(committed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Refunds by which a user has got back more than they had ever paid in that currency.

    ``paid`` and ``refunded`` are the user's totals up to the refund's own time.
    Totals are carried from day to day, so a user with very many transactions
    is divided into days.
    """
    rows = committed.where(F.col("type_transaction").isin(PURCHASE, REFUND)).where(
        F.col(USER).isNotNull() & F.col("date").isNotNull() & F.col("montant").isNotNull()).select(*CLEAN_COLUMNS).distinct()
    # A null currency is one currency; a prefix keeps it apart from any text.
    currency = F.coalesce(F.concat(F.lit("="), "devise"), F.lit("")).alias("currency")
    amount, none = F.col("montant").cast("decimal(20, 10)"), F.lit(0).cast("decimal(20, 10)")
    rows = rows.select("id_transaction", USER, "devise", "date", "montant", currency, F.col("date").cast("date").alias("day"),
                       F.when(F.col("type_transaction") == PURCHASE, amount).otherwise(none).alias("paid"),
                       F.when(F.col("type_transaction") == REFUND, amount).otherwise(none).alias("refunded"),
                       (F.col("type_transaction") == REFUND).alias("is_refund"))
    who = [USER, "currency"]
    before = Window.partitionBy(*who).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*who, "day").agg(F.sum("paid").alias("p"), F.sum("refunded").alias("r")).select(
        *who, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("decimal(30, 10)").alias(f"{c}_before") for c in "pr"])
    so_far = Window.partitionBy(*who, "day").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.withColumns({c: F.sum(c).over(so_far) for c in ("paid", "refunded")}).where("is_refund").join(days, [*who, "day"])
    return totals.select(
        "id_transaction", USER, "devise", "date", "montant", (F.col("paid") + F.col("p_before")).cast("double").alias("paid"),
        (F.col("refunded") + F.col("r_before")).cast("double").alias("refunded")).where(F.col("refunded") > F.col("paid") + tolerance)


def failed_payment_recovery(messages: DataFrame, limit: dt.timedelta = dt.timedelta(hours=24), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each failed payment with the time at which the same user next paid for the same kind of transaction, if within ``limit``.

    Replays of one message count once. Users are compared within spans of
    ``limit``, so one with very many messages is divided.
    """
    place = ("topic", "partition", "offset")
    paid = convert_currency(parsed_flat(messages, keep=(*place, "timestamp")), rules).where(F.col(rules.payment_column).isNotNull()).select(
        *place, F.col("timestamp").alias("failed_at"), USER, "type_transaction", "montant", "devise",
        (F.col(rules.payment_column) == rules.failed_payment).alias("failed"))
    failed = paid.where("failed").drop("failed").dropDuplicates(place)
    known = F.col(USER).isNotNull() & F.col("type_transaction").isNotNull()
    step = int(limit / dt.timedelta(microseconds=1))
    micros = F.unix_micros("failed_at")
    span = F.floor(micros / step)
    # A success is also of use to failures of the span before it.
    successes = paid.where(~F.col("failed") & known).select(
        USER, "type_transaction", micros.alias("at"), F.explode(F.array(span, span - 1)).alias("span")).distinct()
    waiting = failed.where(known).withColumns({"at": micros, "span": span})
    both = waiting.withColumn("success", F.lit(None).cast("long")).unionByName(
        successes.withColumn("success", F.col("at")), allowMissingColumns=True)
    # From the latest message backwards: the least time among all later successes is the next one.
    later = Window.partitionBy(USER, "type_transaction", "span").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("next", F.min("success").over(later)).where("failed_at is not null")
    recovered = F.when(F.col("next") - F.col("at") <= step, F.timestamp_micros("next")).alias("recovered_at")
    return found.select(*failed.columns, recovered).unionByName(
        failed.where(~known).withColumn("recovered_at", F.lit(None).cast("timestamp")))
