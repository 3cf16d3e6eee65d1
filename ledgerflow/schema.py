"""Schemas of the payment-transaction data and the rules of the clean job.

Field names are French because the producers send them that way:
montant = amount, devise = currency, lieu = place, moyen_paiement = payment
method, details = order line, utilisateur = user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Kafka source layout. Offline, Parquet files with this schema stand in for the topic.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DETAILS = T.StructType(
    [
        T.StructField("produit", T.StringType()),
        T.StructField("quantite", T.IntegerType()),
        T.StructField("prix_unitaire", T.FloatType()),
    ]
)

USER = T.StructType(
    [
        T.StructField("id_utilisateur", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("adresse", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

# The fixed schema every message value is parsed against.
TRANSACTION = T.StructType(
    [
        T.StructField("id_transaction", T.StringType()),
        T.StructField("type_transaction", T.StringType()),
        T.StructField("montant", T.FloatType()),
        T.StructField("devise", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("lieu", T.StringType()),
        T.StructField("moyen_paiement", T.StringType()),
        T.StructField("details", DETAILS),
        T.StructField("utilisateur", USER),
    ]
)

TRANSACTION_FIELDS = tuple(f.name for f in TRANSACTION.fields)

# Structs whose leaves keep their own name when flattened; leaves of the other
# structs are prefixed with the struct name and an underscore.
UNPREFIXED_STRUCTS = ("details",)


def flat_name(struct: str, leaf: str) -> str:
    """Column name of a nested leaf in the flat table."""
    return leaf if struct in UNPREFIXED_STRUCTS else f"{struct}_{leaf}"


def _flat_fields() -> list[T.StructField]:
    out: list[T.StructField] = []
    for f in TRANSACTION.fields:
        if isinstance(f.dataType, T.StructType):
            out += [T.StructField(flat_name(f.name, leaf.name), leaf.dataType) for leaf in f.dataType.fields]
        elif f.name == "montant":
            out.append(T.StructField("montant", T.DoubleType()))
        else:
            out.append(T.StructField(f.name, f.dataType))
    return out


# The clean table: 14 flat columns; the amount is a double once converted.
CLEAN = T.StructType(_flat_fields())
CLEAN_COLUMNS = tuple(CLEAN.fieldNames())

# Rows of the landing directory tagged with the file that holds them.
LANDED = T.StructType([T.StructField("file_name", T.StringType())] + CLEAN.fields)

# The ingest checkpoint's offsets, one row per micro-batch and topic partition.
OFFSET_LOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed", T.BooleanType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Rules:
    """Parameters of the clean job.

    The defaults are the rules the ingest applies in production, kept so its
    output stays comparable: a fixed one-hour shift and a case-sensitive
    search for the lower-case text ``none``. ``INTENDED_RULES`` holds the
    rules as designed: the ``None`` placeholder and Paris wall-clock time.
    """

    source_currency: str = "USD"
    target_currency: str = "EUR"
    rate: float = 0.92
    amounts: tuple[str, ...] = ("montant",)
    currency_column: str = "devise"
    time_column: str = "date"
    shift_hours: int = 1
    # When set, times are taken as UTC instants and converted to this zone's
    # wall-clock time (timestamp without zone) instead of being shifted.
    zone: str | None = None
    payment_column: str = "moyen_paiement"
    failed_payment: str = "erreur"
    place_columns: tuple[str, ...] = ("utilisateur_adresse", "lieu")
    placeholder: str = "none"


DEFAULT_RULES = Rules()
INTENDED_RULES = Rules(placeholder="None", zone="Europe/Paris")

DEFAULT_TOPIC = "capteur"
