"""A copy of the transactions for analysts, without personal data."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schema import CLEAN_COLUMNS

_PERSONAL = "utilisateur_"


def keyed_digest(secret: str, column: str) -> Column:
    """HMAC-SHA256 of a text column; null stays null.

    Equal texts get equal digests, and nobody can compute one without the
    secret. It runs in Python, since a secret in a built-in expression would
    show up in query plans and event logs.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret is empty")

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return digest(column)


def without_personal_data(rows: DataFrame, secret: str) -> DataFrame:
    """The transaction columns, with ``user_key`` for the user's id and ``user_town`` for the address.

    The town is what follows the last ``', '`` of the address, null without
    one. Names, e-mails, streets and ids are left out.
    """
    address = F.col("utilisateur_adresse")
    town = F.when(F.contains(address, F.lit(", ")), F.substring_index(address, ", ", -1))
    return rows.select(
        *[c for c in CLEAN_COLUMNS if not c.startswith(_PERSONAL)],
        keyed_digest(secret, "utilisateur_id_utilisateur").alias("user_key"),
        town.alias("user_town"),
    )
