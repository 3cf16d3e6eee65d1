"""What the topic and the landed files hold about one user, for a person who asks for their data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codec import inspect_json, to_json_text, value_text

# Characters that JSON may write as a backslash and a letter or the character itself.
_SHORT_ESCAPES = {'"': '"', "\\": "\\", "/": "/", "\b": "b", "\f": "f", "\n": "n", "\r": "r", "\t": "t"}


def json_string_pattern(text: str) -> str:
    """A regular expression for every way in which JSON may write the text as a string."""

    def spellings(char: str) -> str:
        units = char.encode("utf-16-be").hex()
        ways = ["".join(rf"\\u(?i:{units[i:i + 4]})" for i in range(0, len(units), 4))]
        if char in _SHORT_ESCAPES:
            ways.append(rf"\\\x{{{ord(_SHORT_ESCAPES[char]):x}}}")
        if char not in '"\\' and char >= " ":
            ways.append(rf"\x{{{ord(char):x}}}")
        return f"(?:{'|'.join(ways)})"

    return f'"{"".join(map(spellings, text))}"'


def messages_naming(messages: DataFrame, key: str, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid JSON messages that have, at any depth, this key with exactly this text, as ``json`` (plus ``keep``)."""
    # Inside a string a quote has a backslash before it, so after a brace, a comma or a space it opens a string.
    member = rf"[{{,\s]{json_string_pattern(key)}\s*:\s*{json_string_pattern(value)}"
    naming = messages.where(value_text().rlike(member))
    return inspect_json(naming, keep=keep).where("is_valid").drop("is_valid")


def export_user(messages: DataFrame, landed: dict[str, DataFrame], user: str) -> DataFrame:
    """Every message and landed row of one user: its ``source``, its ``place`` there, and the whole ``record`` as JSON.

    ``landed`` names tables of landed rows. Messages are given as sent, those
    that the clean job rejects included. User ids compare exactly; repeats are
    kept. One scan of each input, without a shuffle.
    """
    place = F.concat_ws("/", "topic", "partition", "offset")
    found = messages_naming(messages, "id_utilisateur", user, keep=("topic", "partition", "offset")).select(
        F.lit("topic").alias("source"), place.alias("place"), F.col("json").alias("record"))
    for source, rows in landed.items():
        columns = [c for c in rows.columns if c != "file_name"]
        found = found.unionByName(rows.where(F.col("utilisateur_id_utilisateur") == user).select(
            F.lit(source).alias("source"), F.col("file_name").alias("place"), to_json_text(columns).alias("record")))
    return found
