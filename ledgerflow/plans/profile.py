"""Which fields and types of values the messages hold, whatever the fixed schema says."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.codec import inspect_json
from ledgerflow.schema import TRANSACTION

_FOUND = "path string, kind string, messages bigint, first_seen timestamp, last_seen timestamp"


def field_paths(schema: T.StructType, parent: str = "") -> list[str]:
    """Every field of a schema, nested ones as ``struct.field``."""
    paths = []
    for field in schema.fields:
        paths.append(parent + field.name)
        if isinstance(field.dataType, T.StructType):
            paths += field_paths(field.dataType, f"{parent}{field.name}.")
    return paths


def _number_kind(number: str) -> str:
    """``integer`` for a number of whole value, however it is written: 100, 100.0 or 1e2."""
    mantissa, _, exponent = number.lower().lstrip("-").partition("e")
    whole, _, fraction = mantissa.partition(".")
    digits = (whole + fraction).rstrip("0")
    places = len(digits) - len(whole)  # digits after the point, before the exponent moves it
    return "integer" if not digits or places <= int(exponent or 0) else "fraction"


class _Number(str):
    """The kind of a number, to tell it from a text."""


def _kind(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    return {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "null")


def value_kinds(document: str) -> set[tuple[str, str]]:
    """The path and kind of each value in a JSON document.

    A path is the keys from the outermost inwards, joined by dots; a list's
    elements have its path and ``[]``; the document itself has the empty path.
    The last of the values counts for a key that one object repeats.
    """
    def number(text: str) -> _Number:
        return _Number(_number_kind(text))

    found = set()
    waiting = [("", "", json.loads(document, parse_int=number, parse_float=number))]
    while waiting:
        path, before_key, value = waiting.pop()
        found.add((path, _kind(value)))
        if isinstance(value, dict):
            waiting += [(before_key + key, f"{before_key}{key}.", member) for key, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", f"{path}[].", element) for element in value]
    return found


def _profiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts for each batch of messages, which Spark then adds up.

    Most messages hold the same paths and kinds, so these are counted together first.
    """
    for batch in batches:
        alike = batch.assign(found=batch["json"].map(lambda document: frozenset(value_kinds(document)))).groupby("found", sort=False)
        counts = alike["timestamp"].agg(messages="size", first_seen="min", last_seen="max").reset_index()
        found = counts.assign(found=counts["found"].map(list)).explode("found")
        # A key may hold half of a surrogate pair, which no UTF-8 text can.
        found["path"] = [path.encode("utf-8", "replace").decode() for path, _ in found["found"]]
        found["kind"] = [kind for _, kind in found["found"]]
        yield found[["path", "kind", "messages", "first_seen", "last_seen"]]


def message_schema_profile(messages: DataFrame, schema: T.StructType = TRANSACTION) -> DataFrame:
    """Each path and kind of value that valid messages hold: in how many, since when, until when, and whether
    ``schema`` knows the path.

    Repeated messages count each; others than valid JSON don't. A number is an
    ``integer`` or a ``fraction`` by its value.
    """
    valid = inspect_json(messages, keep=("timestamp",)).where("is_valid").select("json", "timestamp")
    total = valid.mapInPandas(_profiles, _FOUND).groupBy("path", "kind").agg(
        F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return total.withColumn("known", F.col("path").isin(field_paths(schema)))
