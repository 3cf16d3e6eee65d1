"""Message codecs: bytes to text, text to typed rows and back.

Everything here is a built-in Spark expression, so it runs inside the JVM on
batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.timestamps import to_timestamp_strict
from ledgerflow.schema import TRANSACTION, TRANSACTION_FIELDS

# Wire format of times: ISO-8601 with microseconds and no zone.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_WRITE_OPTIONS = {
    "timestampFormat": ISO_MICROS,
    "timestampNTZFormat": ISO_MICROS,
    "ignoreNullFields": "false",
}


def value_text(column: str = "value") -> Column:
    """The binary message value as UTF-8 text, byte for byte; null stays null."""
    return F.col(column).cast("string")


def decode_value(df: DataFrame, column: str = "value", alias: str = "transaction") -> DataFrame:
    """Keep only the message value, decoded as UTF-8 text."""
    return df.select(value_text(column).alias(alias))


#: Only JSON as the standard has it: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _fits_in_object(text: Column) -> Column:
    """Whether the text can be a member of an object, so that it does not close an array around it."""
    return F.coalesce(F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1, F.lit(False))


def _one_document(text: Column) -> Column:
    """Whether the text is one whole JSON document, with nothing after it.

    The parser stops at the end of the first document. Inside an array more
    text shows up as a second element or an error, unless it closes the array
    itself; inside an object it can't do that, too.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.size(element) == 1, F.lit(False)) & _fits_in_object(text)


def parsed(text: Column, schema: T.StructType = TRANSACTION) -> Column:
    """Permissive parse of JSON text against a fixed schema.

    Anything but one JSON object gives null fields; a field whose value
    misfits its type is null while the rest of the object is kept. A number in
    a text field is kept as its text. Times are read from ISO-8601 text only.
    """
    times = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in times else f for f in schema.fields])
    # Within an array, a second document or text after the first one is noticed. Only text that may close the array
    # early needs a closer look.
    documents = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(as_text), STRICT_JSON)
    whole = ~text.rlike(r"\}\s*\]") | _fits_in_object(text)

    def only(found: Column) -> Column:
        document = F.element_at(found, 1)
        fields = [(to_timestamp_strict(document[f.name]) if f.name in times else document[f.name]).alias(f.name)
                  for f in schema.fields]
        return F.when((F.size(found) == 1) & whole, F.struct(*fields))

    # The transform names the parsed value, so that each message is parsed once.
    return F.element_at(F.transform(F.array(documents), only), 1)


def expand_struct(df: DataFrame, struct: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Promote the fields of a struct expression to top-level columns.

    ``inline(array(s))`` evaluates the struct once per row and yields exactly
    one row even when it is null. A ``select("s.*")`` would let the optimizer
    copy a pruned ``from_json`` into every later predicate and parse each
    message several times.
    """
    return df.select(*keep, F.inline(F.array(struct)))


def parse_transactions(
    df: DataFrame,
    column: str = "value",
    keep: tuple[str, ...] = (),
    schema: T.StructType = TRANSACTION,
) -> DataFrame:
    """Envelope rows to the nine parsed transaction fields (plus ``keep``)."""
    return expand_struct(df, parsed(value_text(column), schema), keep)


def to_json_text(columns: list[str] | tuple[str, ...]) -> Column:
    """JSON object of the given columns: explicit nulls, microsecond ISO times."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), JSON_WRITE_OPTIONS)


def encode_json(df: DataFrame, columns: tuple[str, ...] = TRANSACTION_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serialise rows to one UTF-8 JSON message value each."""
    return df.select(*keep, to_json_text(columns).cast("binary").alias("value"))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not one object."""
    return F.json_object_keys(text)


def inspect_json(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode messages with no schema, so unknown keys survive.

    ``is_valid`` is true when the value is UTF-8 text holding one JSON document
    of any kind (object, array, scalar or ``null``). ``json`` is then that
    document as sent, which keeps every key, including keys unknown to the
    fixed schema and keys that differ only in case; otherwise it is null.
    Validation parses into a variant; re-rendering the variant would cost as
    much again and change nothing but spacing.
    """
    text = value_text(column)
    # The variant parser refuses repeated keys, which JSON allows; for those
    # objects and arrays the streaming parser behind json_object_keys and
    # json_array_length decides. It runs only where the first parse failed.
    structural = (
        F.when(text.rlike(r"^\s*\{"), F.json_object_keys(text).isNotNull())
        .when(text.rlike(r"^\s*\["), F.json_array_length(text).isNotNull())
        .otherwise(F.lit(False))
    )
    document = F.try_parse_json(text).isNotNull() | structural
    valid = F.coalesce(F.is_valid_utf8(text) & document & _one_document(text), F.lit(False))
    return df.select(*keep, F.when(valid, text).alias("json"), valid.alias("is_valid"))


def extra_keys(text: Column, known: tuple[str, ...] = TRANSACTION_FIELDS) -> Column:
    """Distinct top-level keys outside ``known``, sorted in binary order.

    Null when the text is not one JSON object. Keys compare case-sensitively.
    """
    known_keys = F.array(*[F.lit(k) for k in known])
    return F.array_sort(F.array_distinct(F.array_except(object_keys(text), known_keys)))
