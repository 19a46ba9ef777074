"""Parse arrays of records from JSON-like text."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from reelmill.functions.text import as_string

_END_SENTINEL = "_end_of_text"


def parse_records(text: Column | str, record_schema: str) -> Column:
    """Parse a single- or double-quoted JSON array into an array of ``record_schema`` structs.

    A single object becomes a one-element array. Input that is not exactly one JSON value returns null.
    ``from_json`` stops after the first value and would accept trailing garbage, so the text is parsed
    as the first of two arrays. The second holds a random sentinel that the input cannot spoof.
    """
    text = as_string(text)
    is_object = text.rlike(r"\A\s*\{")
    sentinel = secrets.token_hex(8)
    array_json = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)
    envelope = from_json(
        concat(lit("["), array_json, lit(f',[{{"{_END_SENTINEL}":"{sentinel}"}}]]')),
        ArrayType(
            ArrayType(DataType.fromDDL(record_schema).add(_END_SENTINEL, "string"))
        ),
    )

    def unwrap(arrays: Column) -> Column:
        records = get(arrays, 0)
        is_valid = (get(get(arrays, 1), 0)[_END_SENTINEL] == sentinel) & (
            ~is_object | (array_size(records) == 1)
        )
        return when(
            is_valid,
            transform(records, lambda record: record.dropFields(_END_SENTINEL)),
        )

    # Bind the envelope to a lambda variable so it is parsed only once, however often its fields are referenced.
    return transform(array(envelope), unwrap)[0]
