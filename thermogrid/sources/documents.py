"""Parse complete JSON documents stored in a string column.

`from_json` alone cannot distinguish a truncated document from one with a type mismatch, and it ignores
trailing content after the first value. Here only a syntax error rejects a document; a field or array element
of the wrong type becomes null without affecting its siblings. For duplicate keys, the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def with_document(df: DataFrame, text: Column, document_type: str) -> DataFrame:
    """Add a `document` column with `text` parsed as `document_type`, or null if it is not JSON of that type.

    All leaf fields in `document_type` must be strings.
    """
    hashed = df.withColumn("seal", F.xxhash64(text).cast("string"))
    parsed = hashed.withColumn(
        "envelope", _parse_in_envelope(text, document_type, "unparsed")
    )

    # Only documents that did not match the schema are reparsed, starting with a syntax-only check.
    prefixed_text = F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', '"_$1')
    schema = DataType.fromDDL(document_type)
    envelope = F.col("envelope")
    reparsed = F.array(_parse_in_envelope(prefixed_text, "string", "invalid"))
    fallback = F.transform(
        reparsed,
        lambda x: _parse_nested_json(
            F.when(x["invalid"].isNull(), _unwrap_envelope(x)), schema
        ),
    )[0]

    # Exploding a single-element array blocks predicate pushdown, which would repeat the parse for each filter.
    document = F.explode(
        F.array(
            F.when(envelope["unparsed"].isNull(), _unwrap_envelope(envelope)).otherwise(
                fallback
            )
        )
    )
    return parsed.withColumn("document", document).drop("seal", "envelope")


def _parse_in_envelope(text: Column, content_type: str, error_field: str) -> Column:
    """Parse `text` as the first value in a two-key envelope. Keys derive from its hash so it cannot spoof them."""
    text_hash = F.col("seal")
    wrapped = F.concat(
        F.lit('{"members":{"'),
        text_hash,
        F.lit('":'),
        text,
        F.lit(',"'),
        text_hash,
        F.lit('.":null}}'),
    )
    envelope_type = (
        f"struct<members: map<string, {content_type}>, {error_field}: string>"
    )
    return F.from_json(
        wrapped,
        envelope_type,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": error_field},
    )


def _unwrap_envelope(envelope: Column) -> Column:
    """Return the parsed value if the envelope has exactly the two expected keys, otherwise null.

    Matching keys confirm that the input was a single, complete JSON value.
    """
    text_hash = F.col("seal")
    members = envelope["members"]
    return F.when(
        F.map_keys(members) == F.array(text_hash, F.concat(text_hash, F.lit("."))),
        F.get(F.map_values(members), 0),
    )


def _parse_nested_json(value: Column, schema: DataType) -> Column:
    """Parse valid JSON level by level, reading children as strings so a type mismatch cannot invalidate the parent.

    All strings in the input must be prefixed with an underscore to distinguish them from serialized nested values.
    """
    if isinstance(schema, ArrayType):
        elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
        return F.transform(
            elements, lambda element: _parse_nested_json(element, schema.elementType)
        )
    if isinstance(schema, StructType):

        def parse_fields(fields: Column) -> Column:
            return F.struct(
                *(
                    _parse_nested_json(fields[f"_{f.name}"], f.dataType).alias(f.name)
                    for f in schema
                )
            )

        raw_fields = F.from_json(
            value, ", ".join(f"`_{name}` string" for name in schema.names)
        )
        return F.when(
            value.startswith("{"), F.transform(F.array(raw_fields), parse_fields)[0]
        )
    return F.when(value.startswith("_"), F.substr(value, F.lit(2))).otherwise(
        F.regexp_replace(value, f'"_{_STRING_TAIL_PATTERN}', '"$1')
    )
