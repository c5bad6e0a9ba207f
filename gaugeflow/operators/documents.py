"""Strict parsing of JSON text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.frames import with_columns_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` as the struct ``schema`` into a ``document`` column.

    The result is null unless the text is exactly one complete JSON object. On its own,
    ``from_json`` partially parses truncated input and ignores content after the first value.
    Wrapping the text in an array between two sentinels detects both cases in the same pass. The
    sentinels contain the hash of the text, so the input cannot forge them.
    """
    text_hash = F.xxhash64(text)
    sentinel = F.concat(F.lit('{"_seal":'), text_hash.cast("string"), F.lit("}"))
    comma = F.lit(",")
    envelope_json = F.concat(
        F.lit('{"parts":['), sentinel, comma, text, comma, sentinel, F.lit("]}")
    )
    envelope_schema = (
        f"parts array<{schema.removesuffix('>')}, _seal bigint>>, damaged string"
    )
    parsed_df = with_columns_once(
        df,
        {
            "envelope": F.from_json(
                envelope_json, envelope_schema, _STRICT_JSON_OPTIONS
            ),
            "_seal": text_hash,
        },
    )
    is_well_formed = F.expr(
        "envelope.damaged IS NULL AND size(envelope.parts) = 3"
        " AND get(envelope.parts, 0)._seal = _seal AND get(envelope.parts, 2)._seal = _seal"
    )
    document = F.when(is_well_formed, F.get("envelope.parts", 1).dropFields("_seal"))
    return parsed_df.withColumn("document", document).drop("envelope", "_seal")
