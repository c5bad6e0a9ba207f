"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id(), text_or_empty().alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_held_out(n_folds: int) -> Column:
    """Check whether ``doc_id`` is null or its string form's CRC-32 is divisible by ``n_folds``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def row_digest(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows with duplicate or null ids."""
    columns = [df[i] for i in range(len(df.columns))]
    hash_inputs = [
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    ]
    return F.xxhash64(*hash_inputs)
