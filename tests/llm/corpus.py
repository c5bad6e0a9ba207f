"""Small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key id digest score size copies group lot tie task fingerprint first text_hash _range"
).split()
_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)
_EDGE_CASE_TEXT = (
    "ÉCOLE École x İi ΟΔΟΣ 𝒳😀 中文 y\x1cz\x00 é it's  <|endoftext|> a,b.\n"
)
_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er in ol".split()


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def generate_text(seed: int, words: int = 60) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long text, duplicates and special characters."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\r\n\x0b\x0c ", "b"),
        (903, "One", "a"),
        (904, _EDGE_CASE_TEXT, "é"),
        (905, generate_text(905, 70_000), "b"),
        (906, generate_text(906), "a"),
        (906, generate_text(906), "a"),
        (907, generate_text(907), "a"),
        (907, generate_text(908), "b"),
        (None, generate_text(909), "a"),
        (None, None, None),
        (-(2**62), "x" * 5000, "b"),
    ]


def make_typical_rows(count: int, words: int = 60) -> list[tuple]:
    return [
        (n, generate_text(n, 1 + n * 37 % words), "ab"[n % 2]) for n in range(count)
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns likely to cause name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def collect_document_rows(docs_df: DataFrame) -> list[tuple]:
    """Assert that the extra columns are unchanged and return the rows in the ``documents`` input format."""
    assert docs_df.columns == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMNS]
    rows = docs_df.collect()
    assert all(set(row[3:]) == {"extra"} for row in rows)
    return [tuple(row[:3]) for row in rows]
