"""Builders for small synthetic test corpora, with reference tokenization and shingling."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    " spaced\t\tout \r\n\nover lines\n",
    "no\u00a0break\u2003or\x1cother\x85space",
    "Ünï çödé 文字 🙂 e\u0301 İ ẞ",
    "nul\x00inside nul\x00 nul",
    "x" * 5_000,
    "1 22 333 #*$%&|<>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "input_row _salt count draw token address text_key owner gone point tile label signals guess "
    "range position block leads template Verdict a.b"
).split()

_FUNCTION_WORDS = "the of and to in is a that it with".split()
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_prose(
    seed: object, n_words: int, alphabet: str = "aeioubdfgklmnprst"
) -> str:
    """Generate lines of sentences that mix random words with English function words."""
    rng, parts = random.Random(str(seed)), []
    for i in range(n_words):
        word = "".join(rng.choices(alphabet, k=rng.randint(4, 9)))
        if i % 12 > 1 and rng.random() < 0.35:
            word = rng.choice(_FUNCTION_WORDS)
        separator = ".\n" if i % 24 == 23 else ". " if i % 12 == 11 else " "
        parts.append((word if i % 12 else word.title()) + separator)
    return "".join(parts).strip()


def edited(text: str, n_edits: int, seed: object) -> str:
    """Return the text with `n_edits` of its words replaced by random words."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(ascii_lowercase, k=10))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_TO_LOWER))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(sql: str, source_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in `source_dir`."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        )
        return pa.table(connection.sql(sql))
