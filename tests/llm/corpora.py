"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from doorplate.llm.queries import get_tokenizer_path
from doorplate.sources.tables import literal_table, table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "it's  they'll,\t'x' don't.\n\n  Then ",
    "trailing spaces   ",
    "a \u00a0b\u00a0 c \u3000d\u2003 \x85e \x1c f\x0b\x0c\r\n",
    "Ünïcödé ΟΔΟΣ İstanbul e\u0301 \u0301x 日本語のテキスト 👩\u200d👩\u200d👧 ٣٤٥",
    "<|endoftext|> inside <|startoftext|>",
    "\x00 nul 1,234.5 a.b,c...d",
    "x" * 20_000,
    "ab " * 30_000,
    "a",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words from a large vocabulary."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 7) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=length)) for length in lengths
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns to test name collisions, including a dotted name. Each holds its own name."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*names, "row", "a.b"))
    )


def read_sample_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in ``data_dir``, keyed by document id."""
    rows = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append the EOS token id."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def run_duckdb_query(query: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query against the given DataFrames and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        return sorted(connection.sql(query).fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
