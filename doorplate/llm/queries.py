"""Queries that run the operators on a data directory's tables, reducing large outputs to digests.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
variable.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.llm import byte_bpe, line_dedup, packing, simhash, token_counts, toxicity
from doorplate.llm.exact_dedup import find_exact_duplicates
from doorplate.llm.token_store import TokenStore, write_store
from doorplate.llm.tokenizing import DocumentTokenizer
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import table_path

PACKING_END_ID = 1
STORE_END_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL reference implementation of a query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    ranks = byte_bpe.read_ranks(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.round_trip(read_corpus(spark, data_dir), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    pieces = token_counts.read_word_pieces(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    counts_df = token_counts.count_tokens(read_corpus(spark, data_dir), pieces)
    return counts_df.select("doc_id", *token_counts.COUNT_COLUMNS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack documents, returning each chunk's position and a checksum of its token ids."""
    path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = packing.chunk_documents(docs, DocumentTokenizer(path, PACKING_END_ID))
    return packing.pack_sequences(_with_checksum(chunks))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("row_key")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = simhash.find_near_duplicates(read_corpus(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to a token store and read them back by key."""
    docs = read_corpus(spark, data_dir)
    tokenizer = DocumentTokenizer(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), STORE_END_ID
    )
    root = write_store(
        docs, output or new_scratch_path(spark, "tokens"), tokenizer
    ).root
    return _with_checksum(TokenStore.open(root).fetch(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    return (
        train_toxicity_model(spark, data_dir)
        .score(read_corpus(spark, data_dir))
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        )
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out 20% for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_corpus(spark, data_dir), labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dropped boilerplate line count and a digest of the remaining text."""
    cleaned = line_dedup.drop_common_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
