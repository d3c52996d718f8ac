"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Null text is
treated as empty, duplicate rows are removed by exact deduplication, other columns pass through
the filters unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from doorplate.llm import queries
from doorplate.llm.exact_dedup import drop_exact_duplicates
from doorplate.llm.simhash import drop_near_duplicates
from doorplate.sources.scratch import new_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the highest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates using SimHash, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.pack_documents(docs)


PIPELINE_STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage to a new Parquet directory."""
    output = output or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
