"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their stems, plus an extra term for each one that is repeated.
Every term has a linear weight and latent factors, which capture pairs that are only toxic together,
such as an insult and the mention of a group. Features are binary, so length does not dilute them.
"""

import json
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from doorplate.llm.batches import lengths_to_offsets, batched_udf, valid_utf8_text
from doorplate.llm.factorization import (
    Examples,
    FactorizationMachine,
    fit_factorization_machine,
)
from doorplate.llm.word_memo import WordCache
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.scratch import materialize

THRESHOLD = 0.5

_WORD_PATTERN = re.compile(r"\w+")
# Maps stem length to ambiguity level: short stems are also prefixes of many unrelated words.
_STEM_LEVELS = {3: 2, 4: 1, 5: 0, 6: 0, 7: 0}
_WEIGHT_PENALTY = 0.5
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# In a large sample even small effects are significant, so also require a minimum effect size.
_MIN_ODDS_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes in ascending order, and the factorization machine fit on it."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        params = json.loads(FileSystem(spark, path).read_text(path))
        terms = np.array(params.pop("terms"), np.int64)
        return cls(
            terms,
            FactorizationMachine(**{name: np.array(params[name]) for name in params}),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as one small JSON file."""
        arrays = {"terms": self.terms, **vars(self.machine)}
        FileSystem(spark, path).publish_text(
            path, json.dumps(arrays, default=np.ndarray.tolist)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for each row's full ``text``, without a shuffle.

        Null and empty texts score the same as a text with no known terms. All rows are preserved,
        including duplicates, as are all columns except an existing ``score``, which is overwritten.
        """
        score_fn = partial(
            _score_texts, self.machine, self.terms, _TermExtractor(self.terms)
        )
        score_udf = batched_udf(docs.sparkSession, score_fn, "double")
        return docs.withColumn("score", score_udf(valid_utf8_text()))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving the input columns."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") < threshold).select("row.*")


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_predictive_terms: int = 4096,
    max_frequent_terms: int = 64,
    rank: int = 4,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_rows`` labelled texts are sampled by hash. Feature selection runs in Spark and
    keeps the ``max_predictive_terms`` terms that best predict the label individually, plus the
    ``max_frequent_terms`` most frequent, which may only matter in interactions. Only the selected
    terms of the sample are collected to the driver for fitting.

    Null labels are ignored, an id with conflicting labels is toxic, and texts are deduplicated per
    label. With no labelled texts, every score is 1/3.
    """
    spark = docs.sparkSession
    labels_by_id = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = labels_by_id.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(doc_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = materialize(deduplicated.select("text", "label").distinct())

    def extract_terms(vocabulary: np.ndarray | None) -> Column:
        return batched_udf(spark, _TermExtractor(vocabulary), "array<bigint>")(
            F.col("text")
        ).alias("terms")

    total, toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    term_counts = materialize(
        sample.select(F.explode(extract_terms(None)).alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("n_toxic"))
        .filter(F.col("n") > 1)
        .withColumn(
            "evidence", _g_statistic(F.col("n"), F.col("n_toxic"), total, toxic)
        )
    )
    odds_with = F.expr("(n_toxic + 1) / (n - n_toxic + 1)")
    odds_without = F.expr(
        f"({toxic} - n_toxic + 1) / ({total - toxic} - n + n_toxic + 1)"
    )
    odds_ratio = F.greatest(odds_with / odds_without, odds_without / odds_with)
    is_predictive = (F.col("evidence") >= _G_TEST_THRESHOLD) & (
        odds_ratio >= _MIN_ODDS_RATIO
    )
    predictive = term_counts.filter(is_predictive).orderBy(F.desc("evidence"), "term")
    frequent = term_counts.orderBy(F.desc("n"), "term")
    terms = (
        predictive.limit(max_predictive_terms)
        .union(frequent.limit(max_frequent_terms))
        .toArrow()["term"]
    )
    terms = np.unique(terms.to_numpy())

    table = sample.select(
        F.xxhash64("*").alias("order"), "label", extract_terms(terms)
    ).toArrow()
    table = table.sort_by("order")
    examples = _build_examples(table["terms"].combine_chunks(), terms)
    penalties = _WEIGHT_PENALTY * (1 + ((terms >> 1) & 3))
    return ToxicityModel(
        terms,
        fit_factorization_machine(examples, table["label"].to_numpy(), penalties, rank),
    )


def _g_statistic(n: Column, n_toxic: Column, total: int, toxic: int) -> Column:
    """Compute the G statistic for the 2x2 contingency table of term presence and label."""

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(
            F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    cell_sum = sum_xlogx(
        n_toxic, n - n_toxic, toxic - n_toxic, total - toxic - n + n_toxic
    )
    return 2 * (
        cell_sum - sum_xlogx(n, total - n, toxic, total - toxic) + sum_xlogx(total)
    )


class _TermExtractor:
    """Extracts each text's distinct term hashes. Bit 0 flags a repeat; bits 1-2 hold ambiguity.

    If ``vocabulary`` is given, words and stems that cannot produce any of its hashes are skipped.
    """

    def __init__(self, vocabulary: np.ndarray | None):
        self._wanted = None if vocabulary is None else set((vocabulary & ~1).tolist())
        self._memo = WordCache(self._hash_words, pa.list_(pa.int64()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        term_lists = self._memo(texts)
        encoded = term_lists.values.dictionary_encode()
        pairs = (
            term_lists.value_parent_indices().to_numpy() << 32
        ) | encoded.indices.to_numpy()
        pairs, counts = np.unique(pairs, return_counts=True)
        pairs = np.sort(np.concatenate([2 * pairs, 2 * pairs[counts > 1] + 1]))
        hashes = encoded.dictionary.to_numpy()[(pairs >> 1) & 0xFFFFFFFF] + (pairs & 1)
        offsets = lengths_to_offsets(np.bincount(pairs >> 33, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, hashes)

    def _hash_words(self, strings: list[str]) -> list[list[int]]:
        hash_lists, vocabulary = [], self._wanted
        for string in strings:
            words = _WORD_PATTERN.findall(string.casefold())
            hashes = [xxh3_64_intdigest(word.encode()) >> 4 << 3 for word in words] + [
                xxh3_64_intdigest(f"{word[:length]}-".encode()) >> 4 << 3
                | ambiguity << 1
                for word in words
                for length, ambiguity in _STEM_LEVELS.items()
                if length < len(word)
            ]
            hash_lists.append(
                hashes if vocabulary is None else [h for h in hashes if h in vocabulary]
            )
        return hash_lists


def _score_texts(
    machine: FactorizationMachine,
    terms: np.ndarray,
    find_terms: _TermExtractor,
    texts: pa.Array,
) -> pa.Array:
    return pa.array(machine.probabilities(_build_examples(find_terms(texts), terms)))


def _build_examples(term_lists: pa.ListArray, terms: np.ndarray) -> Examples:
    hashes = term_lists.flatten().to_numpy()
    in_vocab = np.isin(hashes, terms)
    row_indices = term_lists.value_parent_indices().to_numpy()
    return Examples(
        len(term_lists), row_indices[in_vocab], np.searchsorted(terms, hashes[in_vocab])
    )
