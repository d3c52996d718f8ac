"""Incrementally deduplicate lines shared by many documents in a corpus ingested in batches.

A line's key is the line trimmed of ASCII whitespace, with A to Z lowercased. A line whose key meets
the length and document frequency thresholds is kept only in the document with the largest id. Keys
are identified by their SHA-256, truncated to 128 bits.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import indices, let
from doorplate.llm.corpus import row_key, text_or_empty
from doorplate.llm.sorted_runs import SortedRuns
from doorplate.operators.joins import join_skewed
from doorplate.sources.scratch import materialize, temporary_folder

MIN_CHARS = 40
MIN_DOCS = 5


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Remove a corpus's common lines using temporary runs; see :meth:`LineDeduplicator.clean`.

    All lines are hashed once and added in ``batches`` batches. The count does not affect results.
    """
    batch_col = F.pmod(F.xxhash64("row_key.doc_id"), F.lit(batches))
    with temporary_folder(docs.sparkSession) as temp_dir:
        deduplicator = LineDeduplicator(
            SortedRuns(docs.sparkSession, temp_dir), min_chars, min_docs
        )
        lines = materialize(deduplicator.hash_lines(docs))
        for batch_index in range(batches):
            deduplicator.add_lines(
                lines.filter(batch_col == batch_index), str(batch_index)
            )
        return deduplicator.clean(docs, lines)


@dataclass(frozen=True)
class LineDeduplicator:
    """Line deduplicator backed by sorted runs, which must always use the same two thresholds."""

    runs: SortedRuns
    min_chars: int = MIN_CHARS
    min_docs: int = MIN_DOCS

    def add(self, docs: DataFrame, batch_id: str) -> None:
        """Count the lines of new documents. Adding the same ``batch_id`` again is a no-op."""
        self.add_lines(self.hash_lines(docs), batch_id)

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``row_key``, ``number`` and ``line_hash`` for lines whose key is long enough."""
        # Select the row key first; alongside the generator it would be recomputed for every line.
        keyed = docs.select(row_key(), _split_lines().alias("lines"))
        lines = keyed.select(
            "row_key", F.posexplode_outer("lines").alias("number", "line")
        )
        lines = lines.withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        # lower() is much faster than translate(), and is equivalent for ASCII-only lines.
        key = F.when(
            F.length("line") == F.octet_length("line"), F.lower("line")
        ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
        line_hash = F.unhex(F.substring(F.sha2(key, 256), 1, 32)).alias("line_hash")
        eligible_lines = lines.filter(F.length("line") >= self.min_chars)
        return eligible_lines.select("row_key", "number", line_hash)

    def add_lines(self, lines: DataFrame, batch_id: str) -> None:
        """Append hashed lines as a run, skipping those that cannot affect the result.

        A sort-merge anti-join against each run removes lines that it already records as common with
        an equal or larger ``keep_id``, so boilerplate is not stored repeatedly.
        """
        if batch_id in self.runs.batches:
            return
        line_docs = lines.select(
            "line_hash", F.col("row_key.doc_id").cast("bigint").alias("doc_id")
        )
        updates = line_docs.distinct().groupBy("line_hash")
        updates = updates.agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keep_id")
        )
        is_redundant = F.expr("line_hash = settled_hash AND keep_id <= settled_id")
        for run in self.runs.runs():
            common_lines = self._common(run).toDF("settled_hash", "settled_id")
            updates = updates.join(
                common_lines.hint("merge"), is_redundant, "left_anti"
            )
        self.runs.append(updates, batch_id)

    def clean(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Remove common lines, counted over all batches so far, from previously added documents.

        Replaces ``text`` with the remaining lines, and adds or overwrites ``n_lines`` and
        ``n_dropped``. Pass the result of :meth:`hash_lines` as ``lines`` to avoid recomputing it.

        Null or empty text is one empty line, and text with all lines removed becomes empty. The
        ``keep_id`` document retains every copy of the line. All rows and other columns are
        preserved. Rows with the same id count as one document, and null ids sort lowest.
        """
        lines = materialize(self.hash_lines(docs)) if lines is None else lines
        common_lines = self._common(self.runs.merged())
        lines_to_drop = materialize(
            join_skewed(lines, common_lines, ["line_hash"], spread_by=["row_key"])
            .filter(~F.col("row_key.doc_id").eqNullSafe(F.col("keep_id")))
            .groupBy("row_key")
            .agg(F.collect_set("number").alias("numbers"))
        )
        rows = docs.select(row_key(), F.struct("*").alias("row"))
        drop_indices = F.coalesce("numbers", F.array().cast("array<int>"))

        def build_clean_row(doc_lines: Column) -> Column:
            remaining = F.transform(
                F.array_except(indices(doc_lines), drop_indices), lambda i: doc_lines[i]
            )
            return (
                F.col("row")
                .withField("text", F.array_join(remaining, "\n"))
                .withField("n_lines", F.size(doc_lines).cast("bigint"))
                .withField("n_dropped", F.size(drop_indices).cast("bigint"))
            )

        joined = rows.join(lines_to_drop.hint("merge"), "row_key", "left").select(
            "*", "row.text"
        )
        return joined.select(F.inline(F.array(let(_split_lines(), build_clean_row))))

    def _common(self, entries: DataFrame) -> DataFrame:
        return entries.filter(F.col("n_docs") >= self.min_docs).select(
            "line_hash", "keep_id"
        )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")
