"""Reassemble multiline CSV records in parallel.

Spark reads a multiline file in a single task because it cannot tell whether an input split starts
inside a quoted field. This module determines that by first counting quotes in all preceding lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.joins import join_lookup
from doorplate.sources.scratch import materialize

_BLOCK_LINES = 65_536
# Longer records are assumed to come from an unbalanced quote; their lines are validated separately.
_MAX_RECORD_LINES = 10_000


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge LF-delimited lines into records, each with the ``line_ord`` of its first line.

    Only blocks with a line break inside a quoted field are shuffled.
    """
    text = F.col("line_text")
    block = F.expr(f"line_ord div {_BLOCK_LINES}")
    quote_parity = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2
    lines_df = materialize(
        lines_df.withColumns({"block": block, "toggles": quote_parity})
    )
    # Checkpointing loses the single-partition guarantee. Restore it to avoid a shuffle when
    # measuring the size of the lookup table.
    states_df = materialize(_compute_block_quote_states(lines_df)).coalesce(1)
    lines_df = join_lookup(
        lines_df, states_df, ["block"], spread_by=["line_ord"], is_stored=True
    )
    has_quoted_newlines = F.col("begins_open") | F.col("first_toggle").isNotNull()
    single_line_df = lines_df.filter(~has_quoted_newlines).select("line_ord", text)
    records_df = single_line_df.union(
        _assemble_records(lines_df.filter(has_quoted_newlines))
    )
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records_df.withColumn("line_text", text_without_cr)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records, partitioned by the block in which each record starts."""
    text = F.col("line_text")
    line_ord = F.col("line_ord")
    is_continued = F.col("begins_open") & F.coalesce(
        line_ord <= F.col("first_toggle"), F.lit(True)
    )
    start_block = F.when(is_continued, F.col("opened_in")).otherwise(F.col("block"))
    window = (
        Window.partitionBy("home")
        .orderBy(line_ord)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_record_start = (F.sum("toggles").over(window) - F.col("toggles")) % 2 == 0
    within_limit = (
        F.count("*").over(Window.partitionBy("home", "first_line")) <= _MAX_RECORD_LINES
    )
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_ord, text)))["line_text"], "\n"
    )
    return (
        lines_df.select(start_block.alias("home"), line_ord, text, "toggles")
        .withColumn("start", F.when(is_record_start, line_ord))
        .withColumn("first_line", F.max("start").over(window))
        .withColumn(
            "record", F.when(within_limit, F.col("first_line")).otherwise(line_ord)
        )
        .groupBy("home", "record")
        .agg(record.alias("line_text"))
        .select(F.col("record").alias("line_ord"), "line_text")
    )


def _compute_block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes, and where those quotes open and close.

    Per-line counts are pre-aggregated in parallel and sent directly to one task for the totals.
    """
    first_toggle = F.min(F.when(F.col("toggles") == 1, F.col("line_ord"))).alias(
        "first_toggle"
    )
    blocks_df = lines_df.groupBy("block").agg(
        F.sum("toggles").alias("toggles"), first_toggle
    )
    prior_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks_df.coalesce(1).select(
        "block",
        "first_toggle",
        (F.zeroifnull(F.sum("toggles").over(prior_blocks)) % 2 == 1).alias(
            "begins_open"
        ),
        F.max(F.when(F.col("toggles") > 0, F.col("block")))
        .over(prior_blocks)
        .alias("opened_in"),
    )
