"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

A text's *key* is its hash. A *bucket* holds the keys that share a bit prefix, and the *directory*
has a slot for every prefix at the global depth. An overflowing bucket splits on additional bits,
and the directory doubles as needed. Each task owns a range of buckets. It compares texts with the
same key byte by byte and resolves hash collisions by chaining.

Each insert writes a new *generation* containing the directory and the affected buckets, and is
committed with a single rename. Other buckets remain in the generations that wrote them, and a
generation is superseded once it has no live buckets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorplate.llm.corpus import filter_by_row_keys, row_key, text_or_empty
from doorplate.operators.joins import join_lookup, join_skewed
from doorplate.settings import shuffle_partitions
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.scratch import materialize, temporary_folder

# Caps the broadcast directory at about a million slots. At this depth, buckets grow without splitting.
MAX_DEPTH = 20
# Maximum number of hot keys to pre-aggregate. Any other key has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_ENTRY_SCHEMA = (
    "bucket bigint, key bigint, link int, chain_length bigint, text string, keep_id bigint,"
    " group_size bigint, generation int"
)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find each row's duplicate group using a temporary index; see :meth:`TextIndex.add`."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        return TextIndex(docs.sparkSession, temp_dir).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all its columns."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs).filter("kept"))


class TextIndex:
    """Index of distinct texts across all batches, with the largest id and row count for each.

    A bucket splits when it exceeds ``bucket_capacity`` keys. ``key_bits`` truncates the keys, which
    lengthens collision chains without affecting results; it must stay constant for a given index.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_capacity: int = 256,
        key_bits: int = 64,
    ):
        self._spark, self._root = spark, root
        self._capacity = bucket_capacity
        self._key_mask = -1 << (64 - key_bits)
        self._files = FileSystem(spark, root)

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert a batch and map each of its rows to the canonical row for its text.

        The result has ``doc_id``, ``keep_id`` (the largest id with the same text, in any batch so
        far), ``group_size``, ``kept``, ``text_sha256`` and ``row_key``. Null text is treated as
        empty. Duplicate rows are each counted and get the same result. Null ids sort lowest.
        Other columns are ignored, and empty input returns no rows. Texts are shuffled once.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            row_key(),
            F.xxhash64(text_or_empty()).bitwiseAND(self._key_mask).alias("key"),
            text_or_empty().alias("text"),
        )
        rows = materialize(_with_digest(texts).drop("text"))
        self._insert(texts, materialize(rows.groupBy("key").count()))

        # The insert already compared every text with its chain, so keys without collisions need no
        # text lookup. Texts are reread only to resolve chains with more than one entry.
        entries = self.entries()
        group_cols = ("keep_id", "group_size")
        shared_keys = entries.filter(
            "link = 1 AND (group_size > 1 OR chain_length > 1)"
        )
        shared_keys = shared_keys.select("key", "chain_length", *group_cols)
        resolved = (
            join_skewed(rows, shared_keys, ["key"], "left", spread_by=["row_key"])
            .fillna(1, ["chain_length", "group_size"])
            .filter("chain_length = 1")
            .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        )
        collisions = entries.filter("chain_length > 1").select(
            *shared_keys.columns, "text"
        )
        if not collisions.isEmpty():
            text_matches = join_lookup(
                texts, collisions, ["key", "text"], spread_by=["row_key"]
            )
            resolved = resolved.unionByName(_with_digest(text_matches).drop("text"))
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return materialize(
            resolved.select("doc_id", *group_cols, is_kept, "text_sha256", "row_key")
        )

    def directory(self) -> DataFrame:
        """Return each ``bucket`` with its ``depth``, key count (``keys``) and ``generation``.

        A bucket id is a 1 bit followed by the ``depth``-bit prefix that its keys share.
        """
        if generation_dirs := self._generations():
            return self._spark.read.parquet(
                f"{generation_dirs[max(generation_dirs)]}/directory"
            )
        root_bucket = self._spark.range(1, 2, numPartitions=1)
        return root_bucket.selectExpr(
            "id AS bucket", "0 AS depth", "0L AS keys", "0 AS generation"
        )

    def entries(self, buckets: DataFrame | None = None) -> DataFrame:
        """Read one entry per distinct text for the given directory rows (all by default)."""
        requested = (self.directory() if buckets is None else buckets).select(
            "bucket", "generation"
        )
        generation_dirs = self._generations()
        paths = (
            f"{generation_dirs[gen]}/buckets" for gen in _get_generations(requested)
        )
        stored = self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
        return stored.join(F.broadcast(requested), requested.columns, "left_semi")

    def _generations(self) -> dict[int, str]:
        entries = self._files.entries(self._root)
        return {
            int(entry.name.removeprefix("generation-")): entry.path for entry in entries
        }

    def _insert(self, texts: DataFrame, key_counts: DataFrame) -> None:
        old_directory = self.directory()
        generation = max(self._generations(), default=0) + 1
        affected = _with_buckets(key_counts, old_directory).select("bucket").distinct()
        affected = materialize(old_directory.join(affected, "bucket", "left_semi"))
        stored = self.entries(affected).select("key", "text", "keep_id", "group_size")
        keys = key_counts.select("key").union(stored.select("key")).distinct()
        rewritten = self._split(affected, keys).withColumn(
            "generation", F.lit(generation)
        )
        directory = materialize(
            old_directory.join(affected, "bucket", "left_anti").unionByName(rewritten)
        )

        combined = self._with_hot_copies_reduced(texts, key_counts).unionByName(stored)
        chain_window = Window.partitionBy("owner", "bucket", "key")
        entries = (
            _with_buckets(combined, directory)
            .repartitionById(shuffle_partitions(self._spark), "owner")
            .transform(_merge_duplicates, "owner", "bucket")
            .withColumn("link", F.row_number().over(chain_window.orderBy("text")))
            .withColumn("chain_length", F.count("*").over(chain_window))
            .withColumn("generation", F.lit(generation))
        )
        with self._files.staging(self._root) as staging:
            entries.drop("owner").write.parquet(
                f"{staging}/buckets", compression="zstd"
            )
            directory.write.parquet(f"{staging}/directory")
            self._files.publish(staging, f"{self._root}/generation-{generation:06d}")
        generation_dirs = self._generations()
        for unused in (
            generation_dirs.keys() - _get_generations(directory) - {generation}
        ):
            self._files.supersede(generation_dirs[unused])

    def _split(self, buckets: DataFrame, keys: DataFrame) -> DataFrame:
        """Split buckets until each is within capacity or reaches ``MAX_DEPTH``."""
        prefix_counts = materialize(
            keys.groupBy(_key_prefix(MAX_DEPTH).alias("prefix")).count()
        )
        prefix_counts = prefix_counts.select(
            F.shiftleft("prefix", 64 - MAX_DEPTH).alias("key"), "count"
        )
        needs_split = (F.col("keys") > self._capacity) & (F.col("depth") < MAX_DEPTH)
        bits_needed = F.ceil(F.log2(F.col("keys") / self._capacity)).cast("int")
        bits = F.when(
            needs_split, F.least(bits_needed, MAX_DEPTH - F.col("depth"))
        ).otherwise(0)
        children = F.expr(
            "sequence(shiftleft(bucket, bits), shiftleft(bucket + 1, bits) - 1)"
        )
        buckets = buckets.select("bucket", "depth")
        while True:
            by_bucket = _with_buckets(prefix_counts, buckets).groupBy("bucket")
            bucket_sizes = by_bucket.agg(F.sum("count").alias("keys"))
            buckets = materialize(
                buckets.join(bucket_sizes, "bucket", "left").fillna(0, "keys")
            )
            if buckets.filter(needs_split).isEmpty():
                return buckets
            buckets = buckets.withColumn("bits", bits).select(
                F.explode(children).alias("bucket"),
                F.expr("depth + bits").alias("depth"),
            )

    def _with_hot_copies_reduced(
        self, texts: DataFrame, key_counts: DataFrame
    ) -> DataFrame:
        """Convert rows to index entries, pre-aggregating hot keys map-side before the shuffle."""
        hot_keys = key_counts.filter(F.col("count") > self._capacity).orderBy(
            F.desc("count"), "key"
        )
        hot_keys = F.broadcast(materialize(hot_keys.limit(_MAX_HOT_KEYS).select("key")))
        entries = texts.selectExpr(
            "key", "text", "doc_id AS keep_id", "1L AS group_size"
        )
        aggregated = _merge_duplicates(entries.join(hot_keys, "key", "left_semi"))
        return entries.join(hot_keys, "key", "left_anti").unionByName(aggregated)


def _with_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Look up each ``key`` in the directory and add its ``bucket`` and ``owner`` partition id."""
    depth = buckets.agg(F.zeroifnull(F.max("depth"))).first()[0]
    first_slot = f"(shiftleft(bucket, {depth} - depth) - {1 << depth})"
    slots = buckets.selectExpr(
        f"explode(sequence({first_slot}, {first_slot} + shiftleft(1, {depth} - depth) - 1)) AS slot",
        "bucket",
        f"int(shiftright({first_slot} * {shuffle_partitions(df.sparkSession)}, {depth})) AS owner",
    )
    return (
        df.withColumn("slot", _key_prefix(depth))
        .join(F.broadcast(slots), "slot")
        .drop("slot")
    )


def _get_generations(buckets: DataFrame) -> set[int]:
    """Return the buckets' generations, excluding 0, which is the empty index and has no files."""
    return set(buckets.agg(F.collect_set("generation")).first()[0]) - {0}


def _key_prefix(bits: int) -> Column:
    return (
        F.shiftrightunsigned("key", 64 - bits) if bits else F.col("key").bitwiseAND(0)
    )


def _merge_duplicates(entries: DataFrame, *carried: str) -> DataFrame:
    return entries.groupBy(*carried, "key", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _with_digest(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_sha256", F.sha2("text", 256))
