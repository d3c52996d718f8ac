"""Document fingerprints: Merkle trees over paragraphs and sections, made of built-in functions.

The root is the SHA-256 of its sections' hashes, and a section that of its paragraphs' hashes. Line
feeds separate the paragraphs, which in turn hash their sentences, so that even a text of one
paragraph can be partly like another. Equal roots mean equal texts. Otherwise a comparison passes
over the branches that both trees have, level by level, and opens only the others.

A section ends at an empty paragraph, or at one whose hash begins with certain digits. Since content
and not position decides that, an insertion leaves the sections after it as they were.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import let, split_after

# Hashes below this end a section: one in four.
_SECTION_END = "4"
# A sentence runs through the next closing mark and space, or else to the end of its paragraph.
_SENTENCE_PATTERN = "(?:[^.!?]++|[.!?](?! ))*+[.!?] |(?s:.+)"


def with_merkle_tree(
    docs: DataFrame, text: str = "text", output: str = "tree"
) -> DataFrame:
    """Add the tree of each row's whole text: its ``root``, ``size`` and ``sections``.

    Every node has a ``hash``. A section has ``paragraphs``, a paragraph its ``number`` from 0 and
    ``sentences``, and a sentence its ``size`` in code points, counting one for a paragraph's end. A
    null or empty text is one empty paragraph. Every row stays, repeated or not, with all its
    columns except one already named ``output``. Nothing is shuffled, and the cost is linear.
    """

    def sentence(words: Column) -> Column:
        return F.struct(
            _hash_node("sentence", words), F.length(words).cast("bigint").alias("size")
        )

    def paragraph(line: Column, number: Column) -> Column:
        ended = F.concat(line, F.lit("\n"))
        sentences = F.transform(
            F.regexp_extract_all(ended, F.lit(_SENTENCE_PATTERN), 0), sentence
        )
        return let(
            sentences,
            lambda leaves: _build_inner_node(
                leaves, "sentences", number.alias("number")
            ),
        )

    def section(paragraphs: Column) -> Column:
        return _build_inner_node(paragraphs, "paragraphs")

    def ends_section(last: Column, _: Column) -> Column:
        return (last["hash"] < _SECTION_END) | (last["sentences"][0]["size"] == 1)

    def tree(sections: Column) -> Column:
        root = _hash_node("sections", F.array_join(sections["hash"], ""))
        size = _total_size(F.flatten(F.flatten(sections["paragraphs"])["sentences"]))
        return F.struct(
            root.alias("root"), size.alias("size"), sections.alias("sections")
        )

    lines = F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n")
    runs = split_after(F.transform(lines, paragraph), ends_section)
    return docs.withColumn(output, let(F.transform(runs, section), tree))


def compare_trees(old: Column, new: Column) -> Column:
    """How two trees differ: ``same``, ``likeness``, and the paragraphs ``removed`` and ``added``.

    The last two list paragraph numbers of the old and the new text. Likeness is the share of both
    texts that lies in shared sentences, from 0 to 1. What only moved is shared. Of equal paragraphs
    or sentences, as many are shared as both texts have. A null tree gives null.
    """

    def descend(branches: Column, children: str) -> Column:
        below = F.transform(branches, lambda nodes: F.flatten(nodes[children]))
        return let(below, lambda sides: _unmatched_nodes(sides[0], sides[1]))

    def summary(paragraphs: Column) -> Column:
        edited = _total_size(F.flatten(descend(paragraphs, "sentences")))
        return F.struct(
            F.lit(False).alias("same"),
            (1 - edited / (old["size"] + new["size"])).alias("likeness"),
            F.sort_array(paragraphs[0]["number"]).alias("removed"),
            F.sort_array(paragraphs[1]["number"]).alias("added"),
        )

    nothing = F.array().cast("array<int>")
    identical = F.struct(
        F.lit(True).alias("same"),
        F.lit(1.0).alias("likeness"),
        nothing.alias("removed"),
        nothing.alias("added"),
    )
    edits = let(
        _unmatched_nodes(old["sections"], new["sections"]),
        lambda x: descend(x, "paragraphs"),
    )
    is_same = old["root"] == new["root"]
    return F.when(is_same, identical).when(~is_same, let(edits, summary))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each ``doc_id`` in two fingerprinted versions of a corpus, what :func:`compare` finds.

    Only trees are shuffled. An id that repeats is represented by its least root; null matches none.
    """
    old, new = (
        version.groupBy("doc_id").agg(F.min_by("tree", "tree.root").alias(name))
        for version, name in ((before, "old"), (after, "new"))
    )
    change = compare_trees(F.col("old"), F.col("new"))
    return old.join(new, "doc_id").select("doc_id", F.inline(F.array(change)))


def _unmatched_nodes(old: Column, new: Column) -> Column:
    """The nodes of each side that find no partner with their hash when all are sorted together."""

    def tagged(nodes: Column, side: int) -> Column:
        return F.transform(
            nodes,
            lambda x: F.struct(
                x["hash"].alias("hash"), F.lit(side).alias("side"), x.alias("node")
            ),
        )

    def of_side(nodes: Column, side: int) -> Column:
        return F.filter(nodes, lambda x: x["side"] == side)

    def surplus(equal: Column) -> Column:
        olds = F.size(of_side(equal, 0))
        news = F.size(equal) - olds
        skipped = F.when(olds > news, news).otherwise(2 * olds)
        return F.slice(equal, skipped + 1, F.abs(olds - news))

    together = F.sort_array(F.concat(tagged(old, 0), tagged(new, 1)))
    by_hash = split_after(
        together, lambda last, following: last["hash"] != following["hash"]
    )
    left_over = let(
        F.flatten(F.transform(by_hash, surplus)),
        lambda left: F.array(of_side(left, 0)["node"], of_side(left, 1)["node"]),
    )
    have_partners = F.arrays_overlap(old["hash"], new["hash"])
    return F.when(have_partners, left_over).otherwise(F.array(old, new))


def _build_inner_node(children: Column, name: str, *fields: Column) -> Column:
    return F.struct(
        _hash_node(name, F.array_join(children["hash"], "")),
        *fields,
        children.alias(name),
    )


def _hash_node(level: str, content: Column) -> Column:
    """The level is hashed along, so that no text can pose as an inner node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256).alias("hash")


def _total_size(sentences: Column) -> Column:
    return F.aggregate(
        sentences, F.lit(0).cast("bigint"), lambda total, x: total + x["size"]
    )
