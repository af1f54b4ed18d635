"""Merkle-tree fingerprints of documents: equality from the root, edits from the branches.

A text is cut into paragraphs: runs that end with a sentence or line, long ones cut at a set
length. Paragraph digests form sections, whose ends depend on the digests alone, so an insertion
disturbs the sections around it and no others. The root covers the section digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.relational import row_positions
from shoplens.sources.tables import read_table

#: At least 40 characters up to the end of a sentence, a line or the text, 240 at most.
PARAGRAPH = r"(?s).{40,240}?(?:[.!?]\s|\n|\z)|.{240}|.+"
#: One in eight paragraph digests ends a section; a section has 32 paragraphs at most.
SECTION = r"(?:[2-9a-f].{63}){0,31}[01].{63}|(?:[2-9a-f].{63}){1,32}"
ROOT_DIGITS, LEAF_DIGITS = 32, 8


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def paragraphs(text: Column) -> Column:
    """The paragraphs of ``text``; joined, they are the text."""
    return _all(text, PARAGRAPH)


def merkle_tree(text: Column) -> Column:
    """The tree of ``text`` as a struct: ``root``, ``sections`` and ``leaves``, hexadecimal SHA-256
    digests of sections and of paragraphs. A null text has the tree of an empty one."""
    leaves = F.transform(paragraphs(F.coalesce(text, F.lit(""))), lambda p: F.sha2(p, 256))
    sections = F.transform(_all(F.array_join(leaves, ""), SECTION), lambda s: F.sha2(s, 256))
    return F.struct(F.sha2(F.array_join(sections, ""), 256).alias("root"),
                    sections.alias("sections"), leaves.alias("leaves"))


def fingerprint(tree: Column) -> Column:
    """A tree as text: ROOT_DIGITS of its root, then LEAF_DIGITS of every paragraph digest."""
    return F.concat(F.substring(tree["root"], 1, ROOT_DIGITS), F.array_join(
        F.transform(tree["leaves"], lambda x: F.substring(x, 1, LEAF_DIGITS)), ""))


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprinted texts is the same, from 0 to 1: 1 for equal roots, else the
    share of paragraphs that both have."""
    x, y = (F.array_distinct(_all(F.substring(f, ROOT_DIGITS + 1, 1 << 30), f".{{{LEAF_DIGITS}}}"))
            for f in (a, b))
    both = F.size(F.array_intersect(x, y))
    return F.when(a == b, 1.0).otherwise(F.coalesce(
        F.try_divide(2.0 * both, F.size(x) + F.size(y)), F.lit(0.0)))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """The positions, from 0, of the paragraphs of tree ``new`` that tree ``old`` has not. Equal
    roots answer at once."""
    at = F.sequence(F.lit(0), F.size(new["leaves"]) - 1)
    return F.when((old["root"] == new["root"]) | (F.size(new["leaves"]) == 0),
                  F.array().cast("array<int>")).otherwise(
        F.filter(at, lambda i: ~F.array_contains(old["leaves"], F.get(new["leaves"], i))))


def next_documents(docs: DataFrame) -> DataFrame:
    """For ``docs (id, key, n_chars)``: ``owner`` and ``owner_chars``, the key and length of each
    distinct document, with ``key`` and ``n_chars`` of the next one in descending order of id. After
    the last comes the first."""
    placed = row_positions(docs.distinct(), [F.desc_nulls_last("id"), F.col("key"), F.col("n_chars")])
    count = placed.count()
    owners = placed.select(F.pmod(F.col("pos") + 1, F.lit(max(count, 1))).alias("pos"),
                           F.col("key").alias("owner"), F.col("n_chars").alias("owner_chars"))
    return placed.join(owners, "pos").select("owner", "owner_chars", "key", "n_chars")


def edit_trial(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text of ``docs``, and the same text with its last third replaced by the
    beginning of the next document, in descending order of id.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited text and to the next document, and
    ``next_doc_id``.
    Null texts are empty; documents without an id come last; rows repeated in id and text count
    as one document and are answered one by one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), whole.alias("text")).select(
        "id", F.xxhash64("id", "text").alias("key"), "text",
        F.length("text").cast("bigint").alias("n_chars"))
    order = next_documents(rows.select("id", "key", "n_chars"))
    printed = rows.withColumn("fingerprint", fingerprint(merkle_tree(F.col("text"))))
    # both joins take the same columns by the same keys, so the texts are shuffled once
    keys = ["key", "n_chars"]
    lent = (printed.join(order, keys).groupBy("owner", "owner_chars").agg(
        F.any_value(F.substring("text", F.lit(1), F.floor(F.col("owner_chars") / 3).cast("int")))
        .alias("lent"), F.any_value("fingerprint").alias("next_fingerprint"),
        F.any_value("id").alias("next_doc_id"))
        .withColumnsRenamed({"owner": "key", "owner_chars": "n_chars"}))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int"))
    edited = (printed.join(lent, keys)
              .select("id", "n_chars", "fingerprint", "next_fingerprint", "next_doc_id",
                      F.concat(kept, "lent").alias("edited"))
              .withColumn("edited_fingerprint", fingerprint(merkle_tree(F.col("edited")))))
    mark = F.col("fingerprint")
    return edited.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(mark, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(mark, F.col("next_fingerprint")).alias("near_next"), "next_doc_id")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint the whole ``documents`` table, and its texts with their last third replaced."""
    return edit_trial(read_table(spark, base, "documents"))
