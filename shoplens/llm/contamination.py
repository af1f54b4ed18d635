"""Benchmark passages in training documents, found with a positional inverted index.

The index stores, for every word that the benchmark uses, the documents and positions where it
stands. A passage is looked up from the rarest words of its windows, each of them once, although
windows overlap: postings are moved to where the passage would start, and only where two of them
agree are windows built and held against the postings of all their words. A few words may be changed,
added or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import ascii_words, row_key, saved
from shoplens.sources.tables import read_table

#: A list of so many row numbers is broadcast, about 10 MB; a longer one is shuffled.
MOST_ROWS = 1_000_000


def positional_index(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Postings ``(row, pos, term)`` of the words of ``docs`` that ``terms (word, term)`` lists.

    ``row`` numbers the rows of ``docs``, so repeated or missing ids do no harm. Each row also
    has a posting of term -1 behind its last word, with its ``doc_id``."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.concat(ascii_words(F.col(text)), F.array(F.lit(""))).alias("words"))
    words = rows.select("row", "doc_id", F.posexplode("words").alias("pos", "word"))
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(-1).cast("bigint"))
    listed = saved(terms.select("word", "term").union(end), "terms")
    return saved(words.join(listed, "word").select(
        "row", "pos", "term", F.when(F.col("term") < 0, F.col("doc_id")).alias("doc_id")), "postings")


def benchmark_windows(items: DataFrame, size: int, item_id: str, text: str) -> DataFrame:
    """``(window, item, passage, first, length, offset, word)``: the words of every window of ``size``
    consecutive words of every item. ``passage`` numbers the items' rows, and ``first`` is where in it
    a window begins. A shorter item is one window; one without words has none."""
    words = ascii_words(F.col(text))
    windows = (items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                            F.monotonically_increasing_id().alias("passage"), words.alias("words"))
               .where(F.size("words") > 0)
               .select("item", "passage", "words", F.explode(F.sequence(
                   F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))).alias("first"))
               .select(F.monotonically_increasing_id().alias("window"), "item", "passage", "first",
                       F.slice("words", F.col("first") + 1, F.lit(size)).alias("words")))
    return saved(windows.select("window", "item", "passage", "first", F.size("words").alias("length"),
                                F.posexplode("words").alias("offset", "word")), "windows")


def words_in_place(postings: DataFrame, places: DataFrame, words: DataFrame, shift: int,
                   stretch: int = 32) -> DataFrame:
    """``places`` with the number of their window's ``words`` that stand within ``shift`` places of
    theirs (``found``) and at them (``right``); places without any are left out.

    Words meet in stretches of a row, of which a word's possible places touch two at most."""
    at = F.col("start") + F.col("offset")
    wanted = places.join(words.select("window", "offset", "term"), "window").select(
        *places.columns, "term", "offset", F.explode(F.array_distinct(F.array(
            F.floor((at - shift) / stretch), F.floor((at + shift) / stretch)))).alias("stretch"))
    # the list of rows grows with the documents: it is sent everywhere only while it is short
    rows = places.select("row").distinct()
    rows = F.broadcast(rows) if rows.count() <= MOST_ROWS else rows.hint("merge")
    there = postings.join(words.select("term").distinct(), "term", "left_semi").join(rows, "row", "left_semi").select(
        "row", "term", "pos", F.floor(F.col("pos") / stretch).alias("stretch"))
    return (wanted.join(there, ["row", "term", "stretch"]).where(F.abs(F.col("pos") - at) <= shift)
            .groupBy(*places.columns)
            .agg(F.count_distinct("offset").alias("found"), F.count_if(F.col("pos") == at).alias("right")))


def phrase_matches(postings: DataFrame, windows: DataFrame, near_share: float = 0.8,
                   shift: int = 2) -> DataFrame:
    """``(row, window, start, length, found, exact)``: places where a window's words stand in a row.

    ``found`` counts the words within ``shift`` places of theirs; at least ``near_share`` of all
    must be. In an ``exact`` match each is at its own. Of near matches that overlap within
    ``shift`` places the best one counts. With a share of 1 only exact matches are looked for."""
    shift = shift if near_share < 1 else 0
    frequency = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    rarest = Window.partitionBy("window").orderBy(F.coalesce("frequency", F.lit(0)), "offset")
    ranked = saved(windows.join(frequency, "term", "left")
                   .withColumn("rank", F.row_number().over(rarest))
                   .select("window", "passage", "first", "length", "offset", "term", "rank"), "ranked-windows")
    # whichever words are changed, two of so many rare ones still stand close to each other's place
    changed = F.col("length") - F.ceil(near_share * F.col("length"))
    rare = ranked.where(F.col("rank") <= changed + 2).select(
        "window", "passage", "first", "length", "term", (F.col("first") + F.col("offset")).alias("at"))
    # overlapping windows share their rare words: a word of a passage is looked up once
    words = rare.groupBy("term", "passage", "at").agg((F.min("length") == 1).alias("alone"))
    begin = (F.col("pos") - F.col("at")).cast("int").alias("begin")
    hits = postings.join(words, "term").select("row", "passage", F.col("at").cast("int").alias("at"), begin, "alone")
    along = Window.partitionBy("row", "passage").orderBy("begin")
    beside = (F.col("begin") - F.lag("begin").over(along) <= shift) \
        | (F.lead("begin").over(along) - F.col("begin") <= shift)
    aligned = saved(hits.withColumn("beside", beside).where("beside or alone")
                    .select("row", "passage", "at", "begin"), "aligned-words")
    starts = aligned.join(rare, ["passage", "at"]).select(
        "row", "window", "length", (F.col("begin") + F.col("first")).alias("start"))
    order = Window.partitionBy("row", "window").orderBy("start")
    near = order.rangeBetween(-shift, shift)
    places = saved(starts.withColumn("rare", F.count("*").over(near)).where("rare > 1 or length = 1")
                   .distinct(), "places")
    # then the next two words: most places have two rare words by chance, and fail here
    more = F.least(F.lit(2), F.greatest(F.col("length") - changed - 2, F.lit(0)))
    absent = F.least(changed + 2, F.col("length")) - F.col("rare")
    next_words = ranked.where((F.col("rank") > changed + 2) & (F.col("rank") <= changed + 4))
    tested = words_in_place(postings, places.where(more + absent > changed), next_words, shift).where(
        more - F.col("found") + absent <= changed).select(*places.columns)
    likely = saved(tested.unionByName(places.where(more + absent <= changed)), "likely-places")
    found = (words_in_place(postings, likely, ranked, shift).where(F.col("found") >= near_share * F.col("length"))
             .withColumn("exact", F.col("right") == F.col("length")))
    worth = F.struct("exact", "found", "right", -F.col("start"))
    best = F.max(worth).over(near)
    return (found.withColumn("best", best == worth).where("exact or best")
            .select("row", "window", "start", "length", "found", "exact"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", near_share: float = 0.8) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of
    any benchmark window), ``n_items`` and ``items_sha256`` (of the items with such windows, as
    sorted strings joined by commas), ``contaminated``, and ``n_near`` (windows that occur with a
    few words changed, at least ``near_share`` of them being there).

    Null texts have no words. An item without an id is named by the empty string; items of the
    same id count as one."""
    windows = benchmark_windows(items, window, item_id, item_text)
    terms = windows.select("word").distinct().select(
        "word", F.monotonically_increasing_id().alias("term"))
    terms = saved(terms, "vocabulary")
    postings = positional_index(docs, terms, doc_id, text)
    numbered = saved(windows.join(terms, "word").drop("word"), "term-windows")
    matches = saved(phrase_matches(postings, numbered, near_share), "matches")
    exact = matches.where("exact")
    hit = (exact.select("row", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos"))
           .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
    names = (exact.select("row", "window").distinct()
             .join(numbered.select("window", "item").distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    near = matches.where("not exact").groupBy("row").agg(F.count("*").alias("n_near"))
    rows = postings.where("term = -1").select("row", "doc_id", F.col("pos").cast("bigint")
                                              .alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    named = F.coalesce("items", F.array().cast("array<string>"))
    return (rows.join(hit, "row", "left").join(names, "row", "left").join(near, "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.size(named).cast("bigint").alias("n_items"),
                    F.sha2(F.concat_ws(",", named), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated"),
                    F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near")))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no window of ``items`` occurs, with all their columns."""
    keyed = docs.withColumn("_key", row_key())
    found = contamination(keyed, items, window, doc_id="_key", near_share=1.0).where("contaminated")
    hit = found.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(hit.hint("merge"), "_key", "left_anti").drop("_key")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Look for windows of ten words of the ``benchmark`` table in the whole ``documents`` table."""
    return contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
