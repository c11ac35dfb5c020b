"""Find benchmark passages in training texts with a positional inverted index.

The index holds one posting per training word: the text, the word and its
place. A passage occurs where the postings of all its words, each moved back by
the word's offset in the passage, meet at one place. The lists of the rarest
words come first, and only where two of them meet are the other words looked
up, so frequent words cost nothing elsewhere.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsync.llm.storage import read_corpus, saved

WINDOW_WORDS = 10
# Lists that must meet before the other words of a window are looked up.
RAREST_LISTS = 2


def folded_words(text: Column) -> Column:
    """Words of digits, letters and everything beyond ASCII, with A-Z as a-z; null has none."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(folded, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)")),
                      F.array().cast("array<string>"))


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Positional postings of all texts, written to the shared folder.

    Columns: ``row`` (a number for each row of ``docs``), ``word`` and
    ``place`` (from 0). Each text ends with a posting of the empty word, which
    carries ``doc_id`` and whose place is the number of words. ``terms`` can
    name the only words (column ``word``) that will ever be looked up.
    """
    words = F.concat(folded_words(F.col("text")), F.array(F.lit("")))
    postings = (docs.select(F.monotonically_increasing_id().alias("row"),
                            F.col("doc_id").cast("long"), words.alias("words"))
                .select("row", "doc_id", F.posexplode("words").alias("place", "word")))
    if terms is not None:
        ends = terms.sparkSession.range(1).select(F.lit("").alias("word"))
        postings = postings.join(terms.select("word").union(ends).distinct(), "word", "left_semi")
    return saved(postings.select("row", "word", "place", F.when(F.col("word") == "", F.col("doc_id"))
                                 .alias("doc_id")), "phrase-index")


def passages(items: DataFrame) -> DataFrame:
    """The distinct word sequences of ``items``: ``passage``, ``words`` and ``item_ids``."""
    words = items.select("item_id", folded_words(F.col("text")).alias("words"))
    return saved(words.where(F.size("words") > 0).groupBy("words")
                 .agg(F.collect_set("item_id").alias("item_ids"))
                 .withColumn("passage", F.monotonically_increasing_id()), "passages")


def _rarest(terms: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """For every window of every passage, its words with the shortest lists.

    A window with a word that no text has occurs nowhere and is left out.
    """
    lengths = index.groupBy("word").agg(F.count("*").alias("length"))
    starts = F.sequence(F.greatest(F.col("offset") - window + 1, F.lit(0)),
                        F.least("offset", F.greatest(F.col("n_words") - window, F.lit(0))))
    in_window = (terms.join(lengths, "word", "left")
                 .withColumn("start", F.explode(starts)))
    own = Window.partitionBy("passage", "start")
    chosen = (in_window.withColumn("known", F.count("length").over(own) == F.count("*").over(own))
              .where("known").withColumn("nth", F.row_number().over(own.orderBy("length", "offset")))
              .where(F.col("nth") <= RAREST_LISTS))
    return saved(chosen.select("passage", "start", "offset", "word"), "rarest-words")


def find_passages(index: DataFrame, found: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of the texts that stand where a passage has them: the matches of ``found`` in ``index``.

    Returns ``row``, ``passage``, ``shift`` (the place in the text at which the
    passage would begin), ``place`` and ``exact``. ``exact`` marks words inside
    a full copy of ``window`` consecutive words, or of the whole passage if it
    is shorter. The others are proximity matches: rare words of one window keep
    their distance, but words between them differ.
    """
    terms = found.select("passage", F.size("words").alias("n_words"),
                         F.posexplode("words").alias("offset", "word"))
    postings = index.select("row", "word", "place")
    rarest = _rarest(terms, index, window)
    moved = (postings.join(rarest.select("passage", "offset", "word").distinct(), "word")
             .groupBy("row", "passage", (F.col("place") - F.col("offset")).alias("shift"))
             .agg(F.collect_set("offset").alias("offsets")))
    # The lists must meet for the words of one window; several windows can share them.
    sets = (rarest.groupBy("passage", "start").agg(F.array_sort(F.collect_set("offset")).alias("set"))
            .groupBy("passage").agg(F.collect_set("set").alias("sets")))
    meeting = moved.join(sets, "passage").where(F.exists(
        "sets", lambda s: F.size(F.array_except(s, F.col("offsets"))) == 0))
    wanted = saved(meeting.select("row", "passage", "shift").join(terms, "passage")
                   .withColumn("place", F.col("shift") + F.col("offset")), "passage-places")
    present = postings.join(wanted, ["row", "place", "word"])
    # Consecutive words that match share the difference between offset and rank.
    copy = Window.partitionBy("row", "passage", "shift")
    stretch = F.col("offset") - F.row_number().over(copy.orderBy("offset"))
    length = F.count("*").over(Window.partitionBy("row", "passage", "shift", "stretch"))
    return (present.withColumn("stretch", stretch).withColumn("length", length)
            .select("row", "passage", "shift", "place",
                    (F.col("length") >= F.least(F.lit(window), "n_words")).alias("exact")))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each text repeats passages of ``items`` word for word.

    Returns, per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a copied window) and ``item_ids``, the sorted ids, as strings, of the
    items with copied windows. Null texts have no words. Items without words or
    without an id are named nowhere, though an unnamed item's words still count
    as hit. Rows that repeat an id are documents of their own.
    """
    known = passages(items)
    index = build_index(docs, known.select(F.explode("words").alias("word")))
    exact = saved(find_passages(index, known, window).where("exact")
                  .select("row", "passage", "place").distinct(), "copied-words")
    n_hit = (exact.select("row", "place").distinct()
             .groupBy("row").agg(F.count("*").alias("n_hit")))
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    named = (exact.select("row", "passage").distinct()
             .join(known.select("passage", F.explode("item_ids").alias("item_id")), "passage")
             .groupBy("row").agg(ids.alias("item_ids")))
    texts = index.where(F.col("word") == "").select(
        "row", "doc_id", F.col("place").cast("long").alias("n_words"))
    return (texts.join(n_hit, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words those cover."""
    found = contamination(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
