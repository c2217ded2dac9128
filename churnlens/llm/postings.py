"""Benchmark passages in a corpus, found with a positional inverted index.

The corpus is written once as postings: term, document and position, sorted by
term within each file.  A search starts from the rarest term of each window of
a benchmark text, moves its positions back by the term's offset, and keeps the
places where the other terms of the text follow in their order.  Everything is
DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.llm.batches import ascii_lower, store

#: Words are runs of digits, letters and all characters outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """Lower-cased (A-Z) words of a text; none if it is null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Postings ``term``, ``doc_key``, ``pos`` of the column ``text``, written to the shared folder.

    With ``vocabulary`` (column ``term``) only its terms are indexed.  Each
    document also has a posting of the empty term; its position is the number
    of words.  The files are sorted by term, so a search skips most of them.
    """
    placed = docs.select("doc_key", F.posexplode(F.concat(terms(F.col("text")), F.array(F.lit("")))).alias("pos", "term"))
    if vocabulary is not None:
        wanted = vocabulary.select("term").unionByName(docs.sparkSession.range(1).select(F.lit("").alias("term")))
        placed = placed.join(store(wanted.distinct(), "index-terms"), "term", "left_semi")
    return store(placed.select("term", "doc_key", "pos").sortWithinPartitions("term"), "postings")


def item_windows(items: DataFrame, words: int) -> DataFrame:
    """Every window of ``words`` consecutive terms of ``item_key``, ``terms``; a shorter item is one window."""
    size = F.least(F.size("terms"), F.lit(words))
    return (items.where(F.size("terms") > 0)
            .select("item_key", "terms", size.alias("size"),
                    F.explode(F.sequence(F.lit(0), F.size("terms") - size)).alias("start")))


def alignments(index: DataFrame, items: DataFrame, words: int, rarest: int = 3) -> DataFrame:
    """Places ``doc_key``, ``item_key``, ``shift`` where an item could begin.

    The positions of each window's rarest terms are moved back by the terms'
    offsets in the item; a place is where all of them meet.
    """
    placed = item_windows(items, words).select(
        "item_key", "start", F.posexplode(F.slice("terms", F.col("start") + 1, F.col("size"))).alias("at", "term"))
    wanted = store(placed.select("term").distinct(), "searched-terms")
    frequency = index.groupBy("term").agg(F.count("*").alias("n")).join(wanted, "term", "left_semi")
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"),
                                                  (F.col("start") + F.col("at")).alias("offset"), "term")))
    anchors = (placed.join(frequency, "term", "left").groupBy("item_key", "start").agg(F.slice(ranked, 1, rarest).alias("r"))
               .where(F.col("r")[0]["n"] > 0).withColumn("anchor", F.xxhash64("item_key", "r.offset"))
               .dropDuplicates(["anchor"]).select("item_key", "anchor", F.size("r").alias("n_terms"), F.explode("r").alias("r")))
    lists = index.join(store(anchors.select("item_key", "anchor", "n_terms", "r.offset", "r.term"), "rarest-terms"), "term")
    return (lists.select("doc_key", "item_key", "anchor", "n_terms", "offset", (F.col("pos") - F.col("offset")).alias("shift"))
            .distinct().groupBy("doc_key", "item_key", "anchor", "shift", "n_terms").agg(F.count("*").alias("met"))
            .where("met = n_terms").select("doc_key", "item_key", "shift").distinct())


def find_phrases(index: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """Runs ``doc_key``, ``item_key``, ``start``, ``stop`` where a document repeats an item word for word.

    ``items`` has ``item_key`` and ``terms``.  A run has at least ``words``
    words, or all words of a shorter item, and is as long as the match.
    """
    items = store(items.where(F.size("terms") > 0).select("item_key", "terms"), "searched-items")
    places = store(alignments(index, items, words), "possible-places")
    nearby = index.join(store(places.select("doc_key").distinct(), "possible-documents"), "doc_key", "left_semi")
    needed = (places.join(items, "item_key")
              .select("doc_key", "item_key", "shift", F.size("terms").alias("n_terms"),
                      F.posexplode("terms").alias("at", "term"))
              .withColumn("pos", F.col("shift") + F.col("at")).where("pos >= 0"))
    met = needed.join(nearby, ["doc_key", "pos", "term"]).distinct()  # repeated documents have their postings twice
    # Neighbouring matches share the difference between their position and their rank.
    along = Window.partitionBy("doc_key", "item_key", "shift").orderBy("pos")
    runs = (met.withColumn("run", F.col("pos") - F.row_number().over(along))
            .groupBy("doc_key", "item_key", "shift", "run")
            .agg(F.min("pos").alias("start"), (F.max("pos") + 1).alias("stop"), F.first("n_terms").alias("n_terms")))
    return (runs.where(F.col("stop") - F.col("start") >= F.least("n_terms", F.lit(words)))
            .select("doc_key", "item_key", "start", "stop"))


def find_near(index: DataFrame, items: DataFrame, slack: int = 5, rarest: int = 3) -> DataFrame:
    """Places ``doc_key``, ``item_key``, ``start``, ``stop`` where all terms of an item stand close together.

    The terms may come in any order within ``slack`` words more than the item
    has distinct terms.  Each place is the smallest that ends with its last word.
    Only documents with the item's ``rarest`` terms are searched, and there only
    the surroundings of the rarest one, so common terms cost little.
    """
    wanted = store(items.select("item_key", F.array_distinct("terms").alias("terms")).select(
        "item_key", F.explode("terms").alias("term"), F.size("terms").alias("n_terms"),
        (F.size("terms") + slack).alias("width")), "near-terms")
    frequency = index.groupBy("term").agg(F.count("*").alias("n")).join(wanted.select("term").distinct(), "term", "left_semi")
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")))
    rare = store(wanted.join(frequency, "term", "left").groupBy("item_key", "width").agg(F.slice(ranked, 1, rarest).alias("r"))
                 .where(F.col("r")[0]["n"] > 0)
                 .select("item_key", "width", F.size("r").alias("n_rare"), F.posexplode("r").alias("rank", "r"))
                 .select("item_key", "width", "n_rare", "rank", "r.term"), "near-rarest")
    lists = index.join(rare, "term")
    both = (lists.select("doc_key", "item_key", "n_rare", "rank").distinct().groupBy("doc_key", "item_key", "n_rare")
            .agg(F.count("*").alias("met")).where("met = n_rare").select("doc_key", "item_key"))
    own = F.floor(F.col("pos") / F.col("width"))
    # A place spans two cells of its width at most, and the later one names it.
    cells = store(lists.where("rank = 0").join(both, ["doc_key", "item_key"]).select(
        "doc_key", "item_key", F.explode(F.array(own, own + 1)).alias("cell")).distinct(), "near-cells")
    hits = (index.join(cells.select("doc_key").distinct(), "doc_key", "left_semi").distinct().join(wanted, "term")
            .withColumn("cell", F.explode(F.array(own, own + 1))).join(cells, ["doc_key", "item_key", "cell"], "left_semi"))
    before = Window.partitionBy("doc_key", "item_key", "cell").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    seen = hits.withColumn("last", F.collect_list(F.struct("pos", "term")).over(before))
    latest = F.array_distinct(F.transform(F.reverse("last"), lambda x: x["term"]))
    places = F.transform(latest, lambda t: F.array_max(F.transform(
        F.filter("last", lambda x: x["term"] == t), lambda x: x["pos"])))
    return (seen.where(F.size(latest) == F.col("n_terms")).withColumn("start", F.array_min(places))
            .where(F.col("pos") - F.col("start") < F.col("width"))
            .select("doc_key", "item_key", "start", (F.col("pos") + 1).alias("stop")).distinct())


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10, slack: int | None = None) -> DataFrame:
    """Every document's columns with the words and benchmark items it repeats.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  A word is hit if it lies in a run of ``words`` consecutive words
    of an item, or in a whole shorter item.  Results: ``n_words``, ``n_hit``,
    ``n_items``, ``items`` (ids as sorted strings; a null id is not listed),
    ``contaminated``.  Null texts have no words.  With ``slack``, ``n_near`` counts
    the different texts of items whose terms all stand close together, in any order.
    """
    added = ["n_words", "n_hit", "n_items", "items", "contaminated", "n_near"]
    docs = docs.drop(*added, "doc_key").withColumn("doc_key", F.xxhash64("doc_id", "text"))
    listed = store(benchmark.select(F.col("item_id").cast("string").alias("item"), terms(F.col("text")).alias("terms"))
                   .groupBy("terms").agg(F.collect_set("item").alias("names"))
                   .withColumn("item_key", F.xxhash64("terms")), "benchmark-items")
    index = build_index(docs.select("doc_key", "text"), listed.select(F.explode("terms").alias("term")))
    runs = store(find_phrases(index.where("term <> ''"), listed.select("item_key", "terms"), words).distinct(), "phrase-matches")
    earlier = Window.partitionBy("doc_key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce("covered", F.lit(0))))
    hit = (runs.select("doc_key", "start", "stop").distinct().withColumn("covered", F.max("stop").over(earlier))
           .groupBy("doc_key").agg(F.sum(fresh).alias("n_hit")))
    named = (runs.select("doc_key", "item_key").distinct().join(listed.select("item_key", "names"), "item_key")
             .groupBy("doc_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("items")))
    found = store(hit.join(named, "doc_key"), "contaminated-documents")
    lengths = index.where("term = ''").groupBy("doc_key").agg(F.max("pos").cast("long").alias("n_words"))
    result, near = docs.join(lengths, "doc_key").join(found, "doc_key", "left"), []
    if slack is not None:
        places = find_near(index.where("term <> ''"), listed.where(F.size("terms") > 0), slack)
        close = store(places.groupBy("doc_key").agg(F.count_distinct("item_key").alias("close")), "near-matches")
        result, near = result.join(close, "doc_key", "left"), [F.coalesce("close", F.lit(0)).alias("n_near")]
    return result.select(
        *[c for c in docs.columns if c != "doc_key"], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"), *near)
