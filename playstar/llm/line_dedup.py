"""Remove lines that nearly repeat a line of any document.

Two lines are alike if the Jaccard similarity of their character shingles is at
least ``similarity``.  Each line gets a MinHash signature, whose values form
bands; lines that agree on a whole band share a bucket and are candidates.
Candidates are verified by the exact similarity of all their shingles, the
verified links are joined by distributed union-find, and of every component one
line stays: the first by document id and place.

The signature is made from all shingles of the line, so lines without blanks, such
as addresses, rows of a table or encoded data, are found like any others.

In each bucket a few lines, the most frequent first, are compared with all others.
That joins most of a large group of variants, so what is left are the pairs whose
lines are not joined yet.  Before two lines meet, their bitmaps are compared: a bit
that only one of them has stands for a shingle that only one of them has, so too many
such bits rule a pair out without a look at its texts, and no like pair is lost.  All
steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.components import connected_components
from playstar.llm.store import stored

SHINGLE, SIMILARITY = 9, 0.8
BANDS, BAND_VALUES = 8, 4
#: Lines of a bucket that are compared with all its others in the first turn.
LEADERS = 8
#: Words of 64 bits in the bitmap of a line's shingles.
BITMAP_WORDS = 32
#: The most words of 64 bits, 16 MB in all, by which the texts of candidates are picked out before they move.
FILTER_WORDS = 1 << 21


def _permutation(number: int) -> Column:
    """A constant whose exclusive-or reorders the 32-bit hashes; their top bits are well spread."""
    value = (number * 0x9E3779B1 + 0x7F4A7C15) & 0xFFFFFFFF
    return F.lit(value - (1 << 32) if value >> 31 else value)


def _lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line: ``doc, line_no, start, line_id, line``; ``start`` orders the documents."""
    ordered = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    # what concerns the whole text comes first, so that no line carries or hashes it again
    texts = documents.select(F.xxhash64(id_col, text_col).alias("doc"), ordered.alias("start"),
                             F.split(text_col, "\n").alias("lines"))
    rows = texts.select("doc", "start", F.posexplode("lines").alias("line_no", "line"))
    whole = F.when(F.endswith("line", F.lit("\r")), F.regexp_replace("line", r"\r$", "")).otherwise(F.col("line"))
    # a blank line has an id of its own, so it is like no other
    line_id = F.when(F.col("line") == "", F.xxhash64("doc", "line_no")).otherwise(F.xxhash64("line"))
    return rows.withColumn("line", F.trim(whole)).select("doc", "line_no", "start", line_id.alias("line_id"), "line")


def _wide(line: Column) -> Column:
    """The characters in four bytes each, so that a shingle is found by its place."""
    return F.encode(line, "UTF-32")


def _starts(wide: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.length(wide) / 4 - SHINGLE, F.lit(0)).cast("int"))


def _shingle(wide: Column, start: Column) -> Column:
    return F.hash(F.substring(wide, start * 4 + 1, F.lit(4 * SHINGLE)))


def _signatures(lines: DataFrame) -> DataFrame:
    """``line_id, at, places, bands`` for every different line that is not blank.

    ``at`` is a hash of one of its ``places``.
    """
    wide = lines.where("line != ''").select("line_id", _place().alias("at"), _wide(F.col("line")).alias("wide"))
    starts = wide.select("line_id", "at", "wide", F.explode(_starts(F.col("wide"))).alias("start"))
    hashed = starts.select("line_id", "at", "start", _shingle(F.col("wide"), F.col("start")).alias("hash"))
    least = hashed.groupBy("line_id").agg(
        F.min("at").alias("at"), F.count_if(F.col("start") == 0).alias("places"),
        *(F.min(F.col("hash").bitwiseXOR(_permutation(i))).alias(f"least_{i}")
          for i in range(BANDS * BAND_VALUES)))
    bands = F.array(*(F.xxhash64(F.lit(b), *(f"least_{b + BANDS * v}" for v in range(BAND_VALUES)))
                      for b in range(BANDS)))
    return least.select("line_id", "at", "places", bands.alias("bands"))


def _place() -> Column:
    return F.xxhash64("doc", "line_no")


def _shingle_set(line: Column) -> Column:
    # the array of one value makes the line encoded once, not once for every shingle
    return F.array_distinct(F.transform(F.array(_wide(line)), lambda wide: F.transform(
        _starts(wide), lambda start: _shingle(wide, start)))[0])


def _shared(signatures: DataFrame) -> DataFrame:
    """``bucket, line_id, rank`` in buckets with several lines; the most frequent line ranks first."""
    rows = signatures.select(F.explode("bands").alias("bucket"), "line_id", "places")
    bucket = Window.partitionBy("bucket").orderBy(F.desc("places"), "line_id")
    ranked = rows.select("bucket", "line_id", F.row_number().over(bucket).alias("rank"),
                         F.lead("line_id").over(bucket).alias("next"))
    return stored(ranked.where("rank > 1 or next is not null").drop("next"), "buckets")


def _bitmaps(candidates: DataFrame) -> DataFrame:
    """``line_id, n, word_0, word_1, ...``: the number of different shingles, and a bit for each."""
    shingles = candidates.select("line_id", F.explode("shingles").alias("hash"))
    word = F.pmod("hash", F.lit(BITMAP_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("hash", 26))
    bits = shingles.select("line_id", word.alias("word"), bit.alias("bit"))
    return stored(bits.groupBy("line_id").agg(F.count("bit").cast("int").alias("n"), *(
        F.coalesce(F.bit_or(F.when(F.col("word") == w, F.col("bit"))), F.lit(0).cast("long")).alias(f"word_{w}")
        for w in range(BITMAP_WORDS))), "bitmaps")


def _may_be_alike(similarity: float) -> Column:
    """Whether the rows ``a`` and ``b`` can reach the similarity, by their numbers of shingles and bitmaps."""
    n, m = F.col("a.n"), F.col("b.n")
    unlike = reduce(add, (F.bit_count(F.col(f"a.word_{w}").bitwiseXOR(F.col(f"b.word_{w}"))) for w in range(BITMAP_WORDS)))
    return (F.least(n, m) >= similarity * F.greatest(n, m) - 1e-6) & (
        unlike <= (n + m) * ((1 - similarity) / (1 + similarity)) + 1e-6)


def _alike(pairs: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` of line ids whose lines have the similarity."""
    sets = candidates.select("line_id", "shingles")
    pairs = pairs.distinct().join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    # the array of one number makes the common shingles counted once
    common = F.array(F.size(F.array_intersect("x", "y")))
    near = F.transform(common, lambda n: n >= (similarity - 1e-9) * (F.size("x") + F.size("y") - n))
    return stored(pairs.where(near[0]).select("a", "b"), "alike")


def _verified_links(shared: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that connect all like lines that share a bucket, given as by :func:`_shared`."""
    bitmaps = _bitmaps(candidates)
    rows, ends = shared.join(bitmaps, "line_id"), (F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b"))
    pairs = rows.where(F.col("rank") <= LEADERS).alias("a").join(rows.alias("b"), "bucket").where(
        (F.col("a.rank") < F.col("b.rank")) & _may_be_alike(similarity))
    links = _alike(pairs.select(*ends), candidates, similarity)
    larger = shared.where(F.col("rank") == LEADERS + 2).select("bucket")
    if not larger.take(1):
        return links
    # of the lines not compared yet, those that are not joined with the first one meet all of other groups
    groups = connected_components(links).toDF("line_id", "group")
    grouped = shared.join(larger, "bucket", "left_semi").join(groups, "line_id", "left").withColumn(
        "group", F.coalesce("group", "line_id"))
    main = grouped.where("rank = 1").select("bucket", F.col("group").alias("main"))
    rest = grouped.where(F.col("rank") > LEADERS).join(main, "bucket").join(bitmaps, "line_id")
    rest = stored(rest.withColumn("joined", F.col("group") == F.col("main")), "rest")
    # few rows with much to compare, so they are dealt out again
    tasks = int(rest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = rest.where("not joined").repartition(tasks, "line_id").alias("a").join(rest.alias("b"), "bucket").where(
        (F.col("a.group") != F.col("b.group")) & (F.col("b.joined") | (F.col("a.rank") < F.col("b.rank")))
        & _may_be_alike(similarity))
    return links.union(_alike(pairs.select(*ends), candidates, similarity))


def _likely(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """All lines whose ``at`` is wanted and a few others, found without moving any line.

    Each wanted ``at`` sets one of 16 or more bits for it, as long as ``FILTER_WORDS`` allow.
    """
    words = max(1, min(FILTER_WORDS, wanted.count() // 4))
    word = F.pmod("at", F.lit(words).cast("long"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("at", 58).cast("int"))
    found = wanted.groupBy(word.alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = wanted.sparkSession.range(words).join(found, "id", "left").na.fill(0, ["bits"])
    picked = every.agg(F.array_sort(F.collect_list(F.struct("id", "bits"))).bits.alias("picked"))
    return lines.join(F.broadcast(picked), F.get("picked", word.cast("int")).bitwiseAND(bit) != 0, "left_semi")


def _groups(lines: DataFrame, similarity: float) -> DataFrame:
    """``line_id, component`` for lines with a repeat or a like line."""
    signatures = stored(_signatures(lines), "signatures")
    shared = _shared(signatures)
    wanted = stored(signatures.join(shared.select("line_id").distinct(), "line_id").select("at"), "wanted")
    candidates = _likely(lines.withColumn("at", _place()), wanted).join(wanted, "at").dropDuplicates(["line_id"])
    candidates = stored(candidates.select("line_id", _shingle_set(F.col("line")).alias("shingles")), "candidates")
    alike = connected_components(_verified_links(shared, candidates, similarity)).toDF("line_id", "component")
    repeated = signatures.where("places > 1").join(alike, "line_id", "left_anti")
    return stored(alike.union(repeated.select("line_id", "line_id")), "groups")


def _dropped(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """``__doc, __dropped``: the numbers of the lines that go, of documents that lose any."""
    place = F.col("start").cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("line_no")
    places = stored(lines.join(groups, "line_id").select("component", "doc", "line_no", place.alias("place")), "places")
    # stored, so that adaptive execution can split the join where one component holds many lines
    first = stored(places.groupBy("component").agg(F.min("place").alias("first")), "first-places")
    return (places.join(first, "component").where("place != first")
            .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line_no").alias("__dropped")))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """The documents with each group of like lines reduced to its first line.

    All rows and columns stay, with ``lines`` and ``dropped_lines`` added (columns
    of these names are replaced).  A text whose lines all go is empty; a null
    text stays null and has no lines.  Blank lines stay.  White space around a
    line is not compared.  Rows alike in id and text are one document, so each
    keeps its lines; documents without an id come last in the order.
    """
    lines = _lines(documents, id_col, text_col)
    dropped = _dropped(lines, _groups(lines, similarity))
    joined = documents.drop("lines", "dropped_lines").join(
        dropped, F.xxhash64(id_col, text_col) == F.col("__doc"), "left")
    split = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "__dropped")
    # the array of one struct makes the text split once, not once for every line that stays
    once = F.array(F.struct(split.alias("lines"), left.alias("left")))
    rest = F.transform(once, lambda doc: F.array_join(F.transform(doc.left, lambda i: F.get(doc.lines, i)), "\n"))
    return joined.withColumns({
        "lines": F.when(F.col(text_col).isNotNull(), F.size(split)).otherwise(0),
        "dropped_lines": F.coalesce(F.size("__dropped"), F.lit(0)),
        text_col: F.when(F.col("__doc").isNull(), F.col(text_col)).otherwise(rest[0]),
    }).drop("__doc", "__dropped")
