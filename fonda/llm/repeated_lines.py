"""Removing runs of lines that occur earlier in the corpus.

Lines become numbers, and prefix doubling names the suffixes of each document's
line sequence: from names of their first 1, 2, 4, ... lines come those of twice
as many. Suffixes with one name for their first m lines are an interval of the
corpus's suffix array with a common prefix of at least m lines, so equal names
are all that is needed of the array, and it isn't sorted. Two overlapping
names of a power of two give the name for any other m.

A run counts when it has enough words. Each line is asked for the shortest such
run that it starts and that it ends; a maximal repeated run is the union of
these. Copies of a run after its first occurrence are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fonda.llm.words import broadcast_if_small
from fonda.session import checkpoint_dir

_DOCUMENT = ["id", "print"]


def _numbered_lines(documents: DataFrame, id: str, text: str) -> DataFrame:
    """One row per line with words: its place, a number for its text, and the
    words up to it. Rows that repeat a whole document count once."""
    lines = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("print"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    counted = lines.select(*_DOCUMENT, "at", F.xxhash64("line").alias("run1"), F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words"))
    one_each = counted.where("words > 0").repartition(*_DOCUMENT).dropDuplicates([*_DOCUMENT, "at"])
    return one_each.withColumn("end", F.sum("words").over(Window.partitionBy(*_DOCUMENT).orderBy("at")))


def _name(length: Column, most: int, start, at) -> Column:
    """Name of a run of ``length`` lines, made of two names of a power of two lines."""
    cases = []
    for m in range(1, most + 1):
        power = 1 << (m.bit_length() - 1)
        cases.append(F.when(length == m, F.xxhash64(F.lit(m), start(power, m), at(power, m))))
    return F.coalesce(*cases)


def _long_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of min_words words that start or end at each line."""
    ordered = Window.partitionBy(*_DOCUMENT).orderBy("end")
    power = 1
    while 2 * power <= min_words:
        lines = lines.withColumn(f"run{2 * power}", F.xxhash64(f"run{power}", F.lead(f"run{power}", power).over(ordered)))
        power *= 2
    begin = F.col("end") - F.col("words")
    ahead = Window.partitionBy(*_DOCUMENT).orderBy("begin").rangeBetween(0, min_words - 1)
    behind = ordered.rangeBetween(1 - min_words, 0)
    sized = lines.withColumn("begin", begin).select(
        "*",
        F.count("*").over(ahead).alias("m1"),
        F.max("at").over(ahead).alias("last"),
        (F.max("end").over(ahead) - F.col("begin") >= min_words).alias("long1"),
        F.count("*").over(behind).alias("m2"),
        F.min("at").over(behind).alias("first"),
        (F.col("end") - F.min("begin").over(behind) >= min_words).alias("long2"),
    )
    starting = _name(
        F.col("m1"), min_words, lambda p, m: F.col(f"run{p}"), lambda p, m: F.lead(f"run{p}", m - p).over(ordered)
    )
    ending = _name(
        F.col("m2"), min_words, lambda p, m: F.lag(f"run{p}", m - 1).over(ordered), lambda p, m: F.lag(f"run{p}", p - 1).over(ordered)
    )
    both = sized.select(
        *_DOCUMENT,
        F.array(
            F.struct(F.when(F.col("long1"), starting).alias("name"), F.col("at").alias("first"), F.col("last")),
            F.struct(F.when(F.col("long2"), ending).alias("name"), F.col("first"), F.col("at").alias("last")),
        ).alias("runs"),
    )
    return both.select(*_DOCUMENT, F.inline("runs")).where("name is not null")


def _merged(cuts: DataFrame) -> DataFrame:
    """Overlapping and adjoining cuts of a document as one, in an array per document."""
    ordered = Window.partitionBy(*_DOCUMENT).orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = cuts.withColumn("new", (F.coalesce(F.col("first") > before + 1, F.lit(True))).cast("int"))
    islands = marked.withColumn("island", F.sum("new").over(ordered)).groupBy(*_DOCUMENT, "island")
    spans = islands.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"))


def remove_repeated_runs(documents: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """The documents with later copies of repeated line runs cut out of the text.

    A run is one or more lines in a row that hold at least ``min_words`` words
    together; it is repeated when the same lines occur in a document with a
    smaller id or earlier in the same one. Lines without words don't count, and
    go with the run around them. All columns stay, and ``removed_lines`` (which
    replaces an input column of that name) has the first and last number of
    each cut, from 0; it is empty for an untouched text. Null and empty texts
    stay as they are. Rows that repeat a document with its id are treated alike.
    A null id comes before all others.
    """
    checkpoint_dir(documents.sparkSession)
    runs = _long_runs(_numbered_lines(documents, id, text), min_words).checkpoint()
    place = F.struct("id", "print", "first")
    repeated = runs.groupBy("name").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin < latest")
    later = runs.join(repeated.select("name", "origin"), "name").where(place > F.col("origin"))
    cuts = _merged(later.select(*_DOCUMENT, "first", "last").distinct()).checkpoint()

    rows = documents.select(F.struct("*").alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("print"))
    small = broadcast_if_small(cuts.select(F.col("id").alias("cut_id"), F.col("print").alias("cut_print"), "cuts"), weight="1 + size(cuts)")
    joined = rows.join(small, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("print") == F.col("cut_print")), "left")
    whole = F.col("row").getField(text)
    kept = F.filter(F.split(whole, "\n"), lambda line, i: ~F.exists("cuts", lambda c: i.between(c["first"], c["last"])))
    columns = [
        F.when(F.col("cuts").isNull(), whole).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col("row").getField(c).alias(c)
        for c in documents.columns
        if c != "removed_lines"
    ]
    nothing = F.array().cast("array<struct<first:int,last:int>>")
    return joined.select(*columns, F.coalesce("cuts", nothing).alias("removed_lines"))
