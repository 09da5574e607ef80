"""Removes passages of whole lines that repeat, found by winnowing over line hashes.

A window is the shortest run of lines with ``MIN_WORDS`` words from a line on, or back from
one. The lowest line hash of each window is its fingerprint, so equal passages have equal
fingerprints, and neighbouring windows mostly share theirs. Only fingerprints that occur at two
places or more go on: around them, windows are compared as a whole, and the matches extend both
ways over all neighbouring windows that repeat. Such a run is deleted wherever it is not the
first copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Fewest words of a repeated run of lines that is deleted.
MIN_WORDS = 50


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often lambdas in it refer to it."""
    return F.transform(F.array(value), use)[0]


def _lines(text: Column) -> Column:
    """Number, hash and words of each line that is not blank."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(i.alias("i"), F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")),
    )
    return F.filter(lines, lambda x: x["words"] > 0)


def _window(lines: Callable[[int, int], Column], min_words: int, seed: int) -> Column:
    """The first of the lines that have ``min_words`` words together: how many words these are,
    the line they end at, a hash of them all, and the lowest line hash with its line.

    ``lines(skip, n)`` gives the next ``n`` lines after the first ``skip``. A few are enough for
    most windows. Lines read backwards need another seed, or they would equal the same lines in
    reverse order."""
    start = F.struct(
        F.lit(0).alias("words"), F.lit(-1).alias("stop"), F.lit(seed).cast("long").alias("hash"),
        F.lit((1 << 63) - 1).alias("lowest"), F.lit(-1).alias("place"),
    )

    def add(a: Column, x: Column) -> Column:
        lower = x["hash"] < a["lowest"]
        longer = F.struct(
            (a["words"] + x["words"]).alias("words"), x["i"].alias("stop"), F.xxhash64(a["hash"], x["hash"]).alias("hash"),
            F.when(lower, x["hash"]).otherwise(a["lowest"]).alias("lowest"), F.when(lower, x["i"]).otherwise(a["place"]).alias("place"),
        )
        return F.when(a["words"] >= min_words, a).otherwise(longer)

    few = min(6, min_words)
    more = lambda a: F.when(a["words"] >= min_words, a).otherwise(F.aggregate(lines(few, min_words - few), a, add))
    return F.aggregate(lines(0, few), start, add, more)


def _windows(lines: Column, min_words: int) -> Column:
    """The windows from each line on, and those back from it that are not among the former."""

    def ahead(x: Column, k: Column) -> Column:
        return F.struct(x.alias("line"), _window(lambda skip, n: F.slice(lines, k + 1 + skip, n), min_words, 0).alias("w"))

    def back(x: Column, k: Column) -> Column:
        behind = lambda skip, n: F.reverse(F.slice(lines, F.greatest(k + 2 - skip - n, F.lit(1)), F.greatest(F.least(k + 1 - skip, F.lit(n)), F.lit(0))))
        return F.struct(x.alias("line"), _window(behind, min_words, 1).alias("w"))

    # Without its last line, a window that is also the shortest one from its first line on has too few words.
    others = F.filter(F.transform(lines, back), lambda b: b["w"]["words"] - b["line"]["words"] >= min_words)
    return F.concat(F.filter(F.transform(lines, ahead), lambda a: a["w"]["words"] >= min_words), others)


def repeated_runs(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``runs`` (first and last line, from 0) of each document with repeats.

    A run repeats if the same lines, blank ones aside, occur earlier: in a document with a
    smaller id, or before it in the same one without overlap. Documents without an id come last.
    Rows that repeat both an id and its text count as one document."""
    found = _once(_lines(F.col(text)), lambda lines: _windows(lines, min_words))
    # The text is hashed before the windows become rows, or each of them would hash it again.
    windows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), found.alias("found"))
    windows = windows.select("doc_id", "text_hash", F.explode("found").alias("found")).select(
        "doc_id", "text_hash", F.col("found.w.lowest").alias("fingerprint"), F.col("found.w.place").alias("place"),
        F.col("found.w.hash").alias("hash"), F.col("found.w.words").alias("words"),
        F.least("found.line.i", "found.w.stop").alias("first"), F.greatest("found.line.i", "found.w.stop").alias("end"),
    )
    place = F.xxhash64("doc_id", "text_hash", "place")
    repeated = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("fingerprint")
    around = windows.join(repeated, "fingerprint", "left_semi").select(
        F.struct("fingerprint", "hash", "words").alias("content"),
        F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "first", "end").alias("at"),
    )
    origins = around.groupBy("content").agg(F.min("at").alias("origin"), F.max("at").alias("latest"))
    origins = origins.where("latest > origin").drop("latest")
    same = F.col("at.doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("at.text_hash") == F.col("origin.text_hash"))
    repeats = around.join(origins, "content").where(~same | (F.col("at.first") > F.col("origin.end"))).select("at.*").distinct()
    # Overlapping and neighbouring windows become one run.
    before = Window.partitionBy("doc_id", "text_hash").orderBy("first", "end")
    gap = F.col("first") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)) + 1
    runs = repeats.withColumn("gap", F.coalesce(gap, F.lit(True)).cast("int")).withColumn("run", F.sum("gap").over(before))
    runs = runs.groupBy("doc_id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("end").alias("last"))
    return runs.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _outside(lines: Column, runs: Column) -> Column:
    """The lines before, between and after the runs, which come in order and do not overlap."""

    def before(run: Column, k: Column) -> Column:
        start = F.when(k > 0, F.get(runs, k - 1)["last"] + 1).otherwise(0)
        return F.slice(lines, start + 1, run["first"] - start)

    rest = F.element_at(runs, -1)["last"] + 1
    return F.concat(F.flatten(F.transform(runs, before)), F.slice(lines, rest + 1, F.size(lines) - rest))


def without_repeated_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` (a struct of all columns), ``text`` without repeated runs, and the ``runs`` deleted.

    No row is dropped: a text that only repeats others becomes empty. Texts without repeated
    runs, null and empty ones included, stay as they are."""
    runs = repeated_runs(documents, doc_id=doc_id, text=text, min_words=min_words)
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    joined = rows.join(runs, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    text_now = F.when(F.col("runs").isNull(), F.col(f"row.`{text}`")).otherwise(
        _once(F.split(f"row.`{text}`", "\n"), lambda lines: F.array_join(_outside(lines, F.col("runs")), "\n"))
    )
    return joined.select("row", text_now.alias("text"), "runs")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    found = without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0))
    return found.select("row.doc_id", removed.alias("n_lines_removed"), "text")
