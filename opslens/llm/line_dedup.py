"""Repeated passages removed by overlapping windows of three lines.

A line ends at a line feed, after a sentence, and after a word of seven
characters, whatever stands before it, so a passage gives the same lines
wherever it stands.  Where none of these comes, a line ends after eight words;
the next such end puts copies in step again.  Every three consecutive lines are one window.  The first occurrence
of a window in the corpus stays; all lines that later occurrences cover go.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.llm.storage import sent_if_short, stored

WINDOW_LINES = 3
FREQUENT_WINDOWS = 5_000
LINE = r"^\s+|\S++(?:(?<![.!?])(?<!(?<!\S)\S{7})[^\S\n]++\S++){0,7}+\s*+"


def lines(text: Column | str) -> Column:
    """The text's lines with the white space that follows them; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def _windows(texts: DataFrame) -> DataFrame:
    """One row for each window: doc_id, place of its first line, and hash."""
    found = F.when(F.size("hashes") >= WINDOW_LINES, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW_LINES),
        lambda place: F.xxhash64(*[F.get(F.col("hashes"), place + i) for i in range(WINDOW_LINES)])))
    hashed = texts.select("doc_id", F.transform(
        lines("text"), lambda line: F.xxhash64(F.rtrim(line, F.lit(" \r\n\t")))).alias("hashes"))
    return hashed.select("doc_id", F.posexplode(found).alias("place", "window"))


def later_uses(windows: DataFrame) -> DataFrame:
    """Later occurrences of repeated windows, each with the first one (doc_id and place) as earliest.

    Takes doc_id, place and window.  The first occurrence is the one with the
    smallest doc_id, then place.
    """
    windows = stored(windows, "windows")
    repeated = stored(windows.groupBy("window").agg(
        F.count("*").alias("uses"), F.min(F.struct("doc_id", "place")).alias("first")).where("uses > 1"), "repeated")
    # At most FREQUENT_WINDOWS windows can have more uses than this.  Their rows are dealt by place, not by window.
    often = F.col("uses") > windows.count() / FREQUENT_WINDOWS
    frequent = stored(repeated.where(often).select("window", F.col("first").alias("known")), "frequent-windows")
    rare = repeated.where(~often).select(F.col("window").alias("key"), "first")
    dealt = windows.join(F.broadcast(frequent), "window", "left").withColumn(
        "key", F.when(F.col("known").isNull(), F.col("window")).otherwise(F.xxhash64("doc_id", "place")))
    return dealt.join(rare, "key", "left").select(
        "window", "doc_id", "place", F.coalesce("known", "first").alias("earliest")
    ).where(F.struct("doc_id", "place") != F.col("earliest"))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Later occurrences of repeated windows of lines: doc_id and place."""
    windows = _windows(documents.where("doc_id is not null").select("doc_id", "text"))
    return later_uses(windows).select("doc_id", "place").distinct()


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without the lines that later occurrences of repeated windows cover.

    Takes doc_id and text; all rows and columns stay, text is replaced, and
    n_removed (its removed lines) is added or replaced.  A text without repeated
    windows stays as it is, to the character.  A text that only repeats others
    becomes empty.  Null texts stay null.  Rows with a null doc_id stay as they
    are; rows that repeat a doc_id count as one document and don't remove each
    other.
    """
    in_order = Window.partitionBy("doc_id").orderBy("place")
    starts = repeated_windows(documents).withColumn(
        "start", F.coalesce(F.lag("place").over(in_order) + WINDOW_LINES, F.lit(0)))
    kept = starts.groupBy(F.col("doc_id").alias("of")).agg(
        F.array_sort(F.collect_list(F.when(F.col("place") > F.col("start"), F.struct("start", "place"))))
        .alias("spans"), (F.max("place") + WINDOW_LINES).alias("rest"))
    kept = sent_if_short(stored(kept, "kept-lines"))
    own, changed = F.col("all lines"), F.col("of").isNotNull()  # only changed texts are cut into lines again
    span = lambda start, end: F.slice(own, start + 1, end - start)
    stays = F.flatten(F.concat(F.transform("spans", lambda x: span(x["start"], x["place"])),
                               F.array(F.slice(own, F.col("rest") + 1, F.size(own)))))
    found = (documents.drop("n_removed").join(kept, F.col("doc_id") == F.col("of"), "left")
             .withColumn("all lines", F.when(changed, lines("text"))).withColumn("staying", F.when(changed, stays)))
    columns = [F.when(changed, F.array_join("staying", "")).otherwise(F.col("text")).alias(name)
               if name == "text" else F.col(f"`{name}`") for name in documents.columns if name != "n_removed"]
    removed = F.when(changed, F.size(own) - F.size("staying")).otherwise(0)
    return found.select(*columns, removed.cast("long").alias("n_removed"))
