"""Removes lines that repeat, exactly or but for one word, across a corpus.

Lines are compared as lists of words, or of characters if they have few words or
are written without spaces. Two lines are near copies if they differ at one
place, where one unit of a line stands against none, one or two of the other.
That covers a changed word of any length and a space set or lost. A near copy
goes only if it resembles a line that stays, so small changes never add up to
the loss of a line unlike all that is kept.

Such lines agree in the first or in the second half of their units, so each line
is cut into two segments. A line looks up its segments among lines of its own
size and of one unit less, where the second segment stands one unit earlier.
Lines that meet under a segment are compared. Segments that very many lines
share are resolved by leaving out units of the other segment instead, which
needs no pairs.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import written

LINE = ["name", "check"]
#: Lines of at least so many words are compared by words, those of at most so many by characters.
LEAST_WORDS = 6


def _units(line: Column, by_words: Column) -> Column:
    return F.when(by_words, F.split(line, " ")).otherwise(F.split(line, ""))


def _ways(line: Column) -> Column:
    """How ``line`` is compared: by words (true), by characters (false), or both."""
    words = F.size(F.split(line, " "))
    return F.when(words > LEAST_WORDS, F.array(F.lit(True))).when(words < LEAST_WORDS, F.array(F.lit(False))).otherwise(F.array(F.lit(True), F.lit(False)))


def _segments(units: Column, by_words: Column) -> Column:
    """Keys under which a line meets lines of its size, and (``longer``) of one unit less."""
    size = F.size(units)

    def keys(shorter: Column, shift: int) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        first, second = F.slice(units, F.lit(1), half), F.slice(units, half + 1 + shift, shorter)
        return [F.struct(F.xxhash64(by_words, shorter, F.lit(k), x).alias("key"), F.lit(k).alias("half"), F.lit(bool(shift)).alias("longer")) for k, x in enumerate((first, second))]

    return F.array(*keys(size, 0), *keys(size - 1, 1))


def _other_half(units: Column, half: Column, longer: Column) -> Column:
    """What is left of a line beside the segment of its key."""
    shift = longer.cast("int")
    border = F.floor((F.size(units) - shift) / 2).cast("int")
    return F.when(half == 0, F.slice(units, border + 1, F.size(units))).otherwise(F.slice(units, F.lit(1), border + shift))


def _one_place(short: Column, long: Column) -> Column:
    """Whether lists differ at one place only; ``long`` has as many units as ``short`` or one more."""
    at = F.array_position(F.zip_with(short, long, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    return F.slice(short, at + 1, F.size(short)) == F.slice(long, at + 1 + F.size(long) - F.size(short), F.size(long))


def _shortened(rows: DataFrame) -> DataFrame:
    """``rows(key, half, longer, by_words, name, check, first, line)`` under keys of what is left without a unit.

    Two lines with equal segments are near copies if their other halves are equal
    once a unit is left out at the same place, and two of the longer line. What is
    left has a hash made of running hashes of the units before and after that place.
    """
    units = rows.select("key", "longer", *LINE, "first", F.posexplode(_other_half(_units(F.col("line"), F.col("by_words")), F.col("half"), F.col("longer"))).alias("at", "unit"))
    whole = Window.partitionBy("key", "longer", *LINE)
    until = lambda end: whole.orderBy("at").rowsBetween(Window.unboundedPreceding, end)
    more = F.col("longer").cast("int")
    moved = F.bit_xor(F.xxhash64(F.col("at") - 1 - more, "unit"))
    before = F.bit_xor(F.xxhash64("at", "unit")).over(until(-1))
    after = moved.over(whole).bitwiseXOR(F.when(F.col("longer"), moved.over(until(1))).otherwise(moved.over(until(0))))
    return (units.withColumns({"left": F.xxhash64("key", "at", before, after), "size": F.count(F.lit(1)).over(whole)})
            .where(F.col("at") < F.col("size") - more).select(*LINE, "first", "longer", "left"))


def _after_any(lines: DataFrame, among: DataFrame) -> DataFrame:
    """Those of the shortened ``lines`` that have an earlier near copy ``among`` such lines."""
    least = among.groupBy("left").agg(F.min(F.when(~F.col("longer"), F.col("first"))).alias("own"), F.min("first").alias("any"))
    # Two longer lines that meet here may differ in two units each.
    earlier = F.when(F.col("longer"), F.col("own")).otherwise(F.col("any"))
    return lines.withColumnRenamed("first", "place").join(least, "left").where(earlier < F.col("place")).select(*LINE, F.col("place").alias("first"))


def repeated_lines(texts: DataFrame, least_chars: int, crowd: int = 64) -> DataFrame:
    """``(id, mark, gone)``: the numbers of the lines to remove from each of ``texts(id, mark, text)``.

    Of equal lines the first in the order of id, mark and line number stays,
    unless an earlier line is a near copy of it and of none before. Blank lines all stay, and
    lines under ``least_chars`` characters are compared for equality only.
    """
    lines = texts.select("id", "mark", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(r"\S"))
    named = lines.select("id", "mark", "at", F.xxhash64("line").alias("name"), F.hash("line").alias("check"), "line")
    place = F.struct("id", "mark", "at")
    firsts = written(named.groupBy(*LINE).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "lines")

    ways = named.where(F.char_length("line") >= least_chars).select(*LINE, "line", F.explode(_ways(F.col("line"))).alias("by_words"))
    units = ways.select(*LINE, "by_words", _units(F.col("line"), F.col("by_words")).alias("units"))
    halves = units.select(*LINE, "by_words", F.explode(_segments(F.col("units"), F.col("by_words"))).alias("s")).select(*LINE, "by_words", "s.*")
    # Written before the join, so that Spark can broadcast few keys and split very common ones over tasks.
    shared = written(halves.groupBy("key").agg(F.min("name").alias("low"), F.max("name").alias("high"), F.min("longer").alias("longer")).where("low < high and not longer").select("key"), "shared-segments")
    members = written(halves.join(shared, "key").distinct(), "segments")
    crowds = members.groupBy("key").agg((F.count(F.lit(1)) > crowd).alias("crowded"))

    # The lines' texts come from the documents where they stand first.
    wanted = members.select(*LINE).distinct().join(firsts, LINE).groupBy("first.id", "first.mark").agg(F.collect_set("first.at").alias("wanted"))
    found = (texts.join(wanted, ["id", "mark"]).select("id", "mark", "wanted", F.posexplode(F.split("text", "\n")).alias("at", "line")).where("array_contains(wanted, at)")
             .select(F.xxhash64("line").alias("name"), F.hash("line").alias("check"), place.alias("first"), "line").dropDuplicates(LINE))
    found = written(found, "line-texts")
    near = members.join(crowds, "key")

    calm = near.where("not crowded")
    own = calm.where("not longer").select("key", F.col("name").alias("a_name"), F.col("check").alias("a_check"))
    pairs = own.join(calm, "key").where("a_name < name or longer and a_name != name").select("a_name", "a_check", *LINE, "by_words").distinct()
    other = found.select(*[F.col(x).alias(f"a_{x}") for x in found.columns])
    linked = pairs.join(other, ["a_name", "a_check"]).join(found, LINE).where(_one_place(_units(F.col("a_line"), F.col("by_words")), _units(F.col("line"), F.col("by_words"))))
    later = F.col("a_first") > F.col("first")
    pick = lambda yes, x: F.when(yes, F.col(f"a_{x}")).otherwise(F.col(x))
    apart = written(linked.select(*[pick(later, x).alias(x) for x in (*LINE, "first")], pick(~later, "first").alias("by")), "near-lines")
    crowded = written(_shortened(near.where("crowded").join(found, LINE)), "crowded-lines")
    # A near copy of lines that are near copies themselves stays.
    copies = written(apart.select("first").union(_after_any(crowded, crowded).select("first")).distinct(), "near-copies")
    kept = apart.join(copies.withColumnRenamed("first", "by"), "by", "left_anti").select(*LINE)
    near_repeats = kept.union(_after_any(crowded, crowded.join(copies, "first", "left_anti")).select(*LINE)).distinct().withColumn("near", F.lit(True))
    told = written(firsts.join(near_repeats, LINE, "left").where("n > 1 or near"), "repeats")
    return (named.select("id", "mark", "at", *LINE).join(told, LINE).where(F.col("near") | (place != F.col("first")))
            .groupBy("id", "mark").agg(F.collect_set("at").alias("gone")))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_chars: int = 24, crowd: int = 64) -> DataFrame:
    """``docs`` with each repeated line left only where it first stands.

    Lines end at line feeds. Blank lines stay. Near copies count as
    repeated from ``least_chars`` characters on, shorter ones if they are equal. Other columns stay as they are, but for
    ``n_removed_lines``, which is added or replaced. Rows that lose all their
    lines have an empty text; null texts stay null. Repeated rows keep the same
    lines, since they are one document.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-1)), F.hash(F.col(id_column).isNull(), F.col(text_column))
    texts = docs.select(key[0].alias("id"), key[1].alias("mark"), F.col(text_column).alias("text"))
    gone = repeated_lines(texts, least_chars, crowd)
    lines = F.filter(F.transform(F.split(text_column, "\n"), lambda x, at: F.when(~F.array_contains("_gone", at), x)), lambda x: x.isNotNull())
    return (docs.withColumns({"_id": key[0], "_mark": key[1]}).join(gone.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), F.col("gone").alias("_gone")), ["_id", "_mark"], "left")
            .withColumn(text_column, F.when(F.col("_gone").isNull(), F.col(text_column)).otherwise(F.array_join(lines, "\n")))
            .withColumn("n_removed_lines", F.coalesce(F.size("_gone"), F.lit(0))).drop("_id", "_mark", "_gone"))
