"""Mixing the sources of a corpus in the proportions of given weights.

The mix is a row of slots that hold about equally many words.  The points of the van der
Corput sequence, one for each slot, spread evenly over the unit interval at any length;
cumulative targets cut that interval into one stretch for each source, so every part of
the mix, however short, holds the sources in about their proportions.  A source's n-th
slot takes the n-th of the equal blocks into which its shuffled documents are cut.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored

#: Words are longest runs of anything but white space of ASCII.
WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, group: str, order: str, span: int, amount: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``before``, the sum of ``amount`` over the rows of the same group that come earlier, and ``place``.

    ``place`` tells rows apart that are equal in ``group`` and ``order``.

    ``order`` holds longs spread about evenly over 0 to ``span`` - 1.  That range is cut into about as
    many buckets as each bucket has rows, so a group of any size is summed by many tasks:
    first whole buckets, then the rows within each.
    """
    width = max(1, -(-span // (isqrt(rows.count()) + 1)))
    rows = rows.withColumn("_bucket", F.expr(f"{order} div {width}"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(group, "_bucket").agg(F.sum(amount).alias("_sum"))
            .select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    within = Window.partitionBy(group, "_bucket").orderBy(order, *ties)
    total = F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", F.coalesce(total, F.lit(0))).withColumn("place", F.row_number().over(within)).join(sums, [group, "_bucket"])
            .withColumn("before", F.col("_base") + F.col("_within")).drop("_bucket", "_base", "_within"))


def weighted_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: its part, by weight, of ``share`` times all sizes.

    A target stops at ``most`` times its source's size; what lies above is dealt again by
    weight until no target is above.
    """
    top = F.lit(float(most)) * F.col("source_size")
    total = float(share) * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:
        # sources once full stay full, as the others only get more
        fixed, weight, n = sources.agg(F.sum(F.when(full, top)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if not weight:
            break
        level = max(0.0, total - float(fixed or 0)) / float(weight)
        full = F.col("weight") * F.lit(level) >= top
        if sources.agg(F.count_if(full)).first()[0] == n:
            break
    return sources.withColumn("target", F.when(full, top).otherwise(F.col("weight") * F.lit(level)))


def _reversed_bits(number: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long") if bits else number


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 4096,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix: which words of which document each slot takes.

    The sources, by code point and null last, weigh ``weights``, repeated as often as
    needed.  Together they get ``share`` times the words of all documents; a source gets at
    most ``most`` times its own and then starts again with its first documents.  Every source
    gets its target to the word, in slots of about ``block_words`` words.

    Columns: id_col, source_col, ``row`` (a number for each document of the table, repeated
    rows included), ``size`` (its words), ``source_size``, ``target``, ``slot`` (from 0), ``begin`` and ``words``
    (the part of the document, in words).  Documents that the mix leaves out, like those
    without words, have one row with a null slot and 0 words.  The order is a hash
    of id and text, so reruns agree.  Null texts count as empty; other columns are ignored.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(id_col, text_col).bitwiseAND(F.lit(2**62 - 1)).alias("at")), "document-sizes")
    named = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # one row for each source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = weighted_targets(named.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight), share, most)
    # a target counts in whole words
    sources = sources.withColumn("wanted", F.least(F.round("target"), F.floor(F.lit(float(most)) * F.col("source_size"))).cast("long"))
    total = sources.agg(F.sum("wanted")).first()[0] or 0
    bits = max(0, -(-total // block_words) - 1).bit_length()
    points = 1 << bits
    end = F.sum("wanted").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0))
    point = [F.ceil(c * F.lit(points / max(1, total))).cast("long") for c in (F.col("end") - F.col("wanted"), F.col("end"))]
    # a source too small for a point of its own shares the next one
    first = F.least(point[0], F.lit(points - 1))
    sources = stored(sources.withColumn("end", end).withColumn("first", first).withColumn("slots", F.when(F.col("wanted") > 0, F.greatest(F.least(point[1], F.lit(points)) - first, F.lit(1))).otherwise(0)), "sources")

    step = 1 << 16
    slots = (sources.where("slots > 0").select("number", "first", "slots", F.explode(F.expr(f"sequence(0L, (slots - 1) div {step})")).alias("part")).repartition("number", "part")
             .select("number", F.explode(F.expr(f"sequence(first + part * {step}, first + least(slots, (part + 1) * {step}) - 1)")).alias("point"))
             .select("number", _reversed_bits(F.col("point"), bits).alias("slot"), F.lit(1).alias("one")))
    slots = running_total(slots, "number", "slot", points, "one").select("number", F.col("before").alias("block"), "slot")

    own = sizes.join(sources.drop("end", "first", "weight"), sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    placed = running_total(own, "number", "at", 2**62, "size", ("id", "size"))
    # blocks hold ``least`` words, the first ``longer`` of them one more
    placed = (placed.withColumn("row", F.struct("number", "at", "place"))
              .withColumn("least", F.expr("if(slots > 0, wanted div slots, 0)")).withColumn("longer", F.expr("if(slots > 0, wanted % slots, 0)")))
    passes = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, -int(-most // 1) - 1)).cast("long")))
    begins = "block * least + least(block, longer)"
    block_of = "if({0} < longer * (least + 1), {0} div (least + 1), longer + ({0} - longer * (least + 1)) div least)"
    parts = (placed.select("*", passes.alias("pass")).withColumn("from", F.expr("before + pass * source_size")).withColumn("to", F.expr("least(from + size, wanted)"))
             .withColumn("blocks", F.expr(f"if(from < to, sequence({block_of.format('from')}, {block_of.format('(to - 1)')}), if(pass = 0, array(-1L), array()))"))
             .select("*", F.explode("blocks").alias("block")))
    found = parts.join(slots, ["number", "block"], "left")
    a, b = F.expr(f"greatest(from, {begins})"), F.expr(f"least(to, {begins} + least + if(block < longer, 1, 0))")
    return found.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "row", "size", "source_size", "target", "slot",
                        F.when(F.col("slot").isNotNull(), a - F.col("from")).alias("begin"), F.when(F.col("slot").isNotNull(), b - a).otherwise(0).alias("words"))


def words_taken(mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id_col, size, source_size, target, taken): the words that a mix takes of each document, repeats counted."""
    return (mix.groupBy("row", id_col, "size", "source_size", "target").agg(F.sum("words").alias("taken"))
            .select(id_col, "size", "source_size", "target", "taken"))
