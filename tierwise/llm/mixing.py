"""Mixing sources to target weights.

Every source gets a share of the word budget by its weight, up to ``most_epochs`` times its own
words; what a full source leaves is shared among the others by weight.  A source whose target
reaches whole epochs is taken that many times; the rest of the target is filled with
documents drawn without replacement, the likelier the better their quality: each
document draws an exponential key divided by its quality weight (Efraimidis and Spirakis), and the
smallest keys are taken until their words come nearest to the rest.

The draw is settled by one cut key for each source, found by a distributed running sum.
Applying the mix is then a comparison for each document: texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.operators.ranked import asc, running_rank
from tierwise.session import stage

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#$%&*!|<>{}[]^~=_@+/\\"


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    def blank(c: Column) -> Column:
        return ((F.ascii(c) == 32) | F.ascii(c).between(9, 13)).cast("int")

    outer = F.when(text == "", 1).otherwise(blank(text) + blank(F.substring(text, -1, 1)))
    return F.coalesce(F.size(F.split(text, WHITE_SPACE)) - outer, F.lit(0)).cast("long")


def plainness(text: Column) -> Column:
    """Quality weight of a text from 0.05 to 1: the share of its characters that are no symbols, squared."""
    share = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.coalesce(share * share, F.lit(0.05)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_epochs: float = 2) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size) with one row for each source.

    Sources in code point order, null last, weigh ``weights`` in turn.  The targets sum to ``share``
    of all sizes and none is above ``most_epochs`` times its source's size.
    """
    numbered = running_rank(sizes.withColumn("_last", F.col("source").isNull().cast("int"))
                            .withColumn("_name", F.coalesce("source", F.lit(""))),
                            [asc("_last"), asc("_name")], position="_at", running=None)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.col("_at") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = stage(numbered.select("source", "source_size", turn.alias("_w")), "source-weights")
    full = F.col("source_size") * F.lit(float(most_epochs))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:  # words for each unit of weight; grows until no further source is full
        before = level
        is_full = full <= F.col("_w") * F.lit(level)
        taken, weight = weighted.agg(F.sum(F.when(is_full, full).otherwise(0.0)),
                                     F.sum(F.when(is_full, 0.0).otherwise(F.col("_w")))).first()
        level = (share * total - taken) / weight if weight else before
    return weighted.withColumn("target", F.least(full, F.col("_w") * F.lit(level))).drop("_w")


def mix_sources(documents: DataFrame, size: Column | None = None, quality: Column | None = None,
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2,
                seed: int = 7) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` (both of its source) and ``copies``,
    how often the mix takes the document: from 0 to ``most_epochs``.

    Needs the columns doc_id, text (or ``size`` and ``quality`` given as columns) and source.  The
    draw depends only on ``seed``, doc_id, source and size, so reruns agree; rows equal in all of these are
    taken or left together.  Null and empty texts have size 0 and a null source is a source
    of its own.  The four columns replace documents' columns of these names.
    """
    size = word_count(F.col("text")) if size is None else size
    quality = plainness(F.col("text")) if quality is None else quality
    new = ["size", "source_size", "target", "copies"]
    kept = [c for c in documents.columns if c not in new]
    # A uniform number above 0 from a hash of the row; the hash itself settles equal keys.
    tie = F.xxhash64(F.lit(seed), "doc_id", "source", "_size")
    uniform = (F.shiftrightunsigned("_tie", 11).cast("double") + 1) / F.lit(float(1 << 53))
    # The documents' own columns travel in one, so that none can clash with a name used here.
    keyed = (documents.select(F.struct(*kept).alias("_row"), "doc_id", "source", size.alias("_size"), quality.alias("_quality"))
             .withColumn("_tie", tie)
             .withColumn("_key", -F.log(uniform) / F.greatest(F.col("_quality").cast("double"), F.lit(1e-9))))
    small = stage(keyed.select("source", "_size", "_key", "_tie"), "mix-keys")
    sizes = small.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = (source_targets(sizes, weights, share, most_epochs)
               .withColumn("epochs", F.least(F.floor(F.try_divide("target", "source_size")), F.lit(most_epochs)))
               .withColumn("epochs", F.coalesce("epochs", F.lit(0)).cast("int"))
               .withColumn("_group", F.xxhash64(F.col("source").isNull(), "source")))
    targets = stage(targets, "source-targets")

    drawn = running_rank(small.withColumn("_group", F.xxhash64(F.col("source").isNull(), "source")),
                         [asc("_key"), asc("_tie")], value="_size", partition_by=["_group"], running="_run")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    inside = (F.col("_run") - F.col("_size") / 2 <= rest) & (F.col("epochs") < most_epochs)
    cuts = (drawn.join(targets.select("_group", "target", "source_size", "epochs"), "_group")
            .filter(inside).groupBy("_group").agg(F.max(F.struct("_key", "_tie")).alias("_cut")))
    plan = stage(targets.join(cuts, "_group", "left").drop("_group").withColumnRenamed("source", "_source"), "mix-plan")

    picked = F.coalesce(F.struct("_key", "_tie") <= F.col("_cut"), F.lit(False)).cast("int")
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("_row.*", F.col("_size").alias("size"), "source_size", "target",
                    (F.col("epochs") + picked).alias("copies")))


def take_mix(documents: DataFrame) -> DataFrame:
    """The mixed documents themselves, each as often as the mix takes it, with their own columns."""
    mixed = mix_sources(documents)
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    own = documents.drop("size", "source_size", "target", "copies").columns
    return mixed.filter(F.col("copies") > 0).select(F.struct(*own).alias("row"), times.alias("copy")).select("row.*")
