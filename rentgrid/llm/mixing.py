"""Mix sources to target weights: nested hash thresholds found from histograms of token counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentgrid.session import cut_lineage

#: Weights of the sources in order of name, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most that any document is repeated.
MIX_SHARE = 1.5
MOST_COPIES = 2
#: Bits of the document hash settled by each histogram. Four of them tell all but equal rows apart.
BITS = 12
LEVELS = 4
#: Most sources whose plan (some 60 bytes each) is sent to every executor instead of shuffling texts.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line breaks; 0 for null."""
    blanks = "\t\n\x0b\x0c\r"
    parts = F.split(F.translate(text, blanks, " " * len(blanks)), " +")
    empty_ends = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0) + F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.coalesce(F.size(parts) - empty_ends, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, copies: float = MOST_COPIES) -> DataFrame:
    """``target`` words of each ``source`` from its ``source_size`` (one row per source).

    The sources, in order of name with null last, take the weights in turn and share ``share`` times
    all words. No target exceeds ``copies`` times its source; what a full source leaves is shared
    among the others by weight. So each target is the smaller of that limit and one common level
    times the weight, and the level follows from running sums over the sources by limit per weight.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    everything = Window.partitionBy(F.lit(0))
    place = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place)).withColumn("limit", copies * F.col("source_size").cast("double"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    spent = F.sum("limit").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit")
    left = F.sum("weight").over(everything) - (F.sum("weight").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight"))
    level = (share * F.sum("source_size").over(everything) - spent) / left
    rows = rows.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level))
    level = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))
    return rows.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _described(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> list[Column]:
    return [
        F.col(source_col).cast("string").alias("source"),
        F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - BITS * LEVELS).alias("hash"),
        word_count(F.col(text_col).cast("string")).alias("size"),
    ]


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan of their source and ``copies``, the times the mix takes each row."""
    small = plan.count() <= BROADCAST_SOURCES
    plan = plan.withColumnRenamed("source", "name")
    joined = rows.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("name")))
    copies = F.col("rounds") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    # Rows without words may lie below the threshold of a source that is already taken as often as allowed.
    return joined.withColumn("copies", F.least(copies, F.ceil(F.col("target") / F.nullif("source_size", F.lit(0)))).cast("int"))


def mixing_plan(rows: DataFrame, **options) -> DataFrame:
    """How to reach each source's target from its rows' ``size`` and ``hash``.

    Returns ``source``, ``source_size``, ``target``, ``rounds`` (times that all rows are taken) and
    ``threshold`` (rows with a smaller hash are taken once more). Histograms of words by hash bucket
    find the threshold; each next one looks only at the bucket in which the budget ends. The last
    bucket is taken if that comes nearer to the target.
    """
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **options)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(
        targets.withColumn("rounds", whole).select(
            "*", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("threshold")
        )
    )
    for level in range(LEVELS):
        width = 1 << BITS * (LEVELS - level - 1)
        # All words below the threshold are within budget; the bucket that starts there is opened.
        open_rows = rows.join(plan.select(F.col("source").alias("name"), "threshold"), F.col("source").eqNullSafe(F.col("name")))
        inside = (F.col("hash") >= F.col("threshold")) & (F.col("hash") < F.col("threshold") + (width << BITS))
        buckets = open_rows.filter(inside).groupBy("source", F.floor(F.col("hash") / width).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = buckets.withColumn("after", F.sum("words").over(upto)).select(F.col("source").alias("name"), "bucket", "words", "after")
        joined = plan.join(sums, F.col("source").eqNullSafe(F.col("name")), "left")
        over = F.col("after") > F.col("budget")
        found = joined.groupBy(*plan.columns).agg(
            F.min(F.when(over, F.struct("bucket", "words", "after"))).alias("edge"), F.max("bucket").alias("last"), F.max("after").alias("all")
        )
        # Without such a bucket the budget covers all of them.
        start = F.coalesce(F.col("edge.bucket") * width, (F.col("last") + 1) * width, F.col("threshold"))
        used = F.coalesce(F.col("edge.after") - F.col("edge.words"), F.col("all"), F.lit(0))
        rest = F.col("budget") - used
        if level == LEVELS - 1:
            start = start + F.when(F.col("edge.words") < 2 * rest, width).otherwise(0)
        kept = [c for c in plan.columns if c not in ("budget", "threshold")]
        plan = cut_lineage(found.select(*kept, rest.alias("budget"), start.cast("long").alias("threshold")))
    return plan.drop("budget")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """Words that the mix takes from every row.

    Returns ``id_col``, ``size``, ``source_size``, ``target`` and ``taken``. A source whose target is
    above its size gives all its rows once and repeats some. Which rows are taken (again) depends only
    on a hash of id and text. Null texts have no words, rows without a source are a source of their
    own, repeated rows go together, and other columns are ignored.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), *_described(docs, id_col, text_col, source_col)))
    taken = (F.col("size") * F.col("copies")).cast("long")
    return _with_plan(rows, mixing_plan(rows, **options)).select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; rows without words are taken with the rest."""
    described = _described(docs, id_col, text_col, source_col)
    plan = mixing_plan(cut_lineage(docs.select(*described)), **options)
    rows = _with_plan(docs.select(F.struct("*").alias("row"), *described), plan)
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
