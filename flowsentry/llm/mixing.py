"""Mix the sources of a corpus to target weights on a low-discrepancy schedule.

Every source's documents are shuffled, strung together and cut into equal
blocks of words.  The schedule has one slot per block to take: golden-ratio
points, mapped through the cumulative weights, say which source fills a slot,
so any stretch of the mix is close to the weights.  A source's slots are
ranked, and rank r takes its block r, starting over when the source runs out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.llm.store import read, stored
from flowsentry.llm.text_words import WORD_PATTERN

BLOCK_WORDS = 128
#: Small sources are cut into this many blocks at least, to come near their targets.
LEAST_BLOCKS = 16
#: Weights of the sources in code point order, null last, repeated as needed.
WEIGHTS = (3, 1, 2)
#: The mix has this many words per word of the corpus, and at most MOST_PASSES copies of a document.
MIX_SHARE, MOST_PASSES = 1.5, 2
_PERIOD = 1 << 31
_GOLDEN = 1327217885  # odd and closest to _PERIOD / golden ratio
_ROWS_PER_BUCKET = 20_000
_SLOTS_PER_CHUNK = 1 << 16


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, passes: int = MOST_PASSES) -> list[float]:
    """Words to take from each source: by weight, with what exceeds ``passes`` times a source shared by the rest."""
    weight = np.resize(np.array(weights, dtype=float), len(sizes))
    most = np.array(sizes, dtype=float) * passes
    out, open_ = np.zeros(len(sizes)), most > 0
    left = sum(sizes) * share
    while open_.any():
        part = np.where(open_, left * weight / weight[open_].sum(), 0)
        full = open_ & (part > most)
        if not full.any():
            out[open_] = part[open_]
            break
        out[full] = most[full]
        left -= most[full].sum()
        open_ &= ~full
    return out.tolist()


def _in_stream_order(docs: DataFrame, seed: int) -> DataFrame:
    """(row, doc_id, source, size, begin): where each document begins in its source's shuffled stream.

    Words before a document are those of the earlier hash buckets of its
    source and the earlier documents of its bucket, so no task holds a source.
    A column ``_row`` of ``docs`` numbers the rows; without it they get numbers here.
    """
    number = F.col("_row") if "_row" in docs.columns else F.monotonically_increasing_id()
    sized = stored(docs.select(number.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "sizes")
    buckets = max(1, sized.count() // _ROWS_PER_BUCKET)
    hashed = sized.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.pmod(F.shiftright("order", 20), F.lit(buckets)))
    totals = hashed.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    before = totals.withColumn("before", F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")).drop("held")
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "row")
    ranked = hashed.withColumn("through", F.sum("size").over(within))
    return (ranked.alias("d").join(before.alias("b"), F.expr("d.source <=> b.source and d.bucket = b.bucket"))
            .select("d.row", "d.doc_id", "d.source", "d.size", (F.col("b.before") + F.col("d.through") - F.col("d.size")).alias("begin")))


def _schedule(spark: SparkSession, slots: list[int]) -> DataFrame:
    """(slot, source_no, rank): which source fills each slot, ``slots[k]`` slots for source k."""
    total = sum(slots)
    cumulative = np.cumsum(slots) / max(total, 1)

    @F.pandas_udf("int")
    def source_of(slot: pd.Series) -> pd.Series:
        points = (slot.to_numpy() % _PERIOD + 1) * _GOLDEN % _PERIOD / _PERIOD
        return pd.Series(np.minimum(np.searchsorted(cumulative, points, side="right"), len(cumulative) - 1).astype(np.int32))

    drawn = spark.range(total).select(F.col("id").alias("slot"), F.expr(f"id div {_SLOTS_PER_CHUNK}").alias("chunk"), source_of("id").alias("source_no"))
    counts = stored(drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n")), "slot-counts")
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("n")).drop("n")
    place = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot"))
    ranked = (drawn.withColumn("place", place).join(before, ["source_no", "chunk"])
              .select("slot", "source_no", (F.col("before") + F.col("place") - 1).alias("rank")))
    # The points miss a source's number of slots by a few: the surplus is left out, what lacks is added at the end.
    recipe = spark.createDataFrame(list(enumerate(slots)), "source_no int, wanted long")
    lacking = (recipe.join(counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left")
               .where("coalesce(n, 0) < wanted").select(F.lit(total).cast("long").alias("slot"), "source_no", F.explode(F.expr("sequence(coalesce(n, 0), wanted - 1)")).alias("rank")))
    return ranked.join(recipe, "source_no").where("rank < wanted").select("slot", "source_no", "rank").union(lacking)


def mix_sources(docs: DataFrame, seed: int = 8) -> tuple[DataFrame, DataFrame]:
    """The mix and its documents.

    The first table has a row per piece of a document in the mix: slot, row,
    doc_id, source, pass, first_word, end_word (counted from 0).  The second
    has a row per input row: row, doc_id, source, size, source_size, target.
    Null and empty texts have no words and aren't taken.  A null source is a
    source of its own.  Rows that repeat a doc_id are mixed as documents of
    their own.  The driver holds one number per source, as a recipe does.
    """
    spark = docs.sparkSession
    placed = stored(_in_stream_order(docs, seed), "placed")
    sources = sorted(((r["source"], r["size"]) for r in placed.groupBy("source").agg(F.sum("size").alias("size")).collect()), key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in sources]
    wanted = targets(sizes)
    blocks = [max(-(-size // BLOCK_WORDS), min(size, LEAST_BLOCKS)) for size in sizes]
    slots = [round(want * n / size) if size else 0 for want, n, size in zip(wanted, blocks, sizes)]
    recipe = spark.createDataFrame([(k, s, size, n, want) for k, ((s, size), n, want) in enumerate(zip(sources, blocks, wanted))],
                                   "source_no int, source string, source_size long, blocks long, target double")
    documents = placed.alias("p").join(recipe.alias("r"), F.expr("p.source <=> r.source")).select("p.*", "source_no", "source_size", "blocks", "target")
    pieces = (documents.where("size > 0")
              .withColumn("block", F.explode(F.expr("sequence(((begin + 1) * blocks - 1) div source_size, ((begin + size) * blocks - 1) div source_size)")))
              .withColumn("first_word", F.expr("greatest(begin, block * source_size div blocks) - begin"))
              .withColumn("end_word", F.expr("least(begin + size, (block + 1) * source_size div blocks) - begin")))
    filled = (_schedule(spark, slots).join(recipe.select("source_no", "blocks"), "source_no")
              .select("slot", "source_no", F.expr("rank % blocks").alias("block"), F.expr("cast(rank div blocks as int)").alias("pass")))
    mix = pieces.join(filled, ["source_no", "block"]).select("slot", "row", "doc_id", "source", "pass", "first_word", "end_word")
    return mix, documents.select("row", "doc_id", "source", "size", "source_size", "target")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, one row per pass over a document, with the columns of ``docs``.

    A document that the mix takes in part keeps the taken words, joined by
    blanks.  Rows are told apart by number, so those without a doc_id and
    those that repeat one are mixed like all others.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    mix, sizes = mix_sources(numbered)
    taken = (mix.groupBy("row", "pass").agg(F.min("first_word").alias("_first"), F.max("end_word").alias("_end"))
             .join(sizes.select("row", F.col("size").alias("_size")), "row").select(F.col("row").alias("_row"), "_first", "_end", "_size"))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), F.col("_first").cast("int") + 1, (F.col("_end") - F.col("_first")).cast("int")), " ")
    out = numbered.join(taken, "_row").withColumn("text", F.when(F.col("_end") - F.col("_first") == F.col("_size"), F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    mix, documents = mix_sources(read(spark, folder, "documents"))
    taken = mix.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return documents.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
