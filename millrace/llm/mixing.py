"""Mixes sources to target weights in fixed-size blocks, using Sainte-Lague apportionment.

Each source's documents are arranged in seeded random order on a ring (a circular sequence of
words), which is split into blocks. Each shard gets a whole number of blocks from each source.
Shards read consecutive blocks from a seeded starting block, so no word is repeated until every
word of its source has been used.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.apportionment import (
    allocate_capped_shares,
    apportion_sainte_lague,
    integer_divide,
)
from millrace.llm.keys import document_key, pack_rows, text_or_empty
from millrace.llm.words import WORD_PATTERN
from millrace.operators.frames import get_shuffle_partitions
from millrace.operators.joins import Lookup, skew_aware_join
from millrace.operators.ordering import with_global_row_number
from millrace.sources.workspace import materialize

Weights = Mapping[str | None, float] | Callable[[Column], Column]

_MIN_BLOCKS_PER_TARGET = 200


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a mix. All sizes are in words.

    The mix is ``share`` times the size of the corpus and uses each word at most ``max_epochs``
    times. The block size is ``max_block_words``, reduced if the smallest target could otherwise be
    missed by more than about 0.5%.
    """

    share: float = 1.0
    max_epochs: int = 3
    max_block_words: int = 1024
    shard_words: int = 2**20
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document word ranges to shards.

    ``documents`` has one row per input row: ``key``, ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken`` (words sampled, including repeats). ``quotas`` has the
    number of ``blocks`` per ``source`` and ``shard``. ``pieces`` lists the word ranges in each
    ``shard``: ``n_words`` words of ``doc_id``, starting at ``first_word``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Assign document word ranges to shards without shuffling any text.

    ``weights`` is either a mapping from source to weight (default 0) or a function that builds a
    weight column from a struct of the source's ``name``, ``size`` and ``place`` (its zero-based
    index in code point order, nulls last). Null is a valid source, and the number of sources is
    unbounded. Null and empty texts are never sampled, and duplicate rows count as separate
    documents. The plan is deterministic for given rows and seed, regardless of row order or
    partitioning.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(docs.select(document_key("text", "source"), "source", size))
    targets = _compute_source_targets(doc_sizes, weights, config)
    block_words, n_blocks = _compute_block_layout(targets, config.max_block_words)
    blocks_per_shard = max(config.shard_words // block_words, 1)
    allocation = apportion_sainte_lague(
        targets.withColumnRenamed("target", "votes"), n_blocks, blocks_per_shard
    )
    quotas = materialize(allocation.withColumnRenamed("seats", "blocks"))

    source_blocks = quotas.groupBy("party").agg(F.sum("blocks").alias("blocks"))
    allocated_words = F.zeroifnull("blocks") * block_words
    n_shards = max(n_blocks // blocks_per_shard, 1)
    ring_blocks = F.greatest(
        integer_divide(F.col("source_size"), F.lit(block_words)), F.lit(1)
    )
    layout = {
        "allotted": F.least(allocated_words, config.max_epochs * F.col("source_size")),
        "bin_words": F.greatest(
            integer_divide(allocated_words, F.lit(n_shards)), F.lit(block_words)
        ),
        "origin": F.pmod(F.xxhash64(F.lit(config.seed), "source"), ring_blocks)
        * block_words,
    }
    sources = materialize(
        targets.join(source_blocks, "party", "left").withColumns(layout).drop("blocks")
    )
    source_lookup = Lookup.measure(sources, ["party"])
    doc_offsets = source_lookup.join(
        materialize(_assign_ring_offsets(doc_sizes, sources, config.seed))
    )
    quotas = source_lookup.join(quotas)
    pieces = _pieces(doc_offsets, quotas, block_words, config.max_epochs)
    sampled_words = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_words, "row", "left").withColumn(
        "taken", F.zeroifnull("taken")
    )
    return MixPlan(
        documents.select(
            "key", "key.doc_id", "source", "size", "source_size", "target", "taken"
        ),
        quotas.select("shard", "source", "blocks"),
        pieces.drop("row"),
        block_words,
    )


def mix_documents(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix as whole documents, emitting each row unchanged once per time it is sampled.

    The plan samples at most two documents per source partially. Their copy counts are rounded to
    the nearest integer.
    """
    copy_counts = (
        plan_mix(docs, weights, config)
        .documents.filter(F.col("taken") > 0)
        .groupBy("key")
        .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    )
    joined = (
        pack_rows(docs, "text", "source")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    return joined.select(
        "row", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` and numeric id (``party``)."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        with_global_row_number(totals, [F.asc_nulls_last("source")], "party")
    )
    name = F.col("source")
    size = F.col("source_size")
    index = F.col("party") - 1
    if callable(weights):
        weight = weights(
            F.struct(name.alias("name"), size.alias("size"), index.alias("place"))
        )
    else:
        keys = F.array(*(_source_key(F.lit(source)) for source in weights)).cast(
            "array<string>"
        )
        values = F.lit([float(value) for value in weights.values()]).cast(
            "array<double>"
        )
        weight = F.try_element_at(F.map_from_arrays(keys, values), _source_key(name))
    word_budget = config.share * (sources.agg(F.sum(size)).first()[0] or 0)
    target = allocate_capped_shares(
        sources, word_budget, weight, config.max_epochs * size
    )
    return sources.withColumn("target", target)


def _compute_block_layout(targets: DataFrame, max_block_words: int) -> tuple[int, int]:
    """Return the block size in words and the total number of blocks in the mix."""
    target = F.col("target")
    decimal_target = target.cast("decimal(28, 6)")
    min_target, total_words = (
        targets.filter(target > 0).agg(F.min(target), F.sum(decimal_target)).first()
    )
    block_words = int(
        min(max((min_target or math.inf) / _MIN_BLOCKS_PER_TARGET, 1), max_block_words)
    )
    return block_words, round((total_words or 0) / block_words)


def _source_key(source: Column) -> Column:
    """Build a non-null string key that distinguishes a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _assign_ring_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign each document its ``start`` word offset on its source's ring.

    Uses a two-level prefix sum so that no task processes a whole source. The seeded order is split
    into hash ranges (``arc``), word counts are summed within each range, and only the range totals
    are summed per source.
    """
    range_bits = (4 * get_shuffle_partitions(doc_sizes.sparkSession)).bit_length()
    join_key = _source_key(F.col("source")).alias("name")
    hashed_docs = (
        skew_aware_join(
            doc_sizes.select("key", "size", join_key),
            sources.select(join_key, "party"),
            ["name"],
        )
        .select("key", "party", "size", F.xxhash64(F.lit(seed), "key").alias("draw"))
        .withColumn("arc", F.shiftright("draw", 64 - range_bits))
    )

    def sum_preceding(window: Window) -> Column:
        return F.zeroifnull(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    range_totals = hashed_docs.groupBy("party", "arc").agg(F.sum("size").alias("size"))
    range_start = sum_preceding(Window.partitionBy("party").orderBy("arc")).alias(
        "arc_start"
    )
    start = F.col("arc_start") + sum_preceding(
        Window.partitionBy("party", "arc").orderBy("draw", "key")
    )
    return (
        hashed_docs.join(
            range_totals.select("party", "arc", range_start), ["party", "arc"]
        )
        .select("key", "party", "size", start.alias("start"))
        .withColumn("row", F.monotonically_increasing_id())
    )


def _pieces(
    doc_offsets: DataFrame, quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Intersect shard word ranges with each epoch's document ranges using a binned range join."""
    source_size = F.col("source_size")
    size = F.col("size")
    doc_start = F.col("start") + F.col("lap") * source_size - F.col("origin")
    doc_ranges = doc_offsets.withColumn(
        "lap", F.explode(F.sequence(F.lit(0), F.lit(max_epochs)))
    )
    doc_ranges = _split_intervals_by_bin(
        doc_ranges.withColumn("first", doc_start),
        F.greatest("first", F.lit(0)),
        F.least(F.col("first") + size, "allotted"),
    ).select("party", "bin", "row", "key.doc_id", "first", "low", "high")
    offset = F.col("used")
    shard_ranges = _split_intervals_by_bin(
        quotas, offset * block_words, (offset + F.col("blocks")) * block_words
    ).select(
        "party", "bin", "shard", F.col("low").alias("from"), F.col("high").alias("to")
    )
    low = F.greatest("low", "from")
    high = F.least("high", "to")
    return (
        doc_ranges.join(shard_ranges.hint("merge"), ["party", "bin"])
        .filter(low < high)
        .groupBy("shard", "row", "doc_id", "first")
        .agg(
            F.min(low - F.col("first")).alias("first_word"),
            F.sum(high - low).alias("n_words"),
        )
        .drop("first")
    )


def _split_intervals_by_bin(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Split each interval into one row per ``bin`` it overlaps, bounded by ``low`` and ``high``."""
    width, bin_id = F.col("bin_words"), F.col("bin")
    bin_ids = F.sequence(integer_divide(start, width), integer_divide(end - 1, width))
    bounds = {
        "low": F.greatest(start, bin_id * width),
        "high": F.least(end, (bin_id + 1) * width),
    }
    return (
        df.filter(start < end).withColumn("bin", F.explode(bin_ids)).withColumns(bounds)
    )
