"""Removes boilerplate, the lines that many different sites carry, with SQL functions only."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.keys import (
    document_key,
    group_size,
    pack_rows,
    salted_join,
    unpack_rows,
)
from millrace.llm.lines import split_lines, find_positions_to_remove, remove_lines
from millrace.sources.workspace import materialize

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame, min_sites: int = 10, site: str = "source", sketch_bits: int = 12
) -> DataFrame:
    """Cut from ``text`` every line that ``min_sites`` or more sites have, and add ``n_removed``.

    Sites are counted with a HyperLogLog sketch per line, which has a bounded size and merges before
    the shuffle however common the line is. Lines whose estimate is too close to the threshold to
    be trusted are counted again exactly. The texts themselves are shuffled once.

    Lines are compared without the white space around them, and blank lines stay. All rows without
    a site count as one site. A null text stays null, and a text of nothing but boilerplate becomes
    empty. So does an article that enough sites copied: remove near duplicates first to keep one.
    """
    hashed = materialize(
        docs.select(
            document_key("text"),
            F.xxhash64(site).alias("site"),
            F.transform(split_lines(F.col("text")), _line_hash).alias("lines"),
        )
    )
    lines = hashed.select(
        "key", "site", F.posexplode("lines").alias("position", "line")
    )
    lines = lines.filter(F.col("line").isNotNull())
    removals = find_positions_to_remove(
        lines, find_cross_site_lines(lines, min_sites, sketch_bits)
    )
    results = {
        "text": remove_lines(F.col("row.text"), F.col("removed")),
        "n_removed": F.zeroifnull(F.array_size("removed")).cast("long"),
    }
    return unpack_rows(pack_rows(docs, "text").join(removals, "key", "left"), results)


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Each ``line`` that occurs on at least ``min_sites`` sites, with its number of rows."""
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    suspects = materialize(
        lines.groupBy("line")
        .agg(estimate.alias("sites"), group_size())
        .filter(F.col("sites") >= min_sites - margin)
    )
    certain = F.col("sites") > min_sites + margin
    recounted = (
        salted_join(lines, suspects.filter(~certain).drop("sites"), "line", "key")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), group_size())
        .filter(F.col("sites") >= min_sites)
    )
    return materialize(suspects.filter(certain).unionByName(recounted).drop("sites"))


def _line_hash(line: Column) -> Column:
    bare = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(bare != "", F.xxhash64(bare))
