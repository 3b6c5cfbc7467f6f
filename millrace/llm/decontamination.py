"""Find documents that contain benchmark passages, including reformatted or lightly edited ones."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, sizes_to_offsets
from millrace.llm.keys import document_key, pack_rows, unpack_rows
from millrace.llm.qgrams import PassageIndex, build_alphanumeric_table, normalise
from millrace.operators.frames import prevent_filter_pushdown, union_all
from millrace.sources.workspace import materialize

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = "struct<item_id: long, passages: int, edits: int>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("passages", pa.int32()), ("edits", pa.int32())]
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for leak detection. Lengths are in characters, ignoring case and punctuation.

    Every substring of ``passage_chars`` characters in an item is a passage. An item shorter than
    two passages also counts as a passage in full, since its edits could affect all those substrings
    at once. Any ``quote_words`` consecutive words count even if shorter, but must match exactly.

    Items shorter than ``min_chars`` would match by chance, so they are skipped and their count is
    logged as a warning. ``q`` and ``min_shared_grams`` tune the q-gram filter and do not affect the
    result. The benchmark is broadcast in blocks about ``block_passages`` passages long, with one
    corpus scan per block.
    """

    passage_chars: int = 64
    min_chars: int = 24
    max_edit_rate: float = 0.1
    q: int = 7
    min_shared_grams: int = 16
    block_passages: int = 40_000
    quote_words: int = 13

    def edit_budget(self, length: int) -> int:
        """Return the edits allowed in a passage: ``max_edit_rate * length``, rounded down."""
        return int(self.max_edit_rate * length)

    def gram_length(self, passages: np.ndarray) -> int:
        """Return the largest gram length, up to ``q``, at which edits leave enough grams intact.

        Each passage needs ``min_shared_grams``, or one per five characters if that is fewer.
        """
        _, lengths, budgets = passages.T
        min_grams = np.clip(lengths // 5, 1, self.min_shared_grams)
        return int(
            np.clip(((lengths + 1 - min_grams) // (budgets + 1)).min(), 1, self.q)
        )

    def passages(self, item: str) -> np.ndarray:
        """Return the passages of a normalised item as rows of offset, length and edit budget."""
        length = min(len(item), self.passage_chars)
        budget = self.edit_budget(length)
        rows = [(offset, length, budget) for offset in range(len(item) - length + 1)]
        if length < len(item) < 2 * length:
            rows.append((0, len(item), self.edit_budget(len(item))))
        starts = sizes_to_offsets(
            np.array([len(word) + 1 for word in f"{item} ".split(" ")])
        )
        quotes = (
            (start, end - 1 - start)
            for start, end in zip(starts, starts[self.quote_words :])
        )
        rows += [
            (start, size, 0)
            for start, size in quotes
            if self.min_chars <= size < length
        ]
        return np.array(rows, np.int32)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``leaks``: the items with a passage found anywhere in the text within its edit budget.

    ``benchmark`` has ``item_id`` and ``text``. Each leak has the ``item_id``, the number of matched
    ``passages`` and the minimum ``edits`` among them; leaks are sorted by item. Null and empty
    texts on either side never match, and duplicate items count once. Document text is not shuffled
    unless the caller keeps it in the result.
    """
    leaks = (
        _find_matches(docs, benchmark, config)
        .groupBy("key", "item_id")
        .agg(F.sum("passages").alias("passages"), F.min("edits").alias("edits"))
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("item_id", "passages", "edits"))
            ).alias("leaks")
        )
    )
    joined = pack_rows(docs, "text").join(leaks, "key", "left")
    return unpack_rows(joined, {"leaks": F.coalesce("leaks", F.array())})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows for which ``find_leaks`` reports a leak, leaving the columns unchanged."""
    contaminated_keys = _find_matches(docs, benchmark, config).select("key").distinct()
    return (
        pack_rows(docs, "text")
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return ``key``, ``item_id``, ``passages`` and ``edits`` for each document-item match."""
    item_length = F.length("item")
    is_searchable = item_length >= max(config.min_chars, 1)
    all_items = materialize(_prepare_benchmark_items(benchmark))
    aggregates = F.zeroifnull(F.sum(F.when(is_searchable, item_length))), F.count_if(
        ~is_searchable
    )
    total_chars, num_skipped = all_items.agg(*aggregates).first()
    if num_skipped:
        logger.warning(
            "skipped %d benchmark items below %d characters",
            num_skipped,
            config.min_chars,
        )
    items = all_items.filter(is_searchable)
    num_blocks = math.ceil(total_chars / (config.block_passages * config.passage_chars))
    match_dfs = [
        docs.limit(0).select(
            document_key("text"), F.array(F.lit(None).cast(_MATCH_SCHEMA))
        )
    ]
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "item"), num_blocks) == block_id
        ).toArrow()
        if len(block):
            match_dfs.append(materialize(_scan(docs, block, config)))
    deduplicated = union_all(df.toDF("key", "matches").distinct() for df in match_dfs)
    return deduplicated.select("key", F.inline("matches"))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    def normalise_items(items: pa.Array) -> pa.Array:
        is_alphanumeric = build_alphanumeric_table()
        encoded_items = (
            normalise(item, is_alphanumeric).tobytes() for item in items.to_pylist()
        )
        return pa.array(
            [item.decode("utf-32-le") for item in encoded_items], pa.string()
        )

    item = map_texts(normalise_items, "string", F.col("text"))
    return benchmark.select(
        F.col("item_id").cast("long"), item.alias("item")
    ).distinct()


def _build_passage_indexes(
    block: pa.Table, config: LeakSearchConfig
) -> Iterator[tuple[PassageIndex, tuple]]:
    """Yield a passage index and its item ids for each gram length.

    Short items are indexed separately because their low shared-gram threshold would weaken the
    filter for the other items.
    """
    groups = defaultdict(list)
    for item_id, item in zip(block["item_id"].to_pylist(), block["item"].to_pylist()):
        item_passages = config.passages(item)
        is_short = len(item) < config.passage_chars
        groups[config.gram_length(item_passages), is_short].append(
            (item_id, item, item_passages)
        )
    for (q, _), group in groups.items():
        item_ids, items, passages = zip(*group)
        item_indices = np.repeat(
            np.arange(len(items), dtype=np.int32),
            [len(item_passages) for item_passages in passages],
        )
        offsets, lengths, budgets = np.concatenate(passages).T
        yield PassageIndex(
            items, budgets, q, np.column_stack([item_indices, offsets, lengths])
        ), item_ids


def _scan(docs: DataFrame, block: pa.Table, config: LeakSearchConfig) -> DataFrame:
    indexes = list(_build_passage_indexes(block, config))
    is_alphanumeric = build_alphanumeric_table()

    def match_text(text: str) -> list[tuple[int | None, int, int]]:
        normalised = normalise(text, is_alphanumeric)
        edits_by_item = defaultdict(list)
        for index, item_ids in indexes:
            for passage_id, edits in index.search(normalised).items():
                edits_by_item[item_ids[index.owners[passage_id]]].append(edits)
        return [
            (item_id, len(edits), min(edits))
            for item_id, edits in edits_by_item.items()
        ]

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [match_text(text) for text in texts.to_pylist()], _MATCHES_ARROW_TYPE
        )

    matches = map_texts(match_batch, f"array<{_MATCH_SCHEMA}>", F.col("text")).alias(
        "matches"
    )
    return prevent_filter_pushdown(docs.select(document_key("text"), matches)).filter(
        F.size("matches") > 0
    )
