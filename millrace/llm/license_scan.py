"""Finds licence notices with an exact set-containment join, with SQL functions only.

Texts are cut into overlapping blocks. A block and a template are each the set of their tokens,
which are pairs of adjacent words, so that scattered words do not make a notice. The join follows
PPJoin (Xiao et al., 2008): with tokens ordered from rare to common over the whole corpus, its
prefix, length and positional filters discard most pairs and never one that meets the threshold.
"""

import math
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import chunk_array, indices, let
from millrace.llm.keys import text_or_empty
from millrace.llm.license_texts import PHRASES, TEMPLATES
from millrace.operators.frames import prevent_filter_pushdown, create_literal_df
from millrace.sources.workspace import materialize

# A word is a run of digits, ASCII letters and characters beyond ASCII. The separators are listed
# one by one: Java looks those up in a table, whereas it tries ranges in turn, which is far slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

LabelledTexts = Sequence[tuple[str, str]]

_PREFIX_SCHEMA = (
    "token int, template_place int, label string, template array<int>, needed int"
)


def find_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_containment: float = 0.8,
    block_step: int = 64,
) -> DataFrame:
    """One row for each row of ``docs``, with ``doc_id``, ``n_words`` and what was found.

    ``mentions`` lists each place where a phrase stands word for word (``word``, ``label``).
    ``notices`` lists each block that holds at least ``min_containment`` of a template's tokens
    (``word``, ``label``, ``containment``). Both are sorted, and words count from 0. A block starts
    every ``block_step`` words and is twice as long, so a notice of up to ``block_step`` words lies
    whole in one. A null or empty text has no words and empty lists.

    The texts are read once and never shuffled. Only the templates are broadcast.
    """
    token_sets = [
        (label, _template_tokens(text, block_step)) for label, text in templates
    ]
    vocabulary = sorted(set().union(*(tokens for _, tokens in token_sets)))
    openers = [
        _tokenize(text)[0] for text in (*vocabulary, *(phrase for _, phrase in phrases))
    ]
    as_written = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    split = prevent_filter_pushdown(docs.select("doc_id", as_written.alias("words")))
    words, starts = F.col("words"), F.col("starts")
    scanned = materialize(
        split.withColumn(
            "starts", _candidate_starts_by_step(words, openers, block_step)
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            _find_mentions(words, F.flatten(starts), phrases).alias("mentions"),
            _tokens_by_step(words, starts, vocabulary).alias("steps"),
        )
    )
    order = _sort_tokens_by_frequency(scanned, vocabulary)
    prefixes = create_literal_df(
        docs.sparkSession,
        _build_template_prefixes(token_sets, order, min_containment),
        _PREFIX_SCHEMA,
    )
    least_needed = min(
        _min_overlap(len(tokens), min_containment) for _, tokens in token_sets
    )
    notice = F.struct(
        (F.col("step") * block_step).alias("word"), "label", "containment"
    )
    notices = (
        _containment_join(
            _build_candidate_blocks(scanned, order, least_needed),
            prefixes,
            least_needed,
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _template_tokens(text: str, block_step: int) -> set[str]:
    words = _tokenize(text)
    if not 2 <= len(words) <= block_step:
        raise ValueError(f"a template needs 2 to {block_step} words: {text!r}")
    return {" ".join(pair) for pair in pairwise(words)}


def _min_overlap(size: int, min_containment: float) -> int:
    return math.ceil(Fraction(str(min_containment)) * size)


def _may_match_any(word: Column, choices: Iterable[str]) -> Column:
    """A quick first test. It is too generous, since ``lower`` also folds letters beyond ASCII."""
    return F.lower(word).isin(
        [F.lower(F.lit(choice)) for choice in sorted(set(choices))]
    )


def _phrase_at(words: Column, start: Column, length: int) -> Column:
    """Up to ``length`` words from ``start`` on, joined by spaces and with small ASCII letters."""
    joined = F.concat_ws(
        " ", *(F.get(words, start + offset) for offset in range(length))
    )
    return F.translate(joined, ascii_uppercase, ascii_lowercase)


def _candidate_starts_by_step(
    words: Column, openers: list[str], block_step: int
) -> Column:
    """The places in each step where one of the ``openers`` may stand. No match starts elsewhere."""
    return F.transform(
        chunk_array(indices(F.size(words)), block_step),
        lambda step: F.filter(
            step, lambda at: _may_match_any(F.get(words, at), openers)
        ),
    )


def _find_mentions(words: Column, starts: Column, phrases: LabelledTexts) -> Column:
    wordings = [(label, _tokenize(phrase)) for label, phrase in phrases]
    openers = [wording[0] for _, wording in wordings]
    opened = F.filter(
        starts, lambda start: _may_match_any(F.get(words, start), openers)
    )

    def mentions_at(start: Column) -> Column:
        def mention(label: str, wording: list[str]) -> Column:
            found = F.struct(
                start.cast("long").alias("word"), F.lit(label).alias("label")
            )
            return F.when(
                _phrase_at(words, start, len(wording)) == " ".join(wording), found
            )

        return F.array_compact(F.array(*(mention(*wording) for wording in wordings)))

    return F.sort_array(F.flatten(F.transform(opened, mentions_at)))


def _tokens_by_step(words: Column, starts: Column, vocabulary: list[str]) -> Column:
    """The tokens that start in each step of a text. Those in no template cannot add to a match."""
    closers = [_tokenize(token)[1] for token in vocabulary]

    def pair_at(start: Column) -> Column:
        return F.when(
            _may_match_any(F.get(words, start + 1), closers),
            _phrase_at(words, start, 2),
        )

    def tokens(step: Column) -> Column:
        return F.filter(F.transform(step, pair_at), lambda pair: pair.isin(vocabulary))

    return F.transform(starts, tokens)


def _sort_tokens_by_frequency(scanned: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' tokens by their frequency in all texts. One row per token is collected."""
    tokens = scanned.select(F.explode(F.flatten("steps")).alias("token"))
    counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: counts.get(token, 0))


def _build_template_prefixes(
    token_sets: Sequence[tuple[str, set[str]]], order: list[str], min_containment: float
) -> list[tuple]:
    """A row for each of a template's rarest tokens, of which every match must have one."""
    ranks = {token: rank for rank, token in enumerate(order, start=1)}
    rows = []
    for label, tokens in token_sets:
        ranked = sorted(ranks[token] for token in tokens)
        needed = _min_overlap(len(ranked), min_containment)
        prefix = ranked[: len(ranked) - needed + 1]
        rows += [
            (token, place, label, ranked, needed) for place, token in enumerate(prefix)
        ]
    return rows


def _build_candidate_blocks(
    scanned: DataFrame, order: list[str], least_needed: int
) -> DataFrame:
    """Each block that is large enough to match anything, as the sorted ranks of its tokens."""

    def with_next(tokens: Column, step: Column) -> Column:
        return F.array_union(tokens, F.coalesce(F.get("steps", step + 1), F.array()))

    def ranked(tokens: Column) -> Column:
        ranks = F.transform(
            tokens, lambda token: F.array_position(F.lit(order), token).cast("int")
        )
        return F.when(F.size(tokens) >= least_needed, F.sort_array(ranks))

    blocks = F.transform(
        "steps", lambda tokens, step: let(with_next(tokens, step), ranked)
    )
    return (
        scanned.select("row", F.posexplode(blocks).alias("step", "block"))
        .filter(F.col("block").isNotNull())
        .withColumn("step", F.col("step").cast("long"))
    )


def _containment_join(
    blocks: DataFrame, prefixes: DataFrame, least_needed: int
) -> DataFrame:
    block_size = F.size("block")
    template_size = F.size("template")
    needed = F.col("needed")
    prefix = F.slice("block", 1, block_size - least_needed + 1)
    probes = blocks.select("*", F.posexplode(prefix).alias("block_place", "token"))
    still_possible = F.least(
        block_size - F.col("block_place"), template_size - F.col("template_place")
    )
    shared = F.array_intersect("block", "template")
    # A pair may meet on several tokens. It is reported only at the rarest that it shares.
    verified = (F.array_min(shared) == F.col("token")) & (F.size(shared) >= needed)
    return (
        probes.join(F.broadcast(prefixes), "token")
        .filter((block_size >= needed) & (still_possible >= needed) & verified)
        .select(
            "row",
            "step",
            "label",
            (F.size(shared) / template_size).alias("containment"),
        )
    )
