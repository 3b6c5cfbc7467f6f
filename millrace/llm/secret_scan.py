"""Detect credentials in text with regex rules and randomness tests, using only SQL functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import find_all, let
from millrace.llm.keys import text_or_empty
from millrace.llm.randomness import (
    run_randomness_tests,
    benjamini_hochberg_cutoff,
    infer_encoding,
    written_text_p_value,
)

RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule whose capture ``group`` must match at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.05,
    bias_per_character: float = 1.0,
) -> DataFrame:
    """Add a ``secrets`` column of spans found in the full text, sorted by start, then rule order.

    Each span has a ``start``, an exclusive ``end`` (zero-based code point offsets) and a ``kind``.
    Spans of different kinds may overlap. In addition to the rules, every token of at least
    ``min_token_length`` base64 characters is tested for randomness under its inferred encoding.
    Tokens too random to be written text, at the per-document ``false_discovery_rate``, get the
    kind ``random`` along with an ``encoding`` and a ``p_value``.

    Null or empty text produces no spans. No shuffle is required.
    """
    text = text_or_empty()
    spans = [_find_rule_spans(text, rule, order) for order, rule in enumerate(rules)]
    candidate_spans = F.transform(
        find_all(text, f"[A-Za-z0-9+/_-]{{{min_token_length},}}"),
        lambda match: _build_span_with_p_value(match, len(rules), bias_per_character),
    )
    spans.append(
        let(
            candidate_spans,
            lambda candidates: _filter_significant_spans(
                candidates, false_discovery_rate
            ),
        )
    )
    sorted_spans = F.sort_array(F.concat(*spans))
    return docs.withColumn(
        "secrets", F.transform(sorted_spans, lambda span: span.dropFields("order"))
    )


def _build_span(
    match: Column, order: int, kind: str, encoding: Column, p_value: Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        encoding.cast("string").alias("encoding"),
        p_value.cast("double").alias("p_value"),
    )


def _find_rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(group) >= rule.min_length

    return F.transform(
        F.filter(find_all(text, rule.pattern), meets_min_length),
        lambda match: _build_span(match, order, rule.kind, F.lit(None), F.lit(None)),
    )


def _build_span_with_p_value(
    match: Column, order: int, bias_per_character: float
) -> Column:
    token = match["value"]

    def build_scored_span(encoding: Column) -> Column:
        p_value = let(
            run_randomness_tests(token, encoding["alphabet"]),
            lambda stats: written_text_p_value(
                stats, F.length(token), bias_per_character
            ),
        )
        p_value = F.when(encoding.isNotNull(), p_value).otherwise(1.0)
        return _build_span(match, order, RANDOM_KIND, encoding["name"], p_value)

    return let(infer_encoding(token), build_scored_span)


def _filter_significant_spans(spans: Column, fdr: float) -> Column:
    cutoff = let(
        spans["p_value"], lambda p_values: benjamini_hochberg_cutoff(p_values, fdr)
    )
    return let(
        cutoff,
        lambda max_p_value: F.filter(
            spans, lambda span: span["p_value"] <= max_p_value
        ),
    )
