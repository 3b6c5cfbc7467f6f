"""Randomness tests, as Spark SQL expressions, that distinguish random tokens from written text."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.arrays import let, total

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# The alphabet of each encoding, smallest first.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "hex-upper": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36-upper": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64-url": "-_" + _BASE62,
}

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")
_DEGREES_OF_FREEDOM = 5

# A random token's combined statistic exceeds this threshold with probability below 1e-6.
_NON_RANDOM_THRESHOLD = 40.0

# Coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.16.
_TAIL_SCALE = 0.33267
_TAIL_TERMS = (0.4361836, -0.1201676, 0.9372980)


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest matching encoding, or null if none.

    Letter-only tokens are treated as base62, since a single-case word does not imply a
    single-case encoding.
    """
    candidates = []
    for name, alphabet in ALPHABETS.items():
        digit_lookahead = "(?=.*[0-9])" if len(alphabet) < len(_BASE62) else ""
        encoding = F.struct(
            F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")
        )
        candidates.append(
            F.when(token.rlike(f"^{digit_lookahead}[{alphabet}]++$"), encoding)
        )
    return F.coalesce(*candidates)


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Compute test statistics for a token of two or more characters against uniform sampling.

    ``uniformity``, ``runs`` and ``serial`` are standard normal for a random token. ``classes`` is
    chi-squared over lowercase, uppercase and other characters, and has power even on short tokens.
    """
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)

    def to_centred_rank(character: Column) -> Column:
        return F.instr(alphabet, character) - (alphabet_size + 1) / 2

    def multiply_adjacent(values: Column) -> Column:
        num_pairs = F.size(values) - 1
        return F.zip_with(
            F.slice(values, 1, num_pairs),
            F.slice(values, 2, num_pairs),
            lambda a, b: a * b,
        )

    def compute_statistics(products: Column) -> Column:
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        variance = (alphabet_size * alphabet_size - 1) / 12
        return F.struct(
            _uniformity_statistic(token, alphabet).alias("uniformity"),
            _class_balance_statistic(token, alphabet).alias("classes"),
            ((2 * sign_changes - (length - 1)) / F.sqrt(length - 1)).alias("runs"),
            (total(products, "double") / variance / F.sqrt(length - 1)).alias("serial"),
        )

    return let(
        let(F.transform(F.split(token, ""), to_centred_rank), multiply_adjacent),
        compute_statistics,
    )


def written_text_p_value(
    stats: Column, length: Column, bias_per_character: float
) -> Column:
    """Return the probability that written text of this length looks at least as random as observed.

    The results of ``run_randomness_tests`` are combined into one chi-squared statistic. Written
    text adds at least ``bias_per_character`` to it per character, so its statistic is noncentral
    chi-squared, with an approximately normal square root. A short token is therefore weak
    evidence, however random it looks.
    """
    sum_squares = stats["uniformity"] ** 2 + stats["runs"] ** 2 + stats["serial"] ** 2
    chi_squared = sum_squares + stats["classes"]
    expected = F.sqrt(bias_per_character * length + _DEGREES_OF_FREEDOM - 1)
    p_value = let(F.sqrt(chi_squared) - expected, normal_cdf)
    return F.when(chi_squared < _NON_RANDOM_THRESHOLD, p_value).otherwise(1.0)


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest significant p-value at false discovery rate ``fdr``, or null if none."""
    num_tests = F.size(p_values)
    significant = F.filter(
        F.sort_array(p_values), lambda p, rank: p * num_tests <= fdr * (rank + 1)
    )
    return F.array_max(significant)


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to about five decimal places."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = sum(
        coefficient * t**power for power, coefficient in enumerate(_TAIL_TERMS, start=1)
    )
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
    return F.when(z < 0, tail).otherwise(1 - tail)


def _uniformity_statistic(token: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared over symbol counts as a Wilson-Hilferty z-score."""
    length = F.length(token)
    alphabet_size = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.length(F.replace(token, symbol))) ** 2,
    )
    chi_squared = alphabet_size * total(squared_counts, "double") / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)


def _class_balance_statistic(token: Column, alphabet: Column) -> Column:
    def compute_chi_squared_term(pattern: str) -> Column:
        observed = F.regexp_count(token, F.lit(pattern))
        class_probability = F.regexp_count(alphabet, F.lit(pattern)) / F.length(
            alphabet
        )
        return let(
            class_probability * F.length(token),
            lambda expected: F.zeroifnull(
                F.try_divide((observed - expected) ** 2, expected)
            ),
        )

    return sum(map(compute_chi_squared_term, _CHARACTER_CLASSES))
