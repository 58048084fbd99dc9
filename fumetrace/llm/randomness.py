"""Statistical tests, built as one SQL expression, of whether a token was drawn at random from its alphabet."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from fumetrace.functions.formulas import double_literal, text, texts
from fumetrace.llm.columns import let_expr

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets of common encodings, smallest first. A token is assigned the first one that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper-hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper-base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
    "mixed": "+/-_" + _BASE62,
}

# Polynomial approximation of the upper tail of the normal distribution (Abramowitz and Stegun, 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def _normal_tail_probability(z_score: str) -> str:
    """Return SQL for the probability that a standard normal variable exceeds `z_score`."""
    polynomial = "0"
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = f"t * ({double_literal(coefficient)} + {polynomial})"
    return let_expr(
        "if(z < 0, 1 - tail, tail)",
        z=z_score,
        t=f"1 / (1 + {double_literal(_TAIL_SCALE)} * abs(z))",
        tail=f"exp(-z * z / 2) / sqrt(2 * pi()) * {polynomial}",
    )


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, one) -> total + one)"


def _uniformity_p_value(counts: str, bin_sizes: str) -> str:
    """Return SQL for the p-value of Pearson's chi-squared uniformity test over alphabet bins (Wilson-Hilferty approximation)."""
    terms = f"zip_with({counts}, sizes, (observed, n_symbols) -> k * observed * observed / n / n_symbols)"
    return let_expr(
        _normal_tail_probability(
            "(cbrt(statistic / freedom) - 1 + 2 / (9 * freedom)) / sqrt(2 / (9 * freedom))"
        ),
        sizes=bin_sizes,
        freedom="size(sizes) - 1D",
        statistic=f"{_array_sum(terms)} - n",
    )


def _independence_p_value(scores: str) -> str:
    """Return SQL for the two-sided p-value of a lag-1 autocorrelation test on scores with mean 0 and variance 1."""
    products = "zip_with(slice(scores, 1, n - 1), slice(scores, 2, n - 1), (this, next) -> this * next)"
    return let_expr(
        "2 * " + _normal_tail_probability(f"abs({_array_sum(products)}) / sqrt(n - 1)"),
        scores=scores,
    )


def _detect_encoding(token: str) -> str:
    """Return SQL for a struct of the token's encoding `name`, its `alphabet`, and that alphabet's `classes` by case."""
    when_clauses = []
    for name, alphabet in ENCODINGS.items():
        upper, lower = (
            "".join(filter(is_case, alphabet)) for is_case in (str.isupper, str.islower)
        )
        classes = texts(
            char_class
            for char_class in (alphabet.rstrip(upper + lower), upper, lower)
            if char_class
        )
        encoding_struct = f"struct({text(name)} AS name, {text(alphabet)} AS alphabet, array({classes}) AS classes)"
        when_clauses.append(
            f"WHEN NOT rlike({token}, {text(f'[^{re.escape(alphabet)}]')}) THEN {encoding_struct}"
        )
    return f"CASE {' '.join(when_clauses)} END"


def assess_randomness(token: str) -> str:
    """Return SQL for a struct of the token's `encoding` and a combined `p_value`, which is small for non-random tokens.

    Simes' method combines four tests: chi-squared on individual symbols, chi-squared on character classes,
    a runs test around the alphabet's midpoint, and serial correlation. The class test provides statistical
    power on short tokens, where the per-symbol test is weak. The token must have at least two characters,
    all from the last alphabet in `ENCODINGS`.
    """
    class_count = _array_sum("slice(counts, instr(code.alphabet, cell), length(cell))")
    p_values = [
        _uniformity_p_value("counts", "array_repeat(1, size(counts))"),
        _uniformity_p_value(
            *(
                f"transform(code.classes, cell -> {expr})"
                for expr in (class_count, "length(cell)")
            )
        ),
        _independence_p_value("transform(centred, value -> signum(value))"),
        _independence_p_value(
            "transform(centred, value -> value / sqrt((k * k - 1) / 12))"
        ),
    ]
    return let_expr(
        "struct(code.name AS encoding, array_min(transform(ranked, (p, i) -> p * size(ranked) / (i + 1))) AS p_value)",
        token=token,
        code=_detect_encoding("token"),
        n="length(token)",
        k="double(length(code.alphabet))",
        counts="transform(split(code.alphabet, ''), symbol -> n - octet_length(replace(token, symbol)))",
        centred="transform(split(token, ''), symbol -> instr(code.alphabet, symbol) - (k + 1) / 2)",
        ranked=f"sort_array(array({', '.join(p_values)}))",
    )
