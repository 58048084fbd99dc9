"""SQL expressions for the standard normal distribution, since Spark SQL has no error function."""

from __future__ import annotations

from fumetrace.functions.formulas import double_literal

# With this many terms, the Taylor series (below the cutoff) and continued fraction (above it) are accurate to ten digits.
_NUM_TERMS = 24
_TAYLOR_CUTOFF = 2.5


def inverse_mills_ratio(z: str) -> str:
    """Return a SQL expression for PDF / CDF at column `z`, accurate even where both underflow.

    Uses the Taylor series near zero and Laplace's continued fraction in the tails
    (Abramowitz and Stegun, 26.2.11 and 26.2.14).
    """
    taylor_series = "1"
    continued_fraction = f"abs({z})"
    for term in range(_NUM_TERMS, 0, -1):
        taylor_series = (
            f"(1 + {z} * {z} * {double_literal(1 / (2 * term + 1))} * {taylor_series})"
        )
        continued_fraction = f"(abs({z}) + {term} / {continued_fraction})"
    density = f"(exp(-{z} * {z} / 2) / sqrt(2 * pi()))"
    # Inline the continued fraction only once: a second copy would make the generated method too large for the JVM to compile.
    tail_expr = f"if({z} > 0, 1 / greatest({density}, 1e-300), 0) - signum({z}) / {continued_fraction}"
    return f"(1 / if(abs({z}) > {_TAYLOR_CUTOFF}, {tail_expr}, 0.5 / {density} + {z} * {taylor_series}))"
