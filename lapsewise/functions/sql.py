"""Helpers for building reference queries in DuckDB SQL.

Each package's ``sql`` module is a simple reference implementation of its jobs. It is not tuned
for scale and shares no code with them. The tests compare job output against these queries.
"""

from __future__ import annotations


def build_query(body: str, **inputs: str) -> str:
    """Build a self-contained query that exposes each input to ``body`` as a named CTE."""
    ctes = ",\n".join(f"{name} AS ({statement})" for name, statement in inputs.items())
    return f"WITH {ctes}\nSELECT * FROM ({body})"


def ratio(numerator: str, denominator: str, precision: int = 5, scale: int = 4) -> str:
    """Return SQL for an exact quotient, rounded half away from zero using integer arithmetic."""
    n, d = (
        f"(({x})::DECIMAL(32,4) * 10000)::HUGEINT" for x in (numerator, denominator)
    )
    unscaled = f"sign({n}) * ((2 * abs({n}) * {10**scale} + {d}) // nullif(2 * {d}, 0))"
    return f"(({unscaled})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def trimmed(column: str) -> str:
    """Return SQL that trims leading and trailing spaces, but no other whitespace."""
    return f"trim({column}, ' ')"


def identifier(column: str) -> str:
    """Return SQL that strips non-digits and casts the result to BIGINT."""
    return f"try_cast(regexp_replace({column}, '[^0-9]', '', 'g') AS BIGINT)"


def number(text: str, pattern: str, target_type: str) -> str:
    """Return SQL that casts the trimmed text to ``target_type`` if it fully matches ``pattern``."""
    value = trimmed(text)
    return f"if(regexp_full_match({value}, '{pattern}'), try_cast({value} AS {target_type}), NULL)"


def day(column: str, *formats: str) -> str:
    """Return SQL that parses a date with the first ``strftime`` format that round-trips exactly."""
    text = trimmed(column)
    candidates = []
    for fmt in formats:
        parsed = f"try_strptime({text}, '{fmt}')"
        is_exact_match = f"year({parsed}) > 0 AND strftime({parsed}, '{fmt}') = {text}"
        candidates.append(f"if({is_exact_match}, {parsed}::DATE, NULL)")
    return f"coalesce({', '.join(candidates)})"


def month(column: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {column})::DATE"
