"""SQL fragments shared by the DuckDB statements of each plan module.

These are used only to state, in plain SQL, what a job returns, so the
Spark plans can be checked against an independent engine.
"""

from __future__ import annotations


def trim_ctl(x: str) -> str:
    """Strip code points 0..32 at both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def decimal_of(x: str, precision: int = 18, scale: int = 2) -> str:
    t = trim_ctl(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END)"
    )


def double_of(x: str) -> str:
    t = trim_ctl(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def whole_of(x: str, sql_type: str) -> str:
    t = trim_ctl(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END)"
