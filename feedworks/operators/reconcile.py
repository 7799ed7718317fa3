"""Two-sided reconciliation: pair rows on matching keys and compare measures.

Each side is first reduced to one row per key (row count plus the compared
values), so the full outer join sees at most one row per key and side and
never multiplies rows, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


class RuleError(ValueError):
    """The reconciliation rule is not usable."""


@dataclass(frozen=True)
class Rule:
    """Matching keys, compared columns and their absolute, inclusive tolerances."""

    keys: tuple[str, ...]
    compare: tuple[str, ...]
    tolerance: Mapping[str, float]

    @classmethod
    def from_config(cls, config: Mapping) -> "Rule":
        """Accept ``matchingKey``, ``reconKey`` and ``tolerance`` (or the
        ``tolrance`` spelling), each a list or a comma-separated string."""

        def names(v):
            if v is None:
                return ()
            if isinstance(v, str):
                return tuple(x.strip() for x in v.split(",") if x.strip())
            return tuple(v)

        keys = names(config.get("matchingKey"))
        compare = names(config.get("reconKey"))
        tol = config.get("tolerance", config.get("tolrance", {})) or {}
        if isinstance(tol, (int, float)):
            tol = {c: tol for c in compare}
        if not keys:
            raise RuleError("matchingKey is empty")
        if not compare:
            raise RuleError("reconKey is empty")
        if set(keys) & set(compare):
            raise RuleError("a column cannot be both matched and compared")
        bad = {c: t for c, t in tol.items() if not isinstance(t, (int, float)) or t < 0}
        if bad:
            raise RuleError(f"tolerances must be non-negative numbers: {bad}")
        extra = set(tol) - set(compare)
        if extra:
            raise RuleError(f"tolerances for columns that are not compared: {sorted(extra)}")
        return cls(keys, compare, {c: float(tol.get(c, 0)) for c in compare})

    def check(self, left: DataFrame, right: DataFrame) -> None:
        for side, df in (("left", left), ("right", right)):
            missing = [c for c in (*self.keys, *self.compare) if c not in df.columns]
            if missing:
                raise RuleError(f"{side} side lacks columns {missing}")
        numeric = {f.name for f in left.schema.fields if isinstance(f.dataType, NumericType)}
        loose = [c for c, t in self.tolerance.items() if t > 0 and c not in numeric]
        if loose:
            raise RuleError(f"tolerances only apply to numeric columns: {loose}")


def _side(df: DataFrame, rule: Rule, prefix: str) -> DataFrame:
    return df.groupBy(*rule.keys).agg(
        F.count(F.lit(1)).alias(f"__{prefix}_n"),
        *[F.max(c).alias(f"{prefix}_{c}") for c in rule.compare],
    )


def _same(c: str, left: DataFrame, rule: Rule) -> Column:
    """Whether both sides' values of a compared column agree; never NULL."""
    lv, rv = F.col(f"left_{c}"), F.col(f"right_{c}")
    if isinstance(left.schema[c].dataType, NumericType):
        return (lv.isNull() & rv.isNull()) | F.coalesce(F.abs(lv - rv) <= F.lit(rule.tolerance[c]), F.lit(False))
    return lv.eqNullSafe(rv)


def exceptions(left: DataFrame, right: DataFrame, rule: Rule) -> DataFrame:
    """One row per exception: the keys, what is wrong, and both sides' values as text.

    A repeated or one-sided key is one exception with its status as name and no
    values; any other key has one exception per compared column that differs.
    """
    whole = F.col("status").isin("duplicate", "left_only", "right_only")
    nothing = F.lit(None).cast("string")
    found = [F.when(whole, F.struct(F.col("status").alias("exception"), nothing.alias("left_value"), nothing.alias("right_value")))]
    for c in rule.compare:
        values = (F.col(f"{side}_{c}").cast("string").alias(f"{side}_value") for side in ("left", "right"))
        found.append(F.when(~whole & ~_same(c, left, rule), F.struct(F.lit(c).alias("exception"), *values)))
    report = reconcile(left, right, rule)
    return report.select(*rule.keys, F.inline(F.array_compact(F.array(*found))))


def reconcile(left: DataFrame, right: DataFrame, rule: Rule) -> DataFrame:
    """One row per key on either side: the keys, ``left_<c>``, ``right_<c>``
    and a status: ``duplicate`` (a side repeats the key; values NULL),
    ``left_only``, ``right_only``, ``match`` (every compared pair is NULL on
    both sides, within tolerance for numbers, or equal for other types) or
    ``break``."""
    rule.check(left, right)
    l = _side(left, rule, "left").alias("l")
    r = _side(right, rule, "right").alias("r")
    on = reduce(lambda a, b: a & b, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in rule.keys])
    joined = l.join(r, on, "full_outer")
    keys = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in rule.keys]
    ln, rn = F.col("__left_n"), F.col("__right_n")
    dup = F.coalesce(ln > 1, F.lit(False)) | F.coalesce(rn > 1, F.lit(False))
    ok = reduce(lambda a, b: a & b, (_same(c, left, rule) for c in rule.compare))
    status = (
        F.when(dup, F.lit("duplicate"))
        .when(rn.isNull(), F.lit("left_only"))
        .when(ln.isNull(), F.lit("right_only"))
        .when(ok, F.lit("match"))
        .otherwise(F.lit("break"))
    )
    values = []
    for c in rule.compare:
        values += [F.when(~dup, F.col(f"left_{c}")).alias(f"left_{c}"), F.when(~dup, F.col(f"right_{c}")).alias(f"right_{c}")]
    return joined.select(*keys, *values, status.alias("status"))
