"""Document quality by weak supervision, in DataFrame expressions only.

Each rule looks at one measure of a text and votes for good, for bad, or
abstains.  No rule is trusted as such: expectation-maximisation over the counts
of all vote combinations estimates how often each rule casts each vote for good
and for bad documents, and so weighs the rules.  A document's quality is the
posterior probability that it is good given its votes.

Words end at ASCII white space.  Null and empty texts have no words, and a text
under 50 words, or with over half of its words in repeated three-word windows,
fails whatever the rules say.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.batches import free_name
from feedworks.operators.filtering import keep_where
from feedworks.sources import tables

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_plain")


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` on, good below ``good``, and abstains in between."""

    name: str
    value: Callable[[Column], Column]
    good: float
    bad: float


# Several rules notice each kind of noise, so that their agreement tells it
# from a harmless oddity that a single rule notices.  Texts without words have no
# shares, and the rules abstain.
RULES = (
    Rule("symbols", lambda m: F.try_divide(m.n_symbols, m.n_words), 0.05, 0.2),
    Rule("plain words", lambda m: 1 - F.try_divide(m.n_plain, m.n_words), 0.15, 0.4),
    Rule("capitals", lambda m: F.try_divide(m.n_upper, m.word_chars), 0.08, 0.3),
    Rule("repeated words", lambda m: F.try_divide(m.n_repeat_words, m.n_words), 0.25, 0.4),
    Rule("repeated lines", lambda m: F.try_divide(m.n_dup_lines, m.n_words), 0.03, 0.06),
    Rule("word length", lambda m: F.abs(F.try_divide(m.word_chars, m.n_words) - 6), 2.0, 4.0),
)


def _repeated(words: Column, prints: Column) -> Column:
    """How many words lie in three-word windows that occur more than once in the text."""
    placed = F.sort_array(F.transform(prints, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(pairs: Column) -> Column:
        same = F.transform(
            pairs,
            lambda p, j: F.when(
                (p.h == F.get(pairs, j - 1).h) | (p.h == F.get(pairs, j + 1).h), p.i
            ),
        )
        return F.sort_array(F.filter(same, lambda i: i.isNotNull()))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        F.flatten(F.transform(F.array(placed), again)),
        start,
        lambda a, i: F.struct((i + 3).alias("end"), (a.n + 3 - F.greatest(F.lit(0), a.end - i)).alias("n")),
        lambda a: a.n,
    )
    return F.when(F.size(F.array_distinct(prints)) == F.size(prints), F.lit(0).cast("long")).otherwise(covered)


def with_measures(docs: DataFrame, column: str = "measures") -> DataFrame:
    """``docs`` with a struct of the measures of each text."""
    words, prints = free_name(docs, "words"), free_name(docs, "windows")
    text = F.coalesce("text", F.lit(""))
    w = F.col(words)
    windows = F.when(
        F.size(w) > 2,
        F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn(words, F.filter(F.split(text, SPACE), lambda x: x != "")).withColumn(prints, windows)
    found = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.when(F.locate("\n", text) == 0, F.lit(0).cast("long"))
        .otherwise(_surplus(lines))
        .alias("n_dup_lines"),
        _repeated(w, F.col(prints)).alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit(r"(?<!\S)\p{L}+[.,;:]?(?!\S)")).cast("long").alias("n_plain"),
    )
    return split.withColumn(column, found).drop(words, prints)


def _surplus(lines: Column) -> Column:
    """How many entries equal an earlier one."""
    return F.aggregate(
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))),
        F.lit(0).cast("long"),
        lambda a, n: a + n,
    )


def votes(measures: str, rules: tuple[Rule, ...] = RULES) -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 if it abstains or has nothing to measure."""
    values = ((rule, rule.value(F.col(measures))) for rule in rules)
    return [F.when(value >= rule.bad, -1).when(value < rule.good, 1).otherwise(0) for rule, value in values]


def base_failed(measures: str) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    one = F.col(measures)
    return (one.n_words < 50) | (100 * one.n_repeat_words > 50 * one.n_words)


@dataclass(frozen=True)
class LabelModel:
    """The log odds that a document is good: a start, and what each rule's vote adds."""

    start: float
    added: tuple[dict[int, float], ...]

    def probability(self, cast: list[Column]) -> Column:
        """The posterior probability of a good document."""
        odds = reduce(
            lambda total, one: total
            + F.when(one[0] == 1, F.lit(one[1][1])).when(one[0] == -1, F.lit(one[1][-1])).otherwise(F.lit(one[1][0])),
            zip(cast, self.added, strict=True),
            F.lit(self.start),
        )
        return 1 / (1 + F.exp(-odds))


def fit_label_model(cast: DataFrame, rounds: int = 20, settled: float = 0.01) -> LabelModel:
    """Expectation-maximisation over one column of votes per rule.

    Votes are first counted by combination, of which there are at most three
    to the power of the rules.  The first guess is the share of good votes, and
    the rounds end when no log odds changed by more than ``settled``.
    """
    names = cast.columns
    counts = cast.groupBy(*names).agg(F.count("*").alias("documents")).checkpoint()
    ballots = [F.col(f"`{n}`") for n in names]
    given = reduce(lambda a, b: a + b, (F.abs(b) for b in ballots))
    total = reduce(lambda a, b: a + b, ballots)
    good = F.when(given == 0, 0.5).otherwise(0.5 + 0.45 * total / given)
    model = LabelModel(0.0, tuple({-1: 0.0, 0: 0.0, 1: 0.0} for _ in names))
    each = F.explode(F.array(*(F.struct(F.lit(i).alias("rule"), b.alias("vote")) for i, b in enumerate(ballots))))
    for _ in range(rounds):
        weighed = counts.select("documents", good.alias("good"), each.alias("ballot"))
        sums = weighed.groupBy("ballot").agg(
            F.sum(F.col("documents") * F.col("good")), F.sum(F.col("documents") * (1 - F.col("good")))
        )
        found = {(b.rule, b.vote): (yes, no) for b, yes, no in sums.collect()}
        yes, no = (sum(found.get((0, v), (0.0, 0.0))[side] for v in (-1, 0, 1)) for side in (0, 1))

        def ratio(rule: int, vote: int, yes: float = yes, no: float = no, found: dict = found) -> float:
            a, b = found.get((rule, vote), (0.0, 0.0))
            return log((a + 1) / (yes + 3)) - log((b + 1) / (no + 3))

        added = tuple({v: ratio(i, v) for v in (-1, 0, 1)} for i in range(len(names)))
        before, model = model, LabelModel(log((yes + 1) / (no + 1)), added)
        changes = (abs(new[v] - old[v]) for new, old in zip(model.added, before.added, strict=True) for v in new)
        if max(abs(model.start - before.start), *changes) < settled:
            break
        good = model.probability(ballots)
    return model


def _ballots(measured: DataFrame, column: str) -> DataFrame:
    """The votes on documents that don't fail anyway."""
    return keep_where(measured, ~base_failed(column), [v.alias(f"rule_{i}") for i, v in enumerate(votes(column))])


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its measures, whether it fails outright, its quality, and whether to keep it."""
    measured = with_measures(docs.select("doc_id", "text")).select("doc_id", "measures").checkpoint()
    quality = fit_label_model(_ballots(measured, "measures")).probability(votes("measures"))
    failed = base_failed("measures")
    return measured.select(
        "doc_id",
        *(F.col(f"measures.{m}") for m in MEASURES[:5]),
        failed.alias("base_failed"),
        (~failed & (quality >= 0.5)).alias("kept"),
        quality.alias("quality"),
    )


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, in their own columns, that neither fail outright nor are probably bad."""
    column = free_name(docs, "measures")
    model = fit_label_model(_ballots(with_measures(docs.select("text"), column), column))
    good = ~base_failed(column) & (model.probability(votes(column)) >= least)
    return keep_where(with_measures(docs, column), good, [F.col(f"`{c}`") for c in docs.columns])


def run_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and quality of each document."""
    return quality_report(tables.load(spark, tables_dir, "documents"))
