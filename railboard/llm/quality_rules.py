"""Quality by weak supervision: rules vote or abstain, and their votes are weighed by how right they tend to be.

Filters that demand that every rule passes lose good documents to the worst rule. Here each rule votes
for good or bad text, or abstains. Expectation-maximisation finds, without labels, how often each rule is
right about either kind, and Bayes' rule turns the votes on a document into its probability of being good.

Everything runs as DataFrame expressions. Only the number of documents for each pattern of votes reaches
the driver: three to the power of the number of rules at most, whatever the size of the corpus.

Defined cases: a null or empty text has no words and fails; an empty table gives an empty table; columns
named like the results give way to them, all others pass through.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
WINDOW = 5
GOOD = "good"
#: How often a rule is first thought to vote "good": on good text, on the kind of bad text that it is made
#: to find, and on other bad text. A rule that is often wrong on good text should not be one, so the estimates
#: for good text lean to this as if as many documents again had shown it, all others a hundredth as much.
START = {"good": 0.99, "own": 0.1, "other": 0.8}
LEAN = {"good": 1.0, "own": 0.01, "other": 0.01}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "base_failed"]


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with the counts that the rules read."""
    docs = docs.drop(*MEASURES)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    out = docs.select("*", words.alias("_words"), lines.alias("_lines"), left("[\\x20\\x09-\\x0D]+").alias("word_chars"), left("[^#*$%&|<>]+").alias("n_symbols"), left("[^A-Z]+").alias("n_capitals"))
    size = F.size("_words")
    window = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    windows = F.when(size < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), size - WINDOW), window))
    out = out.withColumn("_windows", windows)
    distinct = F.size(F.array_distinct("_windows")) == F.size("_windows")
    out = out.select(
        *(F.col(f"`{c}`") for c in docs.columns), size.cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(distinct, F.lit(0)).otherwise(_covered(F.col("_windows"))).cast("long").alias("n_repeat_words"), "n_capitals",
    )
    return out.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))


def _covered(windows: Column) -> Column:
    """The number of words in windows that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    repeated = lambda all_: F.filter(
        F.transform(all_, lambda s, k: F.when(s["x"].eqNullSafe(F.get(all_, k - 1)["x"]) | s["x"].eqNullSafe(F.get(all_, k + 1)["x"]), s["i"])), lambda i: i.isNotNull()
    )
    # Bound to a name by a transform of one element, so that the sort runs once.
    places = F.sort_array(F.get(F.transform(F.array(placed), repeated), F.lit(0)))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("n"))
    return F.aggregate(places, start, step, lambda a: a["n"])


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good text, 0 for bad, null to abstain.

    The last two can tell bad text, but what passes them may be anything.
    """
    share = lambda count, of, good, bad: F.when(F.col(of) == 0, None).when(F.col(count) <= good * F.col(of), 1).when(F.col(count) > bad * F.col(of), 0)
    return {
        "symbols": share("n_symbols", "n_words", 0.02, 0.2),
        "repeated_words": share("n_repeat_words", "n_words", 0.02, 0.1),
        "repeated_lines": F.when(F.col("n_dup_lines") == 0, 1).when(F.col("n_dup_lines") > 2, 0),
        "capitals": share("n_capitals", "word_chars", 0.1, 0.3),
        "word_length": F.when(F.expr("word_chars < 2 * n_words or word_chars > 14 * n_words"), 0),
        "length": F.when(F.col("n_words") < 10, 0),
    }


Estimates = dict[str, tuple[float, dict[str, float]]]


def estimate(measured: DataFrame, rules: dict[str, Column], rounds: int = 50) -> Estimates:
    """The share of good text and of each kind of bad text, and how often each rule votes "good" on it.

    Bad text comes in kinds, and most rules find only one of them: there is a kind for each rule.
    """
    patterns = measured.groupBy(*(v.alias(k) for k, v in rules.items())).count().collect()
    documents = sum(row["count"] for row in patterns)
    part = lambda kind, rule: "good" if kind == GOOD else "own" if kind == rule else "other"
    kinds = [GOOD, *rules]
    first = {c: 0.8 if c == GOOD else 0.2 / len(rules) for c in kinds}
    found = {c: (first[c], {k: START[part(c, k)] for k in rules}) for c in kinds}
    for _ in range(rounds if patterns else 0):
        shares = {c: x * documents for c, x in first.items()}
        sums = {c: {k: [START[part(c, k)] * LEAN[part(c, k)] * documents, LEAN[part(c, k)] * documents] for k in rules} for c in kinds}
        for row in patterns:
            likely = {c: exp(_log_likelihood(*found[c], row)) for c in kinds}
            total = sum(likely.values())
            for c in kinds:
                weight = row["count"] * likely[c] / total
                shares[c] += weight
                for k, (good, voted) in sums[c].items():
                    if row[k] is not None:
                        sums[c][k] = [good + weight * row[k], voted + weight]
        found = {c: (shares[c] / sum(shares.values()), {k: x / y for k, (x, y) in sums[c].items()}) for c in kinds}
    return found


def _log_likelihood(share: float, rates: dict[str, float], row) -> float:
    return log(share) + sum(log(rate if row[k] else 1 - rate) for k, rate in rates.items() if row[k] is not None)


def judge(docs: DataFrame, text_col: str = "text", least: float = 0.5, known: Estimates | None = None) -> DataFrame:
    """docs with the measures, p_good, and kept: not base_failed, and good with a probability of least or more.

    known: estimates from other documents; without them, docs give their own.
    """
    measured = measure(docs.drop("p_good", "kept"), text_col)
    rules = votes()
    likely = {}
    for kind, (share, rates) in (known or estimate(measured, rules)).items():
        one = F.lit(log(share))
        for k, rate in rates.items():
            one += F.when(rules[k] == 1, log(rate)).when(rules[k] == 0, log(1 - rate)).otherwise(0.0)
        likely[kind] = F.exp(one)
    out = measured.withColumn("p_good", likely[GOOD] / sum(likely.values(), F.lit(0.0)))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))
