"""Document quality from weak rules that vote or abstain, weighted by their estimated accuracies.

No rule decides alone.  Each one votes good (1) or bad (-1) where it has an opinion and
abstains (0) elsewhere.  Expectation-maximisation over the vote patterns of the whole
corpus estimates, without labels, how often each rule votes either way on good and on bad
documents; Bayes' rule then turns a document's votes into a probability of being good.
Rules earn trust by agreeing, so each kind of defect should be looked for by two or more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.shared import settle

#: White space that separates words: tab, line feed, vertical tab, form feed, return and space.
SPACES = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"

#: When each rule votes bad and when it votes good; otherwise it abstains.  A rule that looks
#: for one kind of defect never votes good: that a text lacks this defect says little.
RULES = {
    "length": ("n_words < 50", "n_words >= 80"),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 14 * n_words", "word_chars <= 9 * n_words"),
    "symbols_by_words": ("n_symbols > 0.1 * n_words", "false"),
    "symbols_by_length": ("n_symbols > 0.03 * word_chars", "false"),
    "capitals": ("n_capitals > 0.4 * word_chars", "false"),
    "repeated_words": ("n_repeat_words > 0.4 * n_words", "false"),
    "repeated_lines": ("n_dup_lines > 3 AND n_repeat_words > 0.3 * n_words", "false"),
}


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""

    def counted(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])
        )
        return let(windows, repeated)

    def repeated(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)
        )

    def covered(order: Column) -> Column:
        same = F.filter(
            order,
            lambda x, k: (x["h"] == F.get(order, k - 1)["h"]).eqNullSafe(True)
            | (x["h"] == F.get(order, k + 1)["h"]).eqNullSafe(True),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(let(words, counted))


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules look at, over every whole ``text`` (null: empty).

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word windows found twice or
    more in the text) and ``n_capitals``, replacing columns so named.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.trim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(SPACES))) > 0)
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return (
        docs.withColumn("_counts", counts)
        .withColumns(
            {
                "n_words": F.col("_counts.n_words"),
                "word_chars": F.col("_counts.word_chars"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_counts.n_repeat_words"),
                "n_capitals": F.length(F.regexp_replace(text, "[^A-ZÀ-ÖØ-Þ]+", "")).cast("long"),
            }
        )
        .drop("_counts")
    )


def votes() -> Column:
    """The votes of all rules as an array, in the order of ``RULES``."""
    return F.array(*[F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END") for bad, good in RULES.values()])


def estimate(
    patterns: list[tuple[tuple[int, ...], int]], good_share: float = 0.8, rounds: int = 100
) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good document before any vote and, for each rule, what each vote adds.

    ``patterns`` holds each vote pattern and how many documents have it.  Starts from the
    belief that most rules are right and most documents good, so that "good" keeps its sense.
    """
    total = sum(n for _, n in patterns)
    prior = math.log(good_share / (1 - good_share))
    if not total:
        return prior, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in RULES]
    good = [0.05 if -1 in v else 0.95 for v, _ in patterns]
    # As many made-up documents as a twentieth of the corpus keep every estimate within reason.
    doubt = 0.05 * total
    expected = {True: {-1: 0.02, 1: 0.5}, False: {-1: 0.3, 1: 0.4}}
    for _ in range(rounds):
        mass = sum(g * n for g, (_, n) in zip(good, patterns))
        weights = []
        for r in range(len(RULES)):
            add = {0: 0.0}
            for vote in (-1, 1):
                yes = sum(g * n for g, (v, n) in zip(good, patterns) if v[r] == vote)
                no = sum((1 - g) * n for g, (v, n) in zip(good, patterns) if v[r] == vote)
                add[vote] = math.log((yes + doubt * expected[True][vote]) / (mass + doubt)) - math.log(
                    (no + doubt * expected[False][vote]) / (total - mass + doubt)
                )
            weights.append(add)
        new = [1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(w[x] for w, x in zip(weights, v)))))) for v, _ in patterns]
        done = max(abs(a - b) for a, b in zip(good, new)) < 1e-6
        good = new
        if done:
            break
    return prior, weights


def judge(docs: DataFrame, carried: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """``docs`` (or its ``carried`` columns) with the measures, ``votes``, ``good_probability`` and the verdict ``kept``.

    A document stays if it passes the two base rules (``base_failed`` is false: at least 50
    words, and at most half of them in repeated three-word windows) and its probability of
    being good reaches ``threshold``.  A null or empty text fails.  Repeated rows are judged
    alike, one by one; an empty table gives an empty result.

    The accuracies are estimated from all documents that pass the base rules, as the others
    are settled, by way of the counts of their vote patterns, of which there are
    at most three to the power of the number of rules, however many documents there are.
    """
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    measured = measures(docs).withColumns({"votes": votes(), "base_failed": base_failed})
    left_out = [c for c in docs.columns if carried is not None and c not in carried and c not in MEASURES]
    measured = settle(measured.drop(*left_out))
    open_cases = measured.where("NOT base_failed").groupBy("votes").count().collect()
    patterns = [(tuple(r["votes"]), r["count"]) for r in open_cases]
    prior, weights = estimate(sorted(patterns))
    odds = F.lit(prior)
    for r, add in enumerate(weights):
        vote = F.col("votes")[r]
        odds = odds + F.when(vote < 0, add[-1]).when(vote > 0, add[1]).otherwise(add[0])
    return measured.withColumn("good_probability", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", F.expr(f"NOT base_failed AND good_probability >= {threshold}")
    )
