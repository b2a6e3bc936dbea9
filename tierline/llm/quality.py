"""Score document quality by weak supervision, using only DataFrame functions.

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy from
how the rules agree across the whole corpus, without labels. Documents are then classified by posterior
probability, so a single wrong vote does not reject a good document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import named_struct
from tierline.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Limits the vote patterns collected to the driver to 531,441 (3^12), regardless of corpus size.
MAX_RULES = 12
# Cap on estimated rule accuracy. Without it, a single vote could outweigh all others in a large corpus.
MAX_ACCURACY = 0.99

_NON_SPACE_WHITESPACE = "\t\n\v\f\r"


@dataclass(frozen=True)
class Rule:
    """A labelling function: a SQL `measure` over `compute_text_statistics`, with `good` and `bad` predicates on it."""

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad), or 0 (abstain) if neither predicate holds."""
        is_good, is_bad = (
            F.expr(f"({self.measure}) {predicate}")
            for predicate in (self.good, self.bad)
        )
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words", ">= 50", "< 20"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 3 AND 10",
        "NOT BETWEEN 2 AND 14",
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    Rule("letters", "try_divide(n_letters, word_chars)", ">= 0.9", "< 0.75"),
    Rule(
        "wordless_tokens", "try_divide(n_letterless_words, n_words)", "<= 0.05", "> 0.2"
    ),
    Rule("capitals", "try_divide(n_capitals, n_letters)", "<= 0.15", "> 0.5"),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", "<= 0.02", "> 0.2"),
    Rule("function_words", "try_divide(n_short_words, n_words)", ">= 0.1", "< 0.03"),
    Rule("vocabulary", "try_divide(n_distinct_words, sqrt(n_words))", ">= 4", "< 2"),
    Rule("sentence_ends", "try_divide(n_ended_lines, n_lines)", ">= 0.5", "< 0.1"),
    Rule("stutter", "try_divide(n_stutters, n_words)", "<= 0.05", "> 0.3"),
    # The model assumes votes are independent, so two measures of the same defect share one rule.
    Rule(
        "repetition",
        "greatest(try_divide(n_dup_lines, n_lines), try_divide(n_repeat_words, n_words))",
        "<= 0.1",
        "> 0.3",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy when it votes on good and bad documents."""

    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        max_steps: int = 200,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given the document count for each vote pattern."""
        model = cls(0.5, [0.95] * n_rules, [0.5] * n_rules)
        for _ in range(max_steps):
            previous, model = model, model._improved(pattern_counts)
            if (
                max(
                    abs(new - old)
                    for new, old in zip(model._parameters(), previous._parameters())
                )
                < 1e-7
            ):
                break
        return model

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. A rule that is worse than chance is ignored, not inverted."""
        return [
            {
                GOOD: max(log(good_accuracy / (1 - bad_accuracy)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(log((1 - good_accuracy) / bad_accuracy), 0.0),
            }
            for good_accuracy, bad_accuracy in zip(
                self.right_on_good, self.right_on_bad
            )
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        evidence = (
            F.lit([weight[BAD], weight[ABSTAIN], weight[GOOD]])[votes[rule_index] + 1]
            for rule_index, weight in enumerate(self.weights())
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(self._prior_odds()))))

    def _prior_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def _parameters(self) -> list[float]:
        return [self.good_share, *self.right_on_good, *self.right_on_bad]

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        """Run one EM step. Add-one smoothing keeps the estimates away from 0 and 1."""
        weights, good_total = self.weights(), 1.0
        votes_on_good, votes_on_bad = (
            [dict.fromkeys(weight, 1.0) for weight in weights] for _ in range(2)
        )
        for votes, count in sorted(pattern_counts.items()):
            expected_good = count / (
                1 + exp(-self._prior_odds() - sum(map(dict.get, weights, votes)))
            )
            good_total += expected_good
            for rule_index, vote in enumerate(votes):
                votes_on_good[rule_index][vote] += expected_good
                votes_on_bad[rule_index][vote] += count - expected_good
        return LabelModel(
            good_total / (sum(pattern_counts.values()) + 2),
            [
                _clipped_accuracy(vote_counts[GOOD], vote_counts[BAD])
                for vote_counts in votes_on_good
            ],
            [
                _clipped_accuracy(vote_counts[BAD], vote_counts[GOOD])
                for vote_counts in votes_on_bad
            ],
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_posterior: float = 0.5
) -> DataFrame:
    """Return each row's `compute_text_statistics` columns, plus `base_failed`, `posterior`, `objections` and `kept`.

    `objections` lists the rules that voted bad. A document fails the base filter if it has fewer than 20 words
    or over 30% of them are in repeated passages, so null and empty texts are never kept. Other documents are
    kept if their posterior is at least `min_posterior`. Duplicate rows each count towards the estimates and
    get the same result; ids, null or not, do not affect scoring.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    with_votes = materialize(compute_text_statistics(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    votes, n_words = F.col("votes"), F.col("n_words")
    failed_rules = [
        F.when(votes[rule_index] == BAD, rule.name)
        for rule_index, rule in enumerate(rules)
    ]
    scored = with_votes.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words),
            "posterior": LabelModel.fit(pattern_counts, len(rules)).posterior(votes),
            "objections": F.array_compact(F.array(*failed_rules)),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("posterior") >= min_posterior)
    ).drop("votes")


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts the rules use, over whole texts and without a shuffle. Null text counts as empty.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
    `n_repeat_words` counts the words inside any eight-word window that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _NON_SPACE_WHITESPACE,
        text,
    )
    tokenized = docs.select(
        "doc_id",
        F.array_remove(F.split(normalized_text, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    tokenized = tokenized.withColumn(
        "spaced", F.concat_ws(" ", F.lit(""), "words", F.lit(""))
    )
    padded_text = F.col("spaced")
    n_words = F.size("words")
    word_chars = F.length(padded_text) - n_words - 1

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(padded_text, F.lit(pattern))

    counts = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.size(
            F.filter(
                "lines", lambda line: F.right(line, F.lit(4)).rlike(r"[.!?。]\W*$")
            )
        ),
        "n_letters": word_chars - count_matches(r"[^\p{L} \p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": F.octet_length(padded_text)
        - F.octet_length(F.replace(padded_text, F.lit("!"))),
        "n_short_words": count_matches(r" \p{L}{1,3}+(?=[.,;:]? )"),
        "n_letterless_words": count_matches(r" [^\p{L} ]++(?= )"),
        "n_stutters": F.size(
            F.filter("words", lambda word, index: word == F.get("words", index - 1))
        ),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _clipped_accuracy(correct: float, incorrect: float) -> float:
    return min(max(correct / (correct + incorrect), 1 - MAX_ACCURACY), MAX_ACCURACY)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash check skips texts with no repeats; the rest are compared exactly."""

    def double_window_width(hashes: Column, width: int) -> Column:
        """Combine the hashes of all `width`-word windows into hashes of windows twice as wide."""

        def combine_hashes(left: Column, right: Column) -> Column:
            return left.bitwiseXOR(F.shiftleft(right, width))

        return _let(
            hashes,
            lambda values: F.zip_with(
                values, F.slice(values, width + 1, F.size(values)), combine_hashes
            ),
        )

    def get_window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, index: F.least(
                start - F.get(repeated_starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    n_windows = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_windows)
    hashes = reduce(
        double_window_width,
        (1, 2, 4),
        F.transform(words, lambda word: F.xxhash64(word)),
    )
    all_distinct = F.size(F.array_distinct(F.slice(hashes, 1, n_windows))) == n_windows
    sorted_windows = F.sort_array(
        F.transform(
            starts,
            lambda start: named_struct(
                words=F.concat_ws(" ", get_window(start)), start=start
            ),
        )
    )
    return (
        F.when(n_windows < 2, 0)
        .when(all_distinct, 0)
        .otherwise(
            _let(_let(sorted_windows, find_repeated_starts), count_covered_words)
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may reference it many times, such as inside a lambda."""
    return F.transform(F.array(value), body)[0]
