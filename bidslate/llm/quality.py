"""Quality filtering by weak supervision: rules vote or abstain, and the corpus itself shows how far to trust each.

The label model is Dawid and Skene's (1979). A document is good or bad, and each rule that votes is right with one
accuracy on good documents and another on bad ones. Expectation-maximisation fits these to the number of documents
with each pattern of votes, counted over the whole corpus. Documents are only ever touched by built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from bidslate.functions.literals import is_one_of, literal
from bidslate.llm.tables import materialize_result
from bidslate.llm.text import TEXT_EXPR, WORDS_EXPR, has_word
from bidslate.operators.relational import with_sql_columns

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The vote patterns are collected for the fit, and this many rules can make at most 3^12 of them.
MAX_RULES = 12

# What is believed before any vote is seen, and how many documents that belief is worth.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_DOCUMENTS = 4.0

TOLERANCE = 1e-7
MAX_ITERATIONS = 1_000_000

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "it",
        "for",
        "with",
        "as",
        "was",
        "on",
        "be",
    ),
    *(
        "der",
        "die",
        "und",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "des",
        "auf",
        "für",
        "ist",
        "nicht",
        "ein",
    ),
    *(
        "de",
        "la",
        "le",
        "et",
        "les",
        "en",
        "un",
        "du",
        "une",
        "que",
        "est",
        "pour",
        "qui",
        "dans",
        "par",
    ),
    *(
        "el",
        "y",
        "los",
        "del",
        "se",
        "las",
        "por",
        "con",
        "no",
        "una",
        "su",
        "para",
        "es",
        "al",
        "lo",
    ),
)


class LabelingRule(NamedTuple):
    """Two SQL conditions on the columns of `measure_texts`. The rule abstains where neither holds."""

    name: str
    bad_if: str
    good_if: str

    @classmethod
    def on_share(
        cls, name: str, part: str, whole: str, good_below: float, bad_above: float
    ) -> LabelingRule:
        return cls(
            name, f"{part} > {bad_above} * {whole}", f"{part} < {good_below} * {whole}"
        )

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad_if} THEN {BAD} WHEN {self.good_if} THEN {GOOD} ELSE {ABSTAIN} END"


RULES = (
    LabelingRule.on_share("symbols", "n_symbols", "n_words", 0.02, 0.1),
    LabelingRule.on_share(
        "non_letters", "word_chars - n_letters", "word_chars", 0.1, 0.2
    ),
    LabelingRule.on_share("capitals", "n_capitals", "n_letters", 0.15, 0.5),
    LabelingRule.on_share(
        "punctuation_runs", "n_punctuation_runs", "n_words", 0.03, 0.15
    ),
    LabelingRule.on_share(
        "letterless_words", "n_words - n_letter_words", "n_words", 0.1, 0.2
    ),
    LabelingRule.on_share("repeated_phrases", "n_repeat_words", "n_words", 0.2, 0.4),
    LabelingRule.on_share("repeated_words", "n_echoes", "n_words", 0.05, 0.2),
    LabelingRule.on_share("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    LabelingRule(
        "stop_words",
        "n_words >= 20 AND n_stop_words < 0.02 * n_words",
        "n_stop_words > 0.08 * n_words",
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
        "word_chars < 8 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's chance of voting rightly on a good and on a bad one."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """What each vote of each rule adds to the log odds of good. A rule no better than chance adds nothing."""
        return [
            {
                GOOD: max(math.log(good / (1 - bad)), 0.0),
                BAD: min(math.log((1 - good) / bad), 0.0),
                ABSTAIN: 0.0,
            }
            for good, bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: str) -> str:
        """SQL for the probability of good, given the array column `votes`."""
        terms = (
            f"{literal([adds[BAD], adds[ABSTAIN], adds[GOOD]])}[{votes}[{rule}] + 1]"
            for rule, adds in enumerate(self.evidence())
        )
        return (
            f"1 / (1 + exp(-({' + '.join([literal(self.prior_log_odds()), *terms])})))"
        )


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """For every row's `doc_id` and `text`: the base measures, `base_failed`, `kept`, `quality` and `votes`.

    `quality` is the posterior probability that the document is good, and `votes` holds 1, 0 or -1 per rule. A
    document fails the base check if it has under `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` percent of them
    lie in repeated phrases. Any other is kept if its quality is at least `min_quality`, even if some rules object.

    A null or empty text has no words, so it fails the base check. Repeated rows and null ids each count and get a
    row of their own. Other columns are ignored, and no rows give no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"the label model takes 1 to {MAX_RULES} rules")
    base = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    voted = materialize_result(
        compute_text_metrics(docs).selectExpr(
            *base, f"array({', '.join(rule.vote for rule in rules)}) AS votes"
        )
    )
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    scored = with_sql_columns(
        voted,
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
        quality=fit_label_model(patterns, len(rules)).posterior("votes"),
    )
    kept = f"NOT base_failed AND quality >= {literal(float(min_quality))} AS kept"
    return scored.selectExpr(*base, "base_failed", kept, "quality", "votes")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """`doc_id` and the counts that rules vote on, taken from the whole text in one pass without a shuffle.

    Words are runs of anything but ASCII white space, and lines count if they hold a word. `n_dup_lines` equal an
    earlier line. `n_repeat_words` lie in a three-word window that the text has more than once, and `n_echoes`
    equal the word before them. Repeated windows are found by sorting, so a long text costs n log n.
    """
    parts = docs.selectExpr(
        "doc_id",
        f"{TEXT_EXPR} AS text",
        f"{WORDS_EXPR} AS words",
        f"filter(split({TEXT_EXPR}, '\\n'), line -> {has_word('line')}) AS lines",
    )
    window = "struct(concat_ws(' ', words[start], words[start + 1], words[start + 2]) AS phrase, start)"
    starts = "slice(sequence(0, size(words)), 1, greatest(size(words) - 2, 0))"
    windows = with_sql_columns(
        parts, windows=f"sort_array(transform({starts}, start -> {window}))"
    )
    neighbours = "get(windows, at - 1).phrase, get(windows, at + 1).phrase"
    repeated = f"filter(windows, (each, at) -> each.phrase IN ({neighbours}))"
    covered = (
        f"flatten(transform({repeated}, each -> sequence(each.start, each.start + 2)))"
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({covered}))",
        "n_echoes": "size(filter(words, (word, at) -> word = get(words, at - 1)))",
        "n_letters": f"length(regexp_replace(text, {literal(r'[^\p{L}\p{M}]+')}, ''))",
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_punctuation_runs": _count_matches(r"\p{Punct}{2,}"),
        "n_letter_words": _count_matches(r"\p{L}\S*"),
        "n_stop_words": f"size(filter(words, word -> {is_one_of('word', STOP_WORDS)}))",
    }
    return windows.selectExpr(
        "doc_id",
        *(f"CAST({formula} AS bigint) AS {name}" for name, formula in counts.items()),
    )


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Run expectation-maximisation on the number of documents per pattern of votes, until nothing moves.

    A model that has not settled is never returned: after `MAX_ITERATIONS` the fit fails instead.
    """
    counted = sorted(patterns.items())
    model = _m_step([], rule_count)
    for _ in range(MAX_ITERATIONS):
        evidence, prior = model.evidence(), model.prior_log_odds()
        expected = []
        for votes, count in counted:
            good = 1 / (
                1
                + math.exp(
                    -prior - sum(adds[vote] for adds, vote in zip(evidence, votes))
                )
            )
            expected.append((votes, count * good, count * (1 - good)))
        previous = model
        model = _m_step(expected, rule_count)
        if (
            math.dist(_flatten_parameters(previous), _flatten_parameters(model))
            < TOLERANCE
        ):
            return model
    raise ArithmeticError(
        f"the rules' accuracies did not settle in {MAX_ITERATIONS} iterations"
    )


def _m_step(
    expected: Sequence[tuple[tuple[int, ...], float, float]], rule_count: int
) -> LabelModel:
    """The most probable model, given each pattern's expected numbers of good and bad documents."""

    def rate(hits: float, misses: float, prior: float) -> float:
        return (hits + PRIOR_DOCUMENTS * prior) / (hits + misses + PRIOR_DOCUMENTS)

    on_good = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(rule_count)]
    on_bad = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(rule_count)]
    for votes, good, bad in expected:
        for rule, vote in enumerate(votes):
            on_good[rule][vote] += good
            on_bad[rule][vote] += bad
    return LabelModel(
        rate(sum(on_good[0].values()), sum(on_bad[0].values()), PRIOR_GOOD_SHARE),
        tuple(
            rate(votes[GOOD], votes[BAD], PRIOR_ACCURACY_ON_GOOD) for votes in on_good
        ),
        tuple(rate(votes[BAD], votes[GOOD], PRIOR_ACCURACY_ON_BAD) for votes in on_bad),
    )


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad


def _count_matches(pattern: str) -> str:
    return f"regexp_count(text, {literal(pattern)})"
