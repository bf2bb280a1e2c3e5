"""Quality filtering by weak supervision, using only built-in Spark functions.

Requiring a text to pass every heuristic discards good texts over a single anomaly. Instead, each rule
votes good or bad, or abstains. Rules are assumed to be independent, each with an unknown accuracy,
and expectation-maximisation estimates these accuracies from the agreement between rules,
without labels (Ratner et al., "Data Programming", 2016). A text is kept if its posterior
probability of being good meets a threshold.

Votes are computed map-side. The model is fitted on the full dataset, but needs only the
count of each vote combination, of which there are at most 3 ** rules.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from plumbline.llm.staging import stored
from plumbline.llm.text_signals import with_signals

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_MAX_RULES = 12
# Prior for both rule accuracy and the fraction of good texts, equivalent to 8 successes in 10 observations.
_PRIOR_SHARE = 0.8
_PRIOR_TEXTS = 10
# Rules are never fully independent, so cap accuracy to stop one from dominating through agreement alone.
_MAX_ACCURACY = 0.99
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class VotingRule:
    """SQL conditions on the :mod:`~plumbline.llm.text_signals`. If neither holds, the rule abstains."""

    name: str
    bad_if: str
    good_if: str = "false"

    @property
    def vote(self) -> Column:
        """A column expression that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    VotingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    VotingRule(
        "letters",
        "n_non_letters > 0.12 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    VotingRule(
        "function_words",
        "n_function_words < 0.05 * n_words",
        "n_function_words > 0.12 * n_words",
    ),
    VotingRule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    VotingRule("capitals", "n_capitals > 0.3 * word_chars"),
    VotingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    VotingRule("vocabulary", "n_distinct_words < pow(n_words, 0.7)"),
    VotingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    VotingRule("repeated_phrases", "n_repeat_words > 0.15 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good texts) and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, counts: Mapping[tuple[int, ...], int], n_rules: int) -> "LabelModel":
        """Fit the model by expectation-maximisation from the number of texts with each vote combination."""
        model = cls(_PRIOR_SHARE, (_PRIOR_SHARE,) * n_rules)
        for _ in range(_MAX_ITERATIONS):
            posteriors = [
                (votes, count, model.probability(votes))
                for votes, count in counts.items()
            ]
            accuracies = (
                _share(
                    [
                        (count, p if votes[rule] == GOOD else 1 - p)
                        for votes, count, p in posteriors
                        if votes[rule]
                    ]
                )
                for rule in range(n_rules)
            )
            # A rule that appears worse than chance gets zero weight instead of having its votes inverted.
            clipped = tuple(
                min(max(accuracy, 0.5), _MAX_ACCURACY) for accuracy in accuracies
            )
            previous, model = model, cls(
                _share([(count, p) for _, count, p in posteriors]), clipped
            )
            if (
                math.dist(
                    (previous.good_share, *previous.accuracies),
                    (model.good_share, *model.accuracies),
                )
                < 1e-9
            ):
                break
        return model

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a text with these votes is good."""
        return 1 / (1 + math.exp(-self._log_odds(votes)))

    def probability_column(self, votes: Column) -> Column:
        """Return the posterior probability as a column expression, given an array column of votes."""
        return 1 / (1 + exp(-lit(self._log_odds(votes))))

    def _log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        return sum(
            (votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)),
            _logit(self.good_share),
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[VotingRule] = PROSE_RULES,
    min_probability: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Score every row, and return the scores and the fitted label model.

    The scores contain ``doc_id``, the signals, the rules' ``votes``, the posterior ``quality``,
    ``base_failed`` and ``kept``. The base filter always rejects texts with fewer than ten words, including
    null and empty ones, and texts with over a fifth of their words in repeated phrases. The
    ``min_probability`` threshold is inclusive. Duplicate rows are counted and scored individually, and
    other columns are ignored. Empty input returns no scores and the prior model.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(
            f"At most {_MAX_RULES} rules keep the combinations of votes few enough to collect"
        )
    signals = with_signals(
        docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    ).drop("text")
    votes_df = stored(signals, "text-signals").withColumn(
        "votes", array(*(rule.vote for rule in rules))
    )
    counts = sorted(
        (tuple(votes), count)
        for votes, count in votes_df.groupBy("votes").count().collect()
    )
    model = LabelModel.fit(dict(counts), len(rules))

    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scores = votes_df.withColumns(
        {"quality": model.probability_column(col("votes")), "base_failed": base_failed}
    )
    return (
        scores.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_probability)
        ),
        model,
    )


def _share(observations: Sequence[tuple[int, float]]) -> float:
    successes = sum(count * probability for count, probability in observations)
    return (successes + _PRIOR_SHARE * _PRIOR_TEXTS) / (
        sum(count for count, _ in observations) + _PRIOR_TEXTS
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
