"""Quality rules learned as a decision list, in built-in functions only.

Sequential covering (Cohen, "Fast Effective Rule Induction", 1995) grows a conjunction of
thresholds on two thirds of the labelled documents, prunes it on the other third, sets the covered
documents aside and starts again. Each step is one aggregate over all labelled documents, and only
its histogram is collected.
"""

import math
import operator
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.documents import get_consistent_labels
from billfold.llm.text_statistics import RATIOS, text_statistics
from billfold.workspace import materialize

FEATURES = ("n_words", *RATIOS)
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Thresholds lie between the bins of a logarithmic scale, which bounds the size of a histogram.
BINS_PER_DOUBLING = 8
SMALLEST_VALUE = 2**-10
SAFETY_BINS = 2


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """One CASE expression that gives the wording of the first rule to hold, or null."""
    if not rules:
        return F.lit(None).cast("string")
    branches = [(_rule_predicate(rule), " AND ".join(map(str, rule))) for rule in rules]
    return reduce(
        lambda case, branch: case.when(*branch), branches[1:], F.when(*branches[0])
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    features: Sequence[str] = FEATURES,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 2,
) -> list[Rule]:
    """Ordered rules that pick out the documents labelled 0, by their non-negative `features`.

    Learning ends with the first rule that covers fewer than `min_support` such documents, or that
    is not mostly right. Null and contradictory labels are ignored. Without both labels there are
    no rules.
    """
    examples = materialize(
        statistics.join(get_consistent_labels(labels, label), "doc_id").select(
            *features,
            "label",
            (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"),
        )
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        uncovered = examples.filter(first_matching_rule(rules).isNull())
        if not (
            rule := _prune_rule(
                dict(_grow_rule(uncovered, features, max_conditions)), min_support
            )
        ):
            break
        rules.append(rule)
    return rules


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed` (too short or too repetitive), the `rule` that rejects, and `kept`."""
    n_words = F.col("n_words")
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    judged = statistics.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | repetitive,
            "rule": first_matching_rule(rules),
        }
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def learn_and_apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from the labelled documents, and give every row its statistics and verdict.

    Rows are judged one by one on their whole text, so repeated rows and rows without an id all
    come back. Null and empty texts fail the base check. Other columns are ignored. An empty table
    gives no rows, and without labels only the base check applies.
    """
    statistics = materialize(text_statistics(docs))
    return apply_quality_rules(statistics, learn_rules(statistics, labels))


class _Coverage:
    """The labels of some examples: per fold, and in the growing fold per feature and bin."""

    def __init__(self, examples: DataFrame, features: Sequence[str]):
        bins = [
            F.floor(F.log2(F.greatest(name, F.lit(SMALLEST_VALUE))) * BINS_PER_DOUBLING)
            for name in features
        ]
        binned = examples.select("pruning", "label", F.posexplode(F.array(*bins)))
        self.growing, self.pruning = Counter(), Counter()
        self.histograms = {name: defaultdict(Counter) for name in features}
        for pruning, label, feature, bin_, n in (
            binned.groupBy(binned.columns).count().collect()
        ):
            if feature == 0:
                (self.pruning if pruning else self.growing)[label] += n
            if not pruning:
                self.histograms[features[feature]][bin_][label] += n

    def precision(self, standard_errors: int = 0) -> float:
        """The smoothed share of label 0 in the pruning fold, plus some standard errors."""
        n = self.pruning.total() + 2
        share = (self.pruning[0] + 1) / n
        return share + standard_errors * math.sqrt(share * (1 - share) / n)

    def is_convincing(self, min_support: int) -> bool:
        both = self.growing + self.pruning
        return (
            both[0] >= max(min_support, 2 * both[1])
            and self.pruning[0] >= self.pruning[1]
        )

    def best_condition(self) -> Condition | None:
        """The threshold with the greatest information gain, on the safest feature that has one.

        A feature is safe if it still gains when good documents just short of the threshold count
        as rejected. That passes over those which only happen to part the examples at hand.
        """
        options = []
        for feature, at_least in product(self.histograms, (False, True)):
            gain, threshold = max(
                self._gains(feature, at_least, margin=0), default=(0, 0)
            )
            if gain > 0:
                safe_gain, _ = max(self._gains(feature, at_least, SAFETY_BINS))
                options.append(
                    ((max(safe_gain, 0), gain), Condition(feature, at_least, threshold))
                )
        return max(options, key=operator.itemgetter(0), default=(0, None))[1]

    def _gains(
        self, feature: str, at_least: bool, margin: int
    ) -> Iterator[tuple[float, float]]:
        """The gain of each threshold, if it also took the good documents of `margin` more bins."""
        histogram = self.histograms[feature]
        covered = Counter()
        for last, following in pairwise(sorted(histogram, reverse=at_least)):
            covered += histogram[last]
            beyond = (
                range(last - margin, last)
                if at_least
                else range(last + 1, last + 1 + margin)
            )
            taken = covered.total() + sum(
                histogram.get(near, Counter())[1] for near in beyond
            )
            if covered[0]:
                lift = covered[0] * self.growing.total() / (taken * self.growing[0])
                gap = min(last, following) + 1, max(last, following)
                midway = sum(2 ** (edge / BINS_PER_DOUBLING) for edge in gap) / 2
                yield covered[0] * math.log2(lift), float(f"{midway:.3g}")


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Iterator[tuple[Rule, _Coverage]]:
    """Ever longer rules with what they cover, until no condition makes them purer."""
    rule: Rule = ()
    coverage = _Coverage(examples, features)
    while len(rule) < max_conditions and (condition := coverage.best_condition()):
        rule += (condition,)
        coverage = _Coverage(examples.filter(_rule_predicate(rule)), features)
        yield rule, coverage


def _prune_rule(grown: dict[Rule, _Coverage], min_support: int) -> Rule:
    """The shortest convincing rule that no longer one clearly beats; empty if none convinces.

    A rule that rejects no good document in either fold beats all that do, because later rules can
    still catch what it misses, while nothing brings a rejected document back.
    """
    fit = {
        rule: seen for rule, seen in grown.items() if seen.is_convincing(min_support)
    }
    flawless = [
        rule for rule, seen in fit.items() if not seen.growing[1] + seen.pruning[1]
    ]
    assured = max((seen.precision(-2) for seen in fit.values()), default=0)
    unbeaten = [rule for rule, seen in fit.items() if seen.precision(+2) >= assured]
    return next(iter(flawless + unbeaten), ())


def _rule_predicate(rule: Rule) -> Column:
    return reduce(operator.and_, (condition.holds() for condition in rule))
