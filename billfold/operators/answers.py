"""Batch question answering over billing aggregates.

All supported metrics are pre-aggregated into a small fact table. Each question is parsed into
a topic key and joined to that table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold import schemas
from billfold.functions import money
from billfold.functions import questions as rules
from billfold.functions.text import format_template, has_text, wording
from billfold.functions.tiers import TIERS
from billfold.operators import movements, revenue

# Answer templates, keyed by rule.
ANSWER_TEMPLATES = {
    "movement": "{n_events} customers {direction}d{plans_clause}{year_clause}.",
    "cities": "The cities are: {cities}",
    "year_revenue": "Total revenue in {asked_year} is {amount}",
    "best_year": "The highest revenue was in {result_year} with {amount}",
    "top_customer": (
        "Customer ID {customer_id} is the highest contributor with total payment of {amount}"
    ),
}
CLAUSE_TEMPLATES = {
    "plans_clause": " from {from_plan} to {to_plan}",
    "year_clause": " in {asked_year}",
}
UNSUPPORTED_ANSWER = "This analytical question is not supported yet."

PARSED_COLUMNS = ("rule", "asked_year", "direction", "from_plan", "to_plan")
RESULT_SCHEMA = schemas.schema(
    n_events=schemas.LONG,
    n_customers=schemas.LONG,
    cities=schemas.TEXT,
    result_year=schemas.INT,
    customer_id=schemas.TEXT,
    amount=schemas.MONEY_TOTAL,
)
FACT_SCHEMA = schemas.schema(schemas.schema(topic=schemas.TEXT), RESULT_SCHEMA)


@dataclass(frozen=True)
class QuestionConfig:
    """Options for parsing questions and computing their metrics.

    measure: the column summed for yearly revenue, or 'auto'.
    steps: count only plan movements of exactly this many tiers.
    directed: whether 'from A to B' excludes movements from B to A.
    plan_order: 'text' or 'tier'; see `extract_plan_mentions`.
    loose_year: whether any number can be parsed as the year; see `extract_year_mention`.
    """

    measure: str = "bill_due"
    steps: int | None = None
    directed: bool = True
    plan_order: str = "text"
    loose_year: bool = False
    city_words: Sequence[str] = ("city", "cities")
    tiers: Sequence[str] = TIERS


# The default: interprets questions as users intend them.
CORRECTED_CONFIG = QuestionConfig()
# The assistant's legacy behaviour, for results that must match previously reported figures.
# It reports tax as yearly 'revenue' and misses movements between Silver and Platinum.
CLASSIC_CONFIG = QuestionConfig(
    measure=revenue.AUTO,
    steps=1,
    directed=False,
    plan_order="tier",
    loose_year=True,
    city_words=("city",),
)


def parse_questions(
    questions: DataFrame, config: QuestionConfig = CORRECTED_CONFIG
) -> DataFrame:
    """Add PARSED_COLUMNS. Direction and plans are set only for plan movement questions."""
    lowered = F.col("_lowered")
    is_movement = F.col("rule") == "movement"
    plans = rules.extract_plan_mentions(lowered, config.tiers, config.plan_order)
    return (
        questions.withColumn("_lowered", F.lower("question"))
        .withColumn(
            "asked_year", rules.extract_year_mention(lowered, config.loose_year)
        )
        .withColumn(
            "rule",
            rules.match_question_rule(lowered, F.col("asked_year"), config.city_words),
        )
        .withColumn("direction", F.when(is_movement, rules.extract_direction(lowered)))
        .withColumn("_plans", F.when(is_movement, plans))
        .select(*questions.columns, "rule", "asked_year", "direction", "_plans.*")
    )


def billing_facts(
    events: DataFrame, config: QuestionConfig = CORRECTED_CONFIG
) -> DataFrame:
    """Build the fact table, with one row per topic that has data.

    The row count is bounded by years times plan pairs. A single row holds all cities, because
    every answer about cities needs the full list.
    """
    year = F.col("billing_year")
    from_plan = F.lower("prev_plan")
    to_plan = F.lower("plan")
    movement_topics = [
        _build_topic_key(
            config, F.lit("movement"), topic_year, F.col("movement_type"), *plans
        )
        for topic_year in (year, None)
        for plans in ((from_plan, to_plan), ())
    ]
    movement_facts = (
        movements.filter_movement(events, steps=config.steps)
        .withColumn("topic", F.explode(F.array_distinct(F.array(*movement_topics))))
        .groupBy("topic")
        .agg(*movements.movement_count_aggregates())
    )
    return movement_facts.unionByName(
        _compute_revenue_facts(events, config), allowMissingColumns=True
    )[FACT_SCHEMA.names]


def _compute_revenue_facts(events: DataFrame, config: QuestionConfig) -> DataFrame:
    """Compute the city list, yearly revenue, best year and top customer in a single scan."""
    city, year, customer = keys = [
        F.col(name) for name in ("city", "billing_year", "customer_id")
    ]
    totals = (
        revenue.select_measure(events, config.measure)
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            money.total("measure").alias("revenue"),
            money.total("bill_due").alias("paid"),
        )
    )

    def build_topic(rule: str, *key_parts: Column) -> Column:
        return _build_topic_key(config, F.lit(rule), *key_parts)

    topics = (
        F.when(city.isNotNull(), F.array(build_topic("cities")))
        .when(
            year.isNotNull(),
            F.array(build_topic("year_revenue", year), build_topic("best_year")),
        )
        .when(customer.isNotNull(), F.array(build_topic("top_customer")))
    )
    amount = F.when(year.isNotNull(), F.col("revenue")).when(
        customer.isNotNull(), F.col("paid")
    )
    result_struct = F.struct(
        year.alias("result_year"), customer, amount.alias("amount")
    )
    city_list = F.when(
        F.count(city) > 0, F.array_join(F.sort_array(F.collect_list(city)), ", ")
    )
    top_result = F.min_by(result_struct, F.struct(-amount, year, customer))
    return (
        totals.withColumn("topic", F.explode(topics))
        .groupBy("topic")
        .agg(top_result.alias("best"), city_list.alias("cities"))
        .select("topic", "cities", "best.*")
    )


def look_up_results(
    questions: DataFrame, facts: DataFrame, config: QuestionConfig = CORRECTED_CONFIG
) -> DataFrame:
    """Join questions to facts, adding PARSED_COLUMNS and the RESULT_SCHEMA columns.

    Counts and sums default to 0 when no fact matches.
    """
    rule = F.col("rule")
    year = F.when(rule.isin("movement", "year_revenue"), F.col("asked_year"))
    topic = _build_topic_key(
        config, rule, year, F.col("direction"), F.col("from_plan"), F.col("to_plan")
    )
    default_count = F.when(rule == "movement", 0)
    is_year_revenue = rule == "year_revenue"
    return (
        parse_questions(questions, config)
        .select("*", topic)
        .join(facts, "topic", "left")
        .withColumns(
            {
                "n_events": F.coalesce("n_events", default_count),
                "n_customers": F.coalesce("n_customers", default_count),
                "cities": F.coalesce("cities", F.when(rule == "cities", "")),
                "result_year": F.coalesce(
                    "result_year", F.when(is_year_revenue, year.try_cast("int"))
                ),
                "amount": F.coalesce("amount", F.when(is_year_revenue, 0)),
            }
        )
        .drop("topic")
    )


def format_answers(results: DataFrame) -> DataFrame:
    """Add an `answer` column by rendering each typed result with its rule's template."""
    clauses = {
        name: F.coalesce(format_template(clause), F.lit(""))
        for name, clause in CLAUSE_TEMPLATES.items()
    }
    answer_exprs = [
        F.when(F.col("rule") == rule, format_template(template, **clauses))
        for rule, template in ANSWER_TEMPLATES.items()
    ]
    return results.withColumn(
        "answer", F.coalesce(*answer_exprs, F.lit(UNSUPPORTED_ANSWER))
    )


def compute_analytical_results(
    questions: DataFrame, events: DataFrame, config: QuestionConfig = CORRECTED_CONFIG
) -> DataFrame:
    """Compute typed results for each question from the billing events."""
    return look_up_results(questions, billing_facts(events, config), config)


def answer_analytical_questions(
    questions: DataFrame, events: DataFrame, config: QuestionConfig = CORRECTED_CONFIG
) -> DataFrame:
    """Return the questions with the matched `rule` and a formatted `answer`."""
    answered = format_answers(compute_analytical_results(questions, events, config))
    return answered.select(*questions.columns, "rule", "answer")


def _build_topic_key(
    config: QuestionConfig,
    rule: Column,
    year: Column | None = None,
    direction: Column | None = None,
    *plans: Column,
) -> Column:
    """Build the join key for questions and facts, such as 'movement/2024/upgrade/silver/gold'."""
    if plans and not config.directed:
        plans = F.least(*plans), F.greatest(*plans)
    parts = [
        part.cast("string")
        for part in (rule, year, direction, *plans)
        if part is not None
    ]
    return F.concat_ws("/", *parts).alias("topic")


def question_coverage(
    questions: DataFrame, config: QuestionConfig = CORRECTED_CONFIG
) -> DataFrame:
    """Summarize non-blank questions by route and rule, with each group's most frequent wording."""
    wording_counts = (
        questions.filter(has_text("question"))
        .groupBy(F.lower("question").alias("question"))
        .agg(F.count("*").alias("n"))
    )
    frequency_sort_key = F.struct(-F.col("n"), "question")
    total_questions = F.sum("n_questions").over(Window.partitionBy())
    return (
        parse_questions(wording_counts, config)
        .groupBy(rules.tag_intent("question").alias("route"), "rule")
        .agg(
            F.sum("n").alias("n_questions"),
            F.count("*").alias("n_wordings"),
            F.min(frequency_sort_key)["question"].alias("top_wording"),
            F.max("n").alias("top_count"),
        )
        .withColumn("share", money.ratio(F.col("n_questions"), total_questions))
        .select(
            "route",
            "rule",
            "n_questions",
            "share",
            "n_wordings",
            "top_wording",
            "top_count",
        )
    )


def find_frequent_questions(
    questions: DataFrame, min_share: float = 0.003
) -> DataFrame:
    """Return the wordings that account for at least `min_share` of the non-blank questions."""
    non_blank = questions.filter(has_text("question"))
    return (
        non_blank.groupBy(wording("question").alias("wording"))
        .agg(F.count("*").alias("n_asked"))
        .withColumn("n_total", non_blank.agg(F.count("*")).scalar())
        .filter(F.col("n_asked") >= min_share * F.col("n_total"))
    )
