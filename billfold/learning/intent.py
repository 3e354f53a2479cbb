"""Intent classification trained on labelled questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.text import has_text
from billfold.operators.skew import lookup_join
from billfold.workspace import materialize

FALLBACK_INTENT = "other"
SMOOTHING = 0.1
# Fixed-point resolution for summing log-likelihoods, which makes the sum independent of row order.
UNIT = 1e-9


def predict_intents(questions: DataFrame, train_filter: Column) -> DataFrame:
    """Predict the intent of every non-blank question with bag-of-words naive Bayes.

    Trains on the questions that have an intent_label and satisfy `train_filter`. The model is a
    table, so the vocabulary and label set can be any size. Each question gets the most likely
    label among those it shares a word with, falling back to the most frequent label.
    """
    # Normalize all numbers to one token, since specific years and customer ids don't signal intent.
    normalized = F.regexp_replace(F.lower("question"), "[0-9]+", "0")
    words = F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    label = F.when(train_filter, F.col("intent_label")).alias("label")
    non_blank = questions.filter(has_text("question"))
    tokenized = materialize(
        non_blank.select("question_id", words.alias("words"), label)
    )
    train_df = tokenized.dropna(subset="label")
    word = F.explode("words").alias("word")
    word_counts = materialize(
        train_df.select("label", word).groupBy("label", "word").count()
    )
    label_aggs = F.count("*").alias("n"), F.sum(F.size("words")).alias("n_words")
    label_stats = materialize(train_df.groupBy("label").agg(*label_aggs))
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    most_frequent_label = label_stats.agg(
        F.min_by("label", F.struct(-F.col("n"), "label"))
    ).scalar()

    # Score every word as unseen for a label, then add a correction for each word seen with it.
    occurrences = tokenized.select("question_id", F.size("words").alias("length"), word)
    unseen_log_prob = F.log(SMOOTHING / (F.col("n_words") + SMOOTHING * vocab_size))
    seen_correction = (
        F.sum((F.log1p(F.col("count") / SMOOTHING) / UNIT).cast("long")) * UNIT
    )
    predictions = (
        lookup_join(
            occurrences, word_counts, ["word"], spread_by="question_id", how="inner"
        )
        .groupBy("question_id", "length", "label")
        .agg(seen_correction.alias("seen"))
        .transform(materialize)
        .transform(lookup_join, label_stats, ["label"], spread_by="question_id")
        .withColumn(
            "cost", -(F.log("n") + F.col("length") * unseen_log_prob + F.col("seen"))
        )
        .groupBy("question_id")
        .agg(F.min_by("label", F.struct("cost", "label")).alias("likeliest"))
    )
    return tokenized.join(predictions, "question_id", "left").select(
        "question_id",
        F.col("label").isNotNull().alias("in_training"),
        F.coalesce("likeliest", most_frequent_label, F.lit(FALLBACK_INTENT)).alias(
            "predicted_intent"
        ),
    )
