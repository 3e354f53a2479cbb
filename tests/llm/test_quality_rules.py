import re
from collections import Counter

from pyspark.sql import functions as F

from billfold.llm import queries
from billfold.llm.documents import read_corpus_table
from billfold.llm.quality_rules import (
    first_matching_rule,
    learn_and_apply_rules,
    learn_rules,
)
from billfold.llm.text_statistics import text_statistics
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    random_text,
    sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_sample_corpus_base_statistics_match_brute_force(spark, sample_dir):
    result_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert rows(result_df, *BASE_COLUMNS) == sorted(
        reference_quality_metrics(*row) for row in sample_rows(sample_dir)
    )
    assert result_df.where("base_failed AND kept").count() == 0
    labelled_df = result_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.where("quality = 1 AND NOT base_failed AND NOT kept").count() == 0
    )


def test_repeated_word_ratio_fails_only_above_20_percent(spark):
    filler = [f"w{n}" for n in range(40)]
    corpus = [(n, " ".join(["a b c d e", *filler[:n], "a b c d e"])) for n in (39, 40)]
    corpus.append((41, "x\n \n \nx\nx \n" + random_text(1, 20)))
    result_df = learn_and_apply_rules(
        documents(spark, corpus), make_labels_df(spark, [])
    )
    assert rows(result_df, "doc_id", "n_repeat_words", "n_dup_lines", "kept") == [
        (39, 10, 0, False),
        (40, 10, 0, True),
        (41, 0, 1, True),
    ]


def test_rules_are_accurate_on_held_out_documents(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    docs_df = read_corpus_table(spark, large_dir, "documents")
    result_df = learn_and_apply_rules(docs_df, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    held_out_df = result_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    acceptance_rates = dict(
        rows(held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert acceptance_rates[0] < 0.03 and acceptance_rates[1] > 0.99


def test_learns_conjunctive_rule_from_noisy_labels(spark):
    features_df = spark.range(4000).selectExpr(
        "id AS doc_id", *(f"pmod(hash(id, {n}), 1000) / 10 AS x{n}" for n in range(4))
    )
    is_low_quality = F.expr("x0 >= 64 AND x1 < 32 OR x2 < 8")
    labels_df = features_df.select(
        "doc_id", (is_low_quality == (F.col("x3") < 3)).cast("int").alias("quality")
    )
    rules = learn_rules(features_df, labels_df, features=["x0", "x1", "x2"])
    rule_conditions = sorted(sorted(map(str, rule)) for rule in rules)
    assert rule_conditions == [["x0 >= 64", "x1 < 32"], ["x2 < 8"]]
    assert (
        features_df.where(
            first_matching_rule(rules).isNotNull() != is_low_quality
        ).count()
        == 0
    )


def test_statistics_plan_has_no_python_udf_or_shuffle_and_splits_text_once(
    spark, sample_dir
):
    plan = physical_plan(
        text_statistics(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert len(re.findall(r"regexp_extract_all\([^\[]*\[\^", plan)) == 1


def test_handles_edge_case_rows_invalid_labels_and_empty_input(
    spark, odd_docs, no_docs
):
    labels_df = make_labels_df(
        spark, [(3, 1), (3, 1), (5, 0), (5, 1), (None, 0), (6, None), (7, 9)]
    )
    result_df = learn_and_apply_rules(odd_docs, labels_df)
    assert Counter(rows(result_df, *BASE_COLUMNS)) == Counter(
        reference_quality_metrics(*row) for row in EDGE_CASE_ROWS
    )
    assert result_df.where("kept = base_failed").count() == 0
    assert learn_and_apply_rules(no_docs, labels_df).count() == 0
