"""Per-document counts and ratios that tell prose from junk, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.documents import select_id_and_text

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5

CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_outcries": r"[!?]",
}

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "outcries_per_word": ("n_outcries", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id`, the counts and the `RATIOS` of each row's whole text. All are 0 without words.

    `n_dup_lines` counts the lines with a word that equal an earlier line, `n_stutters` the words
    that equal the next one, and `n_repeat_words` the words in any five-word window that occurs
    twice or more.
    """
    # Each array is named in a step of its own and used more than once, so that it is computed once
    # per row and is not inlined into a lambda, which would compute it once per element.
    split = select_id_and_text(docs).select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        *(
            F.regexp_count("text", F.lit(p)).alias(name)
            for name, p in CHARACTER_COUNTS.items()
        ),
    )
    words, windows = F.col("words"), F.col("windows")
    hashed = split.withColumn("windows", _window_hashes(words))
    placed = F.transform(
        windows, lambda value, at: F.struct(value.alias("hash"), at.alias("at"))
    )
    ordered = hashed.withColumn(
        "ordered",
        F.when(_count_distinct(windows) < F.size(windows), F.sort_array(placed)),
    )
    marked = ordered.withColumn("repeated", _duplicate_window_starts(F.col("ordered")))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_stutters": F.size(
            F.filter(words, lambda word, at: word == F.get(words, at + 1))
        ),
        "n_repeat_words": F.coalesce(_count_covered_words(F.col("repeated")), F.lit(0)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - _count_distinct(F.col("lines")),
        **{name: F.col(name) for name in CHARACTER_COUNTS},
    }
    counted = marked.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )
    return counted.withColumns(
        {
            name: F.coalesce(F.try_divide(*parts), F.lit(0.0))
            for name, parts in RATIOS.items()
        }
    )


def _count_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    last = F.size(words) - WINDOW_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    return F.transform(
        starts, lambda at: F.xxhash64(F.slice(words, at + 1, WINDOW_WORDS))
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    """In ascending order, the starts of the sorted windows that equal a neighbour."""

    def has_twin(window: Column, rank: Column) -> Column:
        return window["hash"].isin(
            [F.get(ordered, rank + step)["hash"] for step in (-1, 1)]
        )

    return F.sort_array(F.filter(ordered, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the start of the next, and at most its own."""
    whole = F.lit(WINDOW_WORDS)
    added = F.transform(
        starts, lambda at, rank: F.least(F.get(starts, rank + 1) - at, whole)
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)
