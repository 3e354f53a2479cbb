"""Parsing and validation of raw JSON question requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.expressions import with_columns_evaluated_once
from billfold.functions.text import has_text, strip

OK = "ok"
BAD_JSON = "bad_json"
NO_QUESTION = "no_question"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add `status` and the trimmed `question` of each body such as {"question": "..."}."""
    body = F.col("body")
    # Spark coerces any JSON value to text. With string values blanked, only a string parses as ''.
    blanked = F.regexp_replace(
        body,
        rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")',
        "$1$2$3",
    )
    question = F.when(_extract_question(blanked) == "", _extract_question(body))
    parsed = with_columns_evaluated_once(
        requests, _json=_is_single_json_object(body), _member=question
    )
    text = F.when(F.col("_json"), F.col("_member"))
    status = (
        F.when(~F.col("_json"), BAD_JSON)
        .when(has_text(text), OK)
        .otherwise(NO_QUESTION)
    )
    columns = {"status": status, "question": F.when(has_text(text), strip(text))}
    return parsed.withColumns(columns).drop("_json", "_member")


def _extract_question(body: Column) -> Column:
    """Extract the last 'question' field as a string, regardless of its JSON type."""
    return F.from_json(body, "question string", _STRICT_JSON_OPTIONS)["question"]


def _is_single_json_object(body: Column) -> Column:
    """Check whether `body` is exactly one complete JSON object with no trailing content.

    Spark stops parsing after the first value, so the body is wrapped in an array, followed by a
    sentinel that it cannot contain. It must be the only element before that sentinel.
    """
    sentinel = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    values = F.from_json(wrapped, "array<struct<seal:string>>", _STRICT_JSON_OPTIONS)
    is_single_value = (F.size(values) == 2) & (F.get(values, 1)["seal"] == sentinel)
    return F.coalesce(body.rlike(r"\A\s*\{") & is_single_value, F.lit(False))
