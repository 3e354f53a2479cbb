"""Batch LLM inference with a persistent completion cache."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold import schemas
from billfold.models.language import LanguageModel
from billfold.operators.increments import filter_new_rows
from billfold.operators.inference import generate_answers
from billfold.operators.skew import lookup_join
from billfold.sources.versioned import VersionedTable
from billfold.workspace import materialize

COMPLETIONS_SCHEMA = schemas.schema(
    prompt_key=schemas.TEXT, answer=schemas.TEXT, error=schemas.TEXT
)
# Caps the batch count; a very large backlog increases the batch size instead.
MAX_BATCHES = 100


def completions_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, COMPLETIONS_SCHEMA, key=["prompt_key"])


def complete_prompts(
    prompts: DataFrame, model: LanguageModel, path: str, per_instalment: int = 250_000
) -> DataFrame:
    """Add `answer` and `error` to the prompts, caching completions in the table at `path`.

    Duplicate prompts share one model call. Completions are committed in batches, so a restart
    calls the model only for prompts with no cached answer, including those that failed.
    The cache key includes the model's `name` attribute, so answers are not shared across names.
    """
    table = completions_table(prompts.sparkSession, path)
    message_columns = ["system_message", "user_message"]
    key_json = F.to_json(F.array(F.lit(getattr(model, "name", "")), *message_columns))
    keyed_prompts = materialize(prompts.withColumn("prompt_key", F.sha2(key_json, 256)))

    n_batches = min(math.ceil(keyed_prompts.count() / per_instalment), MAX_BATCHES)
    unique_prompts = keyed_prompts.select(
        "prompt_key", *message_columns
    ).dropDuplicates(["prompt_key"])
    pending = filter_new_rows(
        unique_prompts, table.read().filter("answer IS NOT NULL"), "prompt_key"
    )
    batches = [pending]
    if n_batches > 1:
        batch_id = F.pmod(F.xxhash64("prompt_key"), n_batches)
        pending = materialize(pending.withColumn("instalment", batch_id), "instalment")
        batches = [pending.filter(F.col("instalment") == n) for n in range(n_batches)]
    for batch in batches:
        table.upsert(generate_answers(batch, model))

    answered = lookup_join(
        keyed_prompts, table.read(), ["prompt_key"], spread_by="question_id"
    )
    return answered.select(*prompts.columns, "answer", "error")
