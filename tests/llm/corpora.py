"""Small test corpora. All text, including the PII, is synthetic."""

import os
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.helpers import read_table_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "salt word bits doc row count rank first digest content group_size kept keep_id score spans ids"
    " length offset label n_shingles component_id record_id payload words".split()
)


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ré tu sán ver ung the and ßo ing".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-5, random_text(1, 80)),
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c"),
    (3, random_text(1, 80)),
    (3, random_text(1, 80)),
    (4, "same id, lesser text"),
    (4, "same id, the greater text"),
    (None, random_text(2, 40)),
    (None, None),
    (5, random_text(3, 60_000)),
    (6, "a" * 20_000),
    (7, "one"),
    (8, "ONE"),
    (9, "no break   wide　 \x00nul 😀😀 日本語 é ́ İ ▁ <|endoftext|> it's\x85 x"),
    (10, random_text(1, 80).replace(" ", "  ")),
    (2**62, "again and " * 200),
]


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    doc_ids, texts = zip(*rows) if rows else ((), ())
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table([doc_ids, texts], schema=schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def canonical_texts_by_id(rows) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, sorted by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def sample_rows(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    name: str, texts: dict[int, str], end_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: [*encoding.ids, end_id] for doc_id, encoding in zip(texts, encodings)
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
