"""Tests for pipeline steps with no SQL equivalent, checked against direct model calls."""

import numpy as np

from billfold.models.embedders import HashingEmbedder
from billfold.models.language import quote_context
from billfold.models.pdf import decode_plain
from billfold.plans import steps
from tests.helpers import expected_rows, rows, read_table_rows


def test_extract_document_text_matches_decoder(spark, awkward_dir):
    def try_decode(content: bytes) -> tuple[str, str | None]:
        try:
            return "".join(decode_plain(content)), None
        except ValueError as exc:
            return "", f"ValueError: {exc}"

    files = read_table_rows(awkward_dir, "invoice_files")
    expected = sorted((file["path"], *try_decode(file["content"])) for file in files)
    assert rows(steps.extract_document_text(spark, awkward_dir)) == expected


def test_embed_text_matches_normalised_embedder_output(spark, awkward_dir):
    ids, texts, vectors = zip(*rows(steps.embed_text(spark, awkward_dir)))
    assert list(zip(ids, texts)) == rows(expected_rows(awkward_dir, "build_corpus"))
    raw_vectors = np.vstack([HashingEmbedder()([text]) for text in texts])
    assert np.allclose(
        vectors, raw_vectors / np.linalg.norm(raw_vectors, axis=1, keepdims=True)
    )


def test_generate_answers_matches_language_model(spark, awkward_dir):
    prompts = rows(
        expected_rows(awkward_dir, "build_prompts"), "question_id", "user_message"
    )
    expected = [
        (i, quote_context([{"content": message}]), None) for i, message in prompts
    ]
    assert rows(steps.generate_answers(spark, awkward_dir)) == expected
