"""Tests for jobs that call a language model, using synthetic questions, prompts and replies."""

import json
import sys
from types import SimpleNamespace

import pytest

from billfold.jobs.completions import complete_prompts
from billfold.models.hosted import HostedChat
from billfold.models.language import NOT_IN_CONTEXT, quote_context
from billfold.operators.inference import (
    build_prompts,
    generate_answers,
    suppress_ungrounded_answers,
)
from billfold.plans import assistant
from tests.helpers import (
    calls,
    with_call_log,
    expected_rows,
    reference_parse_request,
    rows_by_key,
    rows,
    stopped_at,
    read_table_rows,
    write_tables,
)

SYSTEM_PROMPT = (
    "You are a telecom analytics assistant. Answer using ONLY the given context. "
    "If the answer is not in the context, say so."
)


def make_prompts(spark, questions, context="Pune has 2 users.\nAgra has 3 users."):
    question_rows = [
        (question_id, question, context)
        for question_id, question in enumerate(questions)
    ]
    return build_prompts(
        spark.createDataFrame(
            question_rows, "question_id long, question string, context string"
        )
    )


def test_stub_model_quotes_context_or_returns_fallback(spark):
    answers_df = generate_answers(
        make_prompts(spark, ["And agra?", "Has Goa any users?"]), quote_context
    )
    assert rows(answers_df, "question_id", "answer") == [
        (0, "Agra has 3 users."),
        (1, NOT_IN_CONTEXT),
    ]


def test_hosted_chat_sends_both_messages_and_returns_first_choice(spark):
    def create(model, messages):
        replies = [json.dumps([model, messages]), "second"]
        choices = [
            SimpleNamespace(message=SimpleNamespace(content=reply)) for reply in replies
        ]
        return SimpleNamespace(choices=choices)

    client = SimpleNamespace(
        chat=SimpleNamespace(completions=SimpleNamespace(create=create))
    )
    answers_df = generate_answers(
        make_prompts(spark, ["Q"], "C"), HostedChat("small", lambda: client)
    )
    user_message = {"role": "user", "content": "Context:\nC\n\nQuestion:\nQ"}
    assert json.loads(answers_df.first().answer) == [
        "small",
        [{"role": "system", "content": SYSTEM_PROMPT}, user_message],
    ]


def test_missing_client_library_fails_fast(monkeypatch):
    monkeypatch.setitem(sys.modules, "openai", None)
    with pytest.raises(ImportError):
        HostedChat("small")


def test_retries_only_failed_prompts(spark, tmp_path):
    def flaky_model(messages):
        return {"a": "first", "b": ""}[messages[1]["content"][-1]]

    prompts_df = make_prompts(spark, "aabc")
    path = str(tmp_path / "completions")
    log_path = tmp_path / "calls"
    first_run_df = complete_prompts(
        prompts_df, with_call_log(flaky_model, log_path), path
    )
    assert rows(first_run_df, "question", "answer", "error") == [
        ("a", "first", None),
        ("a", "first", None),
        ("b", None, "The model returned no text"),
        ("c", None, "KeyError: 'c'"),
    ]
    assert len(calls(log_path)) == 3
    retry_df = complete_prompts(
        prompts_df, with_call_log(lambda _: "second", log_path), path
    )
    assert (
        rows(retry_df, "answer", "error")
        == [("first", None)] * 2 + [("second", None)] * 2
    )
    assert len(calls(log_path)) == 2


def test_restart_skips_model_calls_for_committed_batches(spark, tmp_path):
    prompts_df = make_prompts(spark, "abcdefghijkl")
    path = str(tmp_path / "completions")
    model = with_call_log(
        lambda messages: messages[1]["content"][-1], tmp_path / "calls"
    )
    with stopped_at("completions", after=True):
        complete_prompts(prompts_df, model, path, per_instalment=4)
    assert 0 < len(calls(tmp_path / "calls")) < 12
    answers_df = complete_prompts(prompts_df, model, path, per_instalment=4)
    assert rows(answers_df, "question", "answer") == [
        (letter, letter) for letter in "abcdefghijkl"
    ]
    assert len(calls(tmp_path / "calls")) == 12


def test_suppresses_answers_with_ungrounded_values(spark):
    unsupported_by_reply = {
        "CUST7 paid 1,200 in 2024, at most 10.5.": [],
        "Nothing is known.": [],
        "CUST8 paid 1200.00.": ["CUST8"],
        "CUST7 paid 7": ["7"],
        "CUST7 paid -1200, and at least 120.00.": ["-1200", "120"],
        "cust7 paid at least -120 in 2024-2024.": [],
        "CUST7 paid 12, or 10.05.": ["12", "10.05"],
        None: None,
    }
    context = "CUST7 paid 1200.00, with a max bill of 10.50 and min bill of -120.00."
    answers = [(context, "In 2024?", reply, reply) for reply in unsupported_by_reply]
    schema = "context string, question string, answer string, reply string"
    for row in suppress_ungrounded_answers(
        spark.createDataFrame(answers, schema)
    ).collect():
        assert row.unsupported == unsupported_by_reply[row.reply]
        assert row.answer == (NOT_IN_CONTEXT if row.unsupported else row.reply)


def test_grounding_check_covers_every_rag_question(spark, awkward_dir):
    routes = rows(expected_rows(awkward_dir, "route_questions"), "question_id", "route")
    checked_df = assistant.checked_answers(
        spark, awkward_dir, model=lambda _: "It is 31337."
    )
    assert rows(checked_df) == [
        (i, NOT_IN_CONTEXT, ["31337"], None) for i, route in routes if route == "RAG"
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_builds_prompts_for_saved_questions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    contexts = dict(
        rows(expected_rows(data_dir, "retrieve_context"), "question_id", "context")
    )
    saved_questions = {
        row["question_id"]: row["question"] or ""
        for row in read_table_rows(data_dir, "saved_questions")
    }
    answers_df = assistant.retrieval_answers(spark, data_dir)
    assert rows(answers_df.filter("answer != ''").drop("answer")) == [
        (i, SYSTEM_PROMPT, f"Context:\n{contexts[i]}\n\nQuestion:\n{question}", None)
        for i, question in sorted(saved_questions.items())
        if question.strip(" \t\n\v\f\r")
    ]


@pytest.mark.parametrize(
    ("data", "approximate"), [("awkward_dir", False), ("sample_dir", True)]
)
def test_each_question_is_routed_and_answered_once(
    spark, request, tmp_path, data, approximate
):
    data_dir = request.getfixturevalue(data)
    if approximate:
        request.getfixturevalue("tiny_tasks")
    questions = {
        row["question_id"]: row for row in read_table_rows(data_dir, "questions")
    }
    reference_dir = write_tables(
        tmp_path,
        saved_questions=list(questions.values()),
        index_vectors=read_table_rows(data_dir, "index_vectors"),
    )
    contexts = rows_by_key(expected_rows(reference_dir, "retrieve_context"))
    expected = rows_by_key(expected_rows(data_dir, "stream_question_answers"))
    answers = rows_by_key(assistant.hybrid_answers(spark, data_dir))
    recall_hits = []

    assert answers.keys() == questions.keys()
    for i, route, analytical_answer, context, answer in map(
        dict.values, answers.values()
    ):
        if i not in expected:
            assert (route, analytical_answer, context, answer) == (None,) * 4
            continue
        assert (route, analytical_answer) == (
            expected[i]["route"],
            expected[i]["answer"],
        )
        if route == "RAG":
            assert answer and (approximate or context == contexts[i]["context"])
            recall_hits += [
                text in context for text in contexts[i]["context"].split("\n")
            ]
        else:
            assert (context, answer) == (None, analytical_answer)
    assert sum(recall_hits) >= 0.93 * len(recall_hits)


@pytest.mark.parametrize(
    ("data", "approximate"), [("awkward_dir", True), ("sample_dir", False)]
)
def test_every_valid_request_gets_one_response(
    spark, request, tmp_path, data, approximate
):
    data_dir = request.getfixturevalue(data)
    if approximate:
        request.getfixturevalue("tiny_tasks")
    parsed_requests = {
        r["request_id"]: reference_parse_request(r["body"])
        for r in read_table_rows(data_dir, "ask_requests")
    }
    reference_dir = write_tables(
        tmp_path / "expected",
        questions=[
            {"question_id": i, "question": text}
            for i, (_, text) in parsed_requests.items()
        ],
        invoices=read_table_rows(data_dir, "invoices"),
    )
    expected = {
        i: rest
        for i, *rest in rows(expected_rows(reference_dir, "stream_question_answers"))
    }
    result_rows = rows(assistant.answer_ask_requests(spark, data_dir, str(tmp_path)))

    assert [row[:-1] for row in result_rows] == [
        (i, *parsed, *expected.get(i, (None, None)))
        for i, parsed in sorted(parsed_requests.items())
    ]
    responses = {
        row[0]: json.loads(row[-1]) for row in result_rows if row[-1] is not None
    }
    assert responses.keys() == expected.keys()
    for i, (_, analytical_answer) in expected.items():
        reply = responses[i]["answer"]
        assert reply and responses[i] == {"answer": analytical_answer or reply}
    text = "".join(
        file.read_text("utf-8") for file in tmp_path.glob("responses/000001/*.json")
    )
    records = [json.loads(line) for line in text.split("\n") if line]
    written_responses = [
        (record["request_id"], record["response"]) for record in records
    ]
    assert sorted(written_responses) == sorted(responses.items())
    rejected_rows = rows(
        spark.read.parquet(f"{tmp_path}/rejected_requests/v*"), "request_id", "status"
    )
    assert rejected_rows == [row[:2] for row in result_rows if row[0] not in expected]
