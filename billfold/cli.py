"""Command-line interface with one subcommand per job, plus `query` to run any named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from billfold import schemas
from billfold.jobs import analytics, assistant, corrections, index, ingest, refresh
from billfold.models.hosted import HostedChat, HostedEmbedder
from billfold.models.language import quote_context
from billfold.operators.answers import CLASSIC_CONFIG, CORRECTED_CONFIG
from billfold.operators.lifecycle import billing_events
from billfold.operators.search import nearest_documents
from billfold.plans.catalog import named_queries
from billfold.session import build_session
from billfold.sources.documents import stream_documents
from billfold.sources.vector_store import edition, read_vectors
from billfold.streaming.invoices import start_pdf_ingest

ARGUMENTS = {
    "folder": {"help": "the folder of input files"},
    "invoices": {"help": "a Parquet table of invoices"},
    "questions": {
        "help": "a Parquet table with question_id, question and perhaps embedding"
    },
    "requests": {"help": "a Parquet table with request_id and a JSON body"},
    "cities": {"help": "the city summary as a CSV file or folder"},
    "customers": {"help": "the customer summary as a CSV file or folder"},
    "index": {
        "help": "the stored index; for answering, a Parquet table of vectors will do"
    },
    "output": {"help": "the folder in which the job keeps its tables"},
    "name": {"help": "a name that `list` shows"},
    "data": {"help": "the folder of input tables"},
    "options": {"nargs": "*", "metavar": "KEY=VALUE", "help": "arguments of the query"},
    "--to": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--single-file": {"action": "store_true", "help": "write one CSV file"},
    "--decoder": {"choices": ["plain", "pymupdf"], "default": "plain"},
    "--embedder": {
        "type": HostedEmbedder,
        "help": "a hosted embedding model; default: hashing",
    },
    "--refresh": {"action": "store_true", "help": "replace the whole index"},
    "--search": {
        "choices": ["cells", "exact"],
        "default": "cells",
        "help": "search the nearest of the cells kept in the output folder, or all documents",
    },
    "--model": {
        "type": HostedChat,
        "default": quote_context,
        "help": "a hosted chat model; default: quote the context",
    },
    "--classic": {
        "dest": "reading",
        "action": "store_const",
        "const": CLASSIC_CONFIG,
        "default": CORRECTED_CONFIG,
        "help": "answer in the classic reading",
    },
    "--every": {"help": "keep running and poll at this interval, such as '1 minute'"},
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of invoice PDFs into a typed table and CSV."""
    ingest.ingest_invoices(
        spark, args.folder, args.output, args.decoder, args.single_file
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the PDFs that have landed in a folder since the last run."""
    files = stream_documents(spark, args.folder)
    start_pdf_ingest(files, args.output, args.every, args.decoder).awaitTermination()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store billing events and both summaries from a folder of CSV exports."""
    analytics.load_csv_folder(spark, args.folder, args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild CSV, events, summaries and index from a folder of PDFs, resuming a stopped run."""
    tables = refresh.refresh_from_folder(
        spark, args.folder, args.output, args.decoder, args.embedder
    )
    analytics.city_overview(tables).orderBy("total_revenue", ascending=False).show()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new, late and corrected invoices into the stored events and latest invoices."""
    batch = spark.read.schema(schemas.INVOICES).parquet(args.invoices)
    corrections.merge_late_invoices(
        batch, analytics.BillingTables.at(spark, args.output).events
    )
    corrections.merge_corrections(batch, args.output)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the cities and customers of two summary files to the index."""
    index.index_summary_files(
        spark, args.cities, args.customers, args.index, args.embedder, args.refresh
    )


def _reindex(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the index in step with the invoices, embedding only what changed."""
    actions = index.refresh_index(
        spark.read.parquet(args.invoices), args.index, args.embedder
    )
    actions.groupBy("action").count().show()


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store one answer for each question."""
    questions = spark.read.parquet(args.questions).dropDuplicates(["question_id"])
    assistant.generate_hybrid_answers(questions, **_build_assistant_kwargs(spark, args))


def _respond(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one JSON response for each valid request in a log."""
    requests = spark.read.schema(schemas.ASK_REQUESTS).parquet(args.requests)
    assistant.answer_requests(requests, **_build_assistant_kwargs(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query."""
    options = dict(map(_parse_query_option, args.options))
    result = named_queries()[args.name](spark, args.data, **options)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(truncate=60)


COMMANDS: dict[str, tuple[Callable, str]] = {
    "ingest": (_ingest, "folder output --decoder --single-file"),
    "watch": (_watch, "folder output --decoder --every"),
    "load": (_load, "folder output"),
    "refresh": (_refresh, "folder output --decoder --embedder"),
    "merge": (_merge, "invoices output"),
    "index": (_index, "cities customers index --embedder --refresh"),
    "reindex": (_reindex, "invoices index --embedder"),
    "answer": (
        _answer,
        "questions invoices index output --model --embedder --classic --search",
    ),
    "respond": (
        _respond,
        "requests invoices index output --model --embedder --classic --search",
    ),
    "query": (_query, "name data options --to"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="billfold")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    if args.command == "query" and args.name not in named_queries():
        parser.error(f"there is no query {args.name}; see `billfold list`")
    logging.basicConfig()
    logging.getLogger("billfold").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    handler(build_session(), args)


def _build_assistant_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the keyword arguments shared by the assistant jobs.

    If `args.invoices` points to the output of load, refresh or merge, its events table is reused.
    """
    table = analytics.BillingTables.at(spark, args.invoices).events
    events = (
        table.read()
        if table.exists()
        else billing_events(spark.read.parquet(args.invoices))
    )
    vectors = read_vectors(spark, args.index)
    cell_search = assistant.build_cell_search(
        vectors, args.output, edition(spark, args.index)
    )
    return {
        "events": events.drop("invoice_id"),
        "vectors": vectors,
        "search": cell_search if args.search == "cells" else nearest_documents,
        "output": args.output,
        "model": args.model,
        "embedder": args.embedder,
        "reading": args.reading,
    }


def _parse_query_option(option: str) -> tuple[str, int | date | str]:
    key, _, value = option.partition("=")
    for parse in (int, date.fromisoformat):
        try:
            return key, parse(value)
        except ValueError:
            continue
    return key, value
