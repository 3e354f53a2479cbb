"""Small edge-case tables with many nulls, ties, duplicates, misspellings and extreme values.

All names, questions and malformed records are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from billfold import schemas
from tests.pdfs import INVOICE_TEXT, draw, pdf

MONTHS = [datetime(2024, month, 1).strftime("%B") for month in range(1, 13)]
HEADER = ",".join(schemas.INVOICE_FIELDS.names)

EDGE_CASE_PERIODS = [
    None,
    "",
    "March",
    "Mar 2024",
    "MARCH 2023",
    "03/2024",
    "2023 May",
    "June\n2024",
]
EDGE_CASE_PERIODS += [
    "May 20234",
    "July-2022",
    "April  2024",
    "Mayday 2024",
    "x March 2024",
    "Jan 0999",
]
EDGE_CASE_AMOUNTS = [
    None,
    "0.00",
    "-250.00",
    "0.01",
    "-0.01",
    "5000.00",
    "9999999999999999.99",
]
QUESTION_PARTS = [
    *[
        "How many",
        "how  many",
        "upgraded",
        "DOWNGRADES",
        "from",
        "to",
        "from\tGold",
        "from silver",
    ],
    *[
        "Silver",
        "gold",
        "Platinum",
        "Silver→Gold",
        "gold_to_platinum",
        "in 2023",
        "2024?",
        "2024",
    ],
    *[
        "FY2024",
        "top 5",
        "0",
        "0999",
        "12345678901234567890",
        "\xa02023 ",
        "city",
        "cities",
    ],
    *[
        "specialist",
        "all",
        "Total revenue in",
        "total revenue",
        "max revenue",
        "highest revenue",
    ],
    *[
        "Top customer",
        "highest contributor",
        "which year",
        "CUST1",
        "CUST2 CUST12 CUST2",
        "CUST99",
    ],
    *["cust3", "औसत बिल", "🙂", "   ", "\n", "100%s", "upgrade", "downgrade"],
]
TEXT_REPLACEMENTS = [
    ("Asha Rao", "Sam O'Neil"),
    ("Asha Rao", "  "),
    ("New Delhi", ""),
    ("New Delhi", "  9"),
    (": ", "\r\n"),
    (": ", " - "),
    (" ", "\xa0"),
    ("March 2024", "March \n 2024"),
    ("1,200.00", "-1,23,456.70"),
    ("1,200.00", "9,999,999,999,999,999.99"),
    ("1,200.00", "99999999999999999.00"),
    ("GST (18%): Rs 216.00", "CGST 9.00% 108.00 SGST 9.00% 108.00"),
    ("GST (18%): Rs 216.00", "GST 1.00GST 2.00 IGST 123456789012345678.00 GST ,.50"),
    ("GST (18%): Rs 216.00", "no tax"),
    ("Total Amount Due: Rs 1,416.00", "Bill Due" + " " * 50 + "9.00"),
    ("Total Amount Due: Rs 1,416.00", "NetPayable" + "🙂" * 51 + "9.00"),
    ("1,416.00", "1,416.01"),
    ("CUST0042", "unknown"),
    ("CUST0042", "xCUST7y CUST8"),
    ("Customer ID", "." * 20_000),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    texts = [_random_invoice_text(rng) for _ in range(90)]
    return {
        "invoices": _random_invoices(rng),
        "invoice_texts": [
            {
                "path": rng.choice(["north/", "south/old/", ""]) + f"{i}.pdf",
                "text": text,
            }
            for i, text in enumerate([*texts, None, ""])
        ]
        + [{"path": "silent/1.pdf", "text": None}],
        "invoice_files": _random_files(rng),
        "invoice_csv_lines": _random_csv_lines(rng),
        "index_vectors": [
            _random_document(rng, i) | {"embedding": _random_vector(rng) or []}
            for i in range(1, 70)
        ],
        "incoming_vectors": _with_duplicates(
            rng,
            [
                _random_document(rng, rng.randrange(60, 80))
                | {
                    "offer_id": i,
                    "embedding": _random_vector(rng),
                    "embedded_at": _random_timestamp(rng, 3),
                }
                | ({"doc_id": None} if i % 17 == 0 else {})
                for i in rng.sample(range(500), 80)
            ],
        ),
        "questions": _with_duplicates(
            rng,
            [
                _random_question(rng, i)
                | {
                    "asked_at": _random_timestamp(rng, 4),
                    "intent_label": rng.choice([None, "other", "cities"]),
                }
                for i in range(400)
            ],
        ),
        "saved_questions": [_random_question(rng, i) for i in range(80)],
        "ask_requests": _with_duplicates(
            rng,
            [
                {
                    "request_id": i,
                    "received_at": _random_timestamp(rng, 4),
                    "body": _random_request_body(rng),
                }
                for i in range(120)
            ],
        ),
    }


def make_null_tables() -> dict[str, list[dict]]:
    """Return one row per table, with every nullable column set to null."""
    now = datetime(2024, 1, 1)
    return {
        "invoices": [{"invoice_id": 1, "received_at": now}],
        "invoice_texts": [{"path": ""}],
        "invoice_files": [
            {"path": "a.pdf", "modification_time": now, "length": 1, "content": b" "}
        ],
        "invoice_csv_lines": [
            {"file_name": "part-.csv", "line_no": 1, "line": ",,,,,,,"}
        ],
        "index_vectors": [{"doc_id": "", "embedding": []}],
        "incoming_vectors": [{"offer_id": 1, "embedded_at": now}],
        "questions": [{"question_id": 1, "asked_at": now}],
        "saved_questions": [{"question_id": 1}],
        "ask_requests": [{"request_id": 1, "received_at": now}],
    }


def _typical_or_edge_case(rng: Random, typical, edge_cases: list):
    return typical if rng.random() < 0.8 else rng.choice(edge_cases)


def _random_timestamp(rng: Random, days: int) -> datetime:
    return datetime(2023, 6, 1) + timedelta(days=rng.randrange(days))


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _random_invoices(rng: Random) -> list[dict]:
    def random_amount(typical: str) -> Decimal | None:
        value = _typical_or_edge_case(rng, typical, EDGE_CASE_AMOUNTS)
        return value and Decimal(value)

    invoices = []
    for _ in range(600):
        customer_num = rng.choice([7, rng.randrange(12), rng.randrange(70)])
        period = f"{rng.choice(MONTHS[:7] + MONTHS[8:])} {rng.choice([2023, 2024])}"
        edge_case_names = [
            None,
            "",
            " ",
            f" PERSON {customer_num + 1} ",
            f'Rao, "A{customer_num}" c\\o\nDesk é',
        ]
        invoices.append(
            {
                "customer_id": _typical_or_edge_case(
                    rng,
                    f"CUST{customer_num}",
                    [None, None, "", "cust1", "CUST1\n", "Ünï"],
                ),
                "customer_name": _typical_or_edge_case(
                    rng, f"Person {customer_num}", edge_case_names
                ),
                "city": _typical_or_edge_case(
                    rng,
                    ["Pune", "Agra"][customer_num % 2],
                    [None, "", "Pune ", "agra", "Åre"],
                ),
                "plan": _typical_or_edge_case(
                    rng, rng.choice(["Silver", "Gold", "Platinum"]), [None, "gold", ""]
                ),
                "billing_month": _typical_or_edge_case(rng, period, EDGE_CASE_PERIODS),
                "usage_charges": random_amount("100.00"),
                "gst_amount": random_amount("18.00"),
                "bill_due": random_amount("118.00"),
            }
        )
    invoices += rng.choices(invoices, k=40) + [{}, {}]
    invoices += [
        {"customer_id": "CUST500", "city": "Nowhere"},
        {"billing_month": "February 2025"},
    ]
    ids = rng.sample(range(-100, 5000), len(invoices))
    return [
        fields | {"invoice_id": invoice_id, "received_at": _random_timestamp(rng, 600)}
        for fields, invoice_id in zip(invoices, ids)
    ]


def _random_invoice_text(rng: Random) -> str:
    text = INVOICE_TEXT
    for old, new in rng.sample(TEXT_REPLACEMENTS, rng.randrange(4)):
        text = text.replace(old, new)
    return text


def _random_files(rng: Random) -> list[dict]:
    files = []
    for i in range(90):
        text = (
            INVOICE_TEXT.replace("CUST0042", f"CUST{rng.choice([7, rng.randrange(9)])}")
            .replace("March", rng.choice(MONTHS))
            .replace("Gold", rng.choice(["Silver", "Gold", "Platinum"]))
            .replace("New Delhi", rng.choice(["Pune", "Agra", "9"]))
        )
        valid_pdf = pdf(draw(INVOICE_TEXT if i % 3 == 0 else text))
        content = _typical_or_edge_case(
            rng, valid_pdf, [b"", b"<html>", valid_pdf[:-30], pdf(b"")]
        )
        edge_case_paths = [
            f"{i}.PDF",
            f"_{i}.pdf",
            f".{i}.pdf",
            f"old/{i}.pdf",
            f"_x/{i}.pdf",
            f"{i}.pdf.tmp",
        ]
        files.append(
            {
                "path": _typical_or_edge_case(
                    rng, f"bill [{i}] 100%+.pdf", edge_case_paths
                ),
                "modification_time": _random_timestamp(rng, 900),
                "length": len(content),
                "content": content,
            }
        )
    return files


def _random_csv_lines(rng: Random) -> list[dict]:
    edge_case_texts = [
        "",
        '""',
        '"Rao, A"',
        '"say ""hi"""',
        " padded ",
        '"open',
        'Sam "Bo" Lee',
        "c\\o",
    ]
    edge_case_amounts = [
        "",
        '"12.5"',
        "2.35E7",
        "-1.005",
        "+.5",
        "969.4499999999999",
        "n/a",
        "1E16",
        " 1",
    ]
    lines = []
    for _ in range(250):
        period = f"{rng.choice(MONTHS)} 2024"
        texts = [
            f"CUST{rng.choice([7, rng.randrange(30)])}",
            "Asha",
            "Pune",
            "Gold",
            period,
        ]
        fields = [_typical_or_edge_case(rng, text, edge_case_texts) for text in texts]
        fields += [
            _typical_or_edge_case(rng, "728.4", edge_case_amounts) for _ in range(3)
        ]
        line = ",".join(fields)
        lines.append(
            _typical_or_edge_case(
                rng, line, ["", HEADER, line + ",x", line[:20], *lines[-1:]]
            )
        )
    edge_case_file_names = [
        "part-2.csv.tmp",
        "Part-3.csv",
        "copy-of-part-0.csv",
        "part-1 (b)+.csv",
    ]
    return [
        {
            "file_name": _typical_or_edge_case(rng, "part-0.csv", edge_case_file_names),
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def _random_vector(rng: Random) -> list[float | None] | None:
    """Return a random, sometimes invalid vector. A coarse grid makes duplicates and ties common."""
    typical = [float(rng.randrange(3)) for _ in range(3)] + [0.0] * 61
    typical = rng.choice([typical, typical, [1.0] * 64])
    invalid_vectors = [
        [value, *typical[1:]]
        for value in (float("nan"), float("inf"), float("-inf"), None)
    ]
    return _typical_or_edge_case(
        rng, typical, [None, [], typical[:63], [*typical, 0.0], *invalid_vectors]
    )


def _random_document(rng: Random, customer_num: int) -> dict:
    return {
        "doc_id": f"customer:CUST{customer_num}",
        "kind": _typical_or_edge_case(rng, "customer", [None, "city"]),
        "entity_key": f"CUST{customer_num}",
        "text": _typical_or_edge_case(
            rng, f"About CUST{customer_num}, {rng.randrange(99)}.", [None, "", "Same"]
        ),
    }


def _random_question_text(rng: Random) -> str | None:
    typical = " ".join(rng.choices(QUESTION_PARTS, k=rng.randrange(1, 8)))
    return _typical_or_edge_case(
        rng, typical, [None, "", " \t\n", "\xa0", *["Tell me about CUST7"] * 9]
    )


def _random_request_body(rng: Random) -> str:
    return json.dumps({"question": _random_question_text(rng)})[
        : rng.choice([20, 999, 999])
    ]


def _random_question(rng: Random, question_id: int) -> dict:
    return {
        "question_id": question_id,
        "question": _random_question_text(rng),
        "embedding": _random_vector(rng),
    }
