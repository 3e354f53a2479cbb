"""Tests for PDF text extraction and invoice field parsing. The corrupt files are synthetic."""

import re
import sys
import zlib
from contextlib import nullcontext
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from billfold.functions.fields import InvoiceLayout
from billfold.models.pdf import decode_plain, resolve_decoder
from billfold.operators import extraction
from billfold.plans import documents
from tests.helpers import make_df, rows_by_key, rows, read_table_rows
from tests.pdfs import INVOICE_TEXT, draw, pdf

STANDARD_FIELDS = {
    "customer_id": "CUST0042",
    "customer_name": "Asha Rao",
    "city": "New Delhi",
    "plan": "Gold",
    "billing_month": "March 2024",
    "usage_charges": "1200.00",
    "gst_amount": "216.00",
    "bill_due": "1416.00",
    "stated_bill_due": "1416.00",
}
TAX_LINE = "GST (18%): Rs 216.00"
TOTAL_LINE = "Total Amount Due: Rs 1,416.00"
# Each case is (substring of INVOICE_TEXT, replacement, expected field overrides).
VARIANTS = [
    ("", "", {}),
    ("Usage Charges", "Total Usage", {}),
    ("Total Amount Due", "Net  Payable", {}),
    (": ", "\r\n", {}),
    ("March 2024", "March\n 2024", {}),
    (
        "1,200.00",
        "1,23,456.70",
        {"usage_charges": "123456.70", "bill_due": "123672.70"},
    ),
    ("1,200.00", "-50.00", {"usage_charges": "50.00", "bill_due": "266.00"}),
    ("1,200.00", "9" * 17 + ".00", {"usage_charges": None, "bill_due": None}),
    ("1,416.00", "1,500.00", {"stated_bill_due": "1500.00"}),
    (
        TAX_LINE,
        "CGST 108.00\nSGST 108.00",
        {"gst_amount": "108.00", "bill_due": "1308.00"},
    ),
    (TAX_LINE, "GST 18.00% 216.00", {"gst_amount": "18.00", "bill_due": "1218.00"}),
    (TAX_LINE, "", {"gst_amount": None, "bill_due": None}),
    (TOTAL_LINE, "Bill Due" + " " * 50 + "9.00", {"stated_bill_due": "9.00"}),
    (TOTAL_LINE, "Bill Due" + " " * 51 + "9.00", {"stated_bill_due": None}),
    ("New Delhi", "", {"city": "Plan"}),
    ("Asha Rao", "Sam O'Neil", {"customer_name": "Sam O"}),
    ("Customer ID", "terms " * 200_000, {}),
]
PRINTABLE = st.text(st.characters(codec="cp1252", min_codepoint=32))


def test_extracts_fields_from_layout_variants(spark):
    texts = [
        {"path": str(case_id), "text": INVOICE_TEXT.replace(old, new)}
        for case_id, (old, new, _) in enumerate(VARIANTS)
    ]
    rows_by_path = rows_by_key(
        extraction.extract_invoice_fields(make_df(spark, "invoice_texts", texts))
    )
    for case_id, (_, _, overrides) in enumerate(VARIANTS):
        fields = rows_by_path[str(case_id)]
        actual = {
            name: None if fields[name] is None else str(fields[name])
            for name in STANDARD_FIELDS
        }
        assert actual == STANDARD_FIELDS | overrides


def test_field_labels_are_configurable(spark):
    texts_df = make_df(
        spark, "invoice_texts", [{"path": "a", "text": "K.7 Ort: Bonn\nMwSt. (x) 1.90"}]
    )
    layout = InvoiceLayout(id_prefix="K.", city="Ort", tax=["MwSt. (x)"])
    fields_df = extraction.extract_invoice_fields(texts_df, layout)
    assert rows(fields_df, "customer_id", "city", "gst_amount") == [
        ("K.7", "Bonn", Decimal("1.90"))
    ]


def test_split_tax_skips_rates(spark):
    text = "CGST 9.00% 45.00 SGST 9.00% 45.00"
    result_df = extraction.extract_split_tax(
        make_df(spark, "invoice_texts", [{"path": "a", "text": text}])
    )
    assert rows(result_df) == [("a", 2, 90, 9, 81)]


@given(st.lists(st.lists(PRINTABLE), max_size=5), st.booleans(), st.booleans())
def test_pdf_text_round_trips(pages, compress, backwards):
    texts = ["".join(line + "\n" for line in lines) for lines in pages]
    assert (
        decode_plain(pdf(*map(draw, texts), compress=compress, backwards=backwards))
        == texts
    )


def test_decodes_arrays_escapes_and_nested_parentheses():
    stream = (
        rb"BT [(Go) -20 (ld\051)] TJ (a (b) Tj \\ \200\t) Tj % (no) Tj"
        + b"\n<4869> Tj ET"
    )
    assert decode_plain(pdf(stream)) == ["Gold)\na (b) Tj \\ €\t\nHi\n"]
    assert decode_plain(pdf(draw("endstream %%EOF 1 0 obj"))) == [
        "endstream %%EOF 1 0 obj\n"
    ]


def test_flags_corrupt_files_without_failing_job(spark):
    valid_pdf = pdf(draw("one"), b"0 0 m S", draw("two"))
    contents = {
        "whole": valid_pdf,
        "empty": b"",
        "html": b"<html>",
        "cut": valid_pdf[:-3],
    }
    files_df = make_df(
        spark, "invoice_files", [{"path": p, "content": c} for p, c in contents.items()]
    )
    rows_by_path = rows_by_key(extraction.extract_document_text(files_df))
    assert list(rows_by_path.pop("whole").values()) == [
        "whole",
        "one\ntwo\n",
        3,
        False,
        None,
    ]
    for row in rows_by_path.values():
        assert (row["text"], row["n_pages"], row["unreadable"]) == ("", None, True)
    assert len({row["error"] for row in rows_by_path.values()}) == 3


def test_accepts_custom_decoder(spark):
    files_df = make_df(spark, "invoice_files", [{"path": "a", "content": b"x|y"}])
    decoded_df = extraction.extract_document_text(
        files_df, lambda content: content.decode().split("|")
    )
    assert rows(decoded_df, "text", "n_pages") == [("xy", 2)]


def test_missing_decoder_fails_fast(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "pymupdf", None)
    with pytest.raises(ImportError):
        extraction.extract_document_text(make_df(spark, "invoice_files", []), "pymupdf")
    with pytest.raises(ValueError, match="Unknown PDF decoder"):
        resolve_decoder("other")


def test_pymupdf_decoder_reads_every_page(monkeypatch):
    def fake_open(stream, filetype):
        return nullcontext(
            [SimpleNamespace(get_text=page.decode) for page in stream.split()]
        )

    monkeypatch.setitem(sys.modules, "pymupdf", SimpleNamespace(open=fake_open))
    assert resolve_decoder("pymupdf")(b"one two") == ["one", "two"]


def extract_pages_by_regex(content: bytes) -> list[str] | None:
    """Extract page text from a sample PDF using regexes instead of its cross-reference table."""
    if not (content.startswith(b"%PDF") and content.rstrip().endswith(b"%%EOF")):
        return None
    pages = []
    for page_id in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1]
    ):
        stream_id = re.search(rb"\n%s 0 obj\n.*?/Contents (\d+)" % page_id, content)[1]
        header = re.search(
            rb"\n%s 0 obj\n<< /Length (\d+)(.*?)>>\nstream\n" % stream_id, content
        )
        stream = content[header.end() :][: int(header[1])]
        stream = zlib.decompress(stream) if b"Flate" in header[2] else stream
        strings_by_line = (
            re.findall(rb"\(((?:\\.|[^\\)])*)\)", line) for line in stream.split(b"\n")
        )
        text = b"".join(
            b"".join(strings) + b"\n" for strings in strings_by_line if strings
        )
        text = re.sub(
            rb"\\(?:(\d{3})|(.))", lambda m: m[2] or bytes([int(m[1], 8)]), text
        )
        pages.append(text.decode("cp1252"))
    return pages


def test_sample_pdf_text_matches_reference_extractor(spark, large_dir):
    rows_by_path = rows_by_key(documents.extract_pdf_text(spark, large_dir))
    files = read_table_rows(large_dir, "invoice_files")
    assert len(rows_by_path) == len(files)
    for file in files:
        pages = extract_pages_by_regex(file["content"])
        row = rows_by_path[file["path"]]
        assert row["unreadable"] == (pages is None) == bool(row["error"])
        assert (row["text"], row["n_pages"]) == (
            "".join(pages or []),
            pages and len(pages),
        )
