"""Helpers for generating minimal PDFs containing synthetic test invoices."""

import zlib

INVOICE_TEXT = """Customer ID: CUST0042
Customer Name: Asha Rao
City: New Delhi
Plan: Gold
Billing Month: March 2024
Usage Charges: Rs 1,200.00
GST (18%): Rs 216.00
Total Amount Due: Rs 1,416.00
"""


def draw(text: str) -> bytes:
    """Build a PDF content stream that renders each line of `text`."""
    escaped_lines = (
        b"".join(b"\\%03o" % b if b in b"\\()" or b > 126 else bytes([b]) for b in line)
        for line in text.encode("cp1252").splitlines()
    )
    return (
        b"BT /F1 10 Tf 14 TL\n"
        + b"".join(b"(%s) Tj T*\n" % s for s in escaped_lines)
        + b"ET"
    )


def pdf(*streams: bytes, compress: bool = False, backwards: bool = False) -> bytes:
    """Build a PDF with one page per content stream; `backwards` stores page objects in reverse."""
    page_object_ids = [3 + 2 * i for i in range(len(streams))][
        :: -1 if backwards else 1
    ]
    page_refs = b" ".join(b"%d 0 R" % object_id for object_id in page_object_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Count %d >>" % (page_refs, len(streams)),
    }
    for object_id, stream in zip(page_object_ids, streams):
        data = zlib.compress(stream) if compress else stream
        header = b"/Length %d %s" % (
            len(data),
            b"/Filter /FlateDecode" if compress else b"",
        )
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        objects[object_id + 1] = b"<< %s >>\nstream\n%s\nendstream" % (header, data)

    body = b"%PDF-1.4\n"
    xref_entries = [b"0000000000 65535 f \n"]
    for object_id in sorted(objects):
        xref_entries.append(b"%010d 00000 n \n" % len(body))
        body += b"%d 0 obj\n%s\nendobj\n" % (object_id, objects[object_id])
    xref_table = b"xref\n0 %d\n%s" % (len(xref_entries), b"".join(xref_entries))
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\n" % len(xref_entries)
    return body + xref_table + trailer + b"startxref\n%d\n%%%%EOF\n" % len(body)


def make_invoice_pdf(**replacements: str) -> bytes:
    """Build the standard invoice PDF, replacing each keyword's name with its value in the text."""
    text = INVOICE_TEXT
    for old, new in replacements.items():
        text = text.replace(old, new)
    return pdf(draw(text), compress=True)
