"""Explicit schemas for the input and output tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
VECTOR = ArrayType(FloatType())
# Money is decimal so that sums do not depend on the order in which rows are added.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the nullable `columns`."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


INVOICE_FIELDS = schema(
    customer_id=TEXT,
    customer_name=TEXT,
    city=TEXT,
    plan=TEXT,
    billing_month=TEXT,
    usage_charges=MONEY,
    gst_amount=MONEY,
    bill_due=MONEY,
)
INVOICE_EXPORT = schema(schema(invoice_id=LONG), INVOICE_FIELDS)
INVOICES = schema(INVOICE_EXPORT, received_at=TIME)
INVOICE_FILES = schema(
    path=TEXT, modification_time=TIME, length=LONG, content=BinaryType()
)
INVOICE_TEXTS = schema(path=TEXT, text=TEXT)
INVOICE_CSV_LINES = schema(file_name=TEXT, line_no=LONG, line=TEXT)
INGESTED_INVOICES = schema(
    schema(path=TEXT),
    INVOICE_FIELDS,
    stated_bill_due=MONEY,
    unreadable=BOOLEAN,
    error=TEXT,
)

# Column order matters: revenue measure auto-detection picks the first matching column.
EVENT_FIELDS = schema(
    customer_id=TEXT,
    customer_name=TEXT,
    city=TEXT,
    plan=TEXT,
    usage_charges=MONEY,
    gst_amount=MONEY,
    bill_due=MONEY,
    billing_month=TEXT,
    billing_year=INT,
    month_num=INT,
    plan_rank=INT,
    prev_plan=TEXT,
    prev_plan_rank=INT,
    plan_change=INT,
    movement_type=TEXT,
    transition=TEXT,
    time_index=INT,
    last_seen_time=INT,
    months_since_last_seen=INT,
    is_churned=BOOLEAN,
    churn_confidence=DOUBLE,
)
CUSTOMER_SUMMARY = schema(
    customer_id=TEXT,
    total_paid=MONEY_TOTAL,
    avg_monthly_bill=DOUBLE,
    active_months=LONG,
    max_bill=MONEY,
    min_bill=MONEY,
)
CITY_SUMMARY = schema(
    city=TEXT, total_users=LONG, total_revenue=MONEY_TOTAL, avg_bill=DOUBLE
)
CITY_TOTALS = schema(CITY_SUMMARY, n_bills=LONG)

VECTORS = schema(doc_id=TEXT, kind=TEXT, entity_key=TEXT, text=TEXT, embedding=VECTOR)
VECTOR_OFFERS = schema(schema(offer_id=LONG), VECTORS, embedded_at=TIME)
STORED_VECTORS = schema(VECTORS, offer_id=LONG, embedded_at=TIME)
CELL_CENTRES = schema(cell=INT, centre=ArrayType(DOUBLE))
CELL_VECTORS = schema(VECTORS, cell=INT, distance=DOUBLE)

QUESTIONS = schema(
    question_id=LONG, question=TEXT, asked_at=TIME, embedding=VECTOR, intent_label=TEXT
)
SAVED_QUESTIONS = schema(question_id=LONG, question=TEXT, embedding=VECTOR)
ASK_REQUESTS = schema(request_id=LONG, received_at=TIME, body=TEXT)


def require_schema(df: DataFrame, expected: StructType) -> None:
    """Raise ValueError listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"expected {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("Unexpected schema: " + "; ".join(mismatches))
