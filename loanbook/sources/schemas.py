"""Schema definitions and validation for all input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loanbook.functions.money import (
    INTEREST_PARTS,
    PAID_INTEREST_PARTS,
    PAID_PRINCIPAL_PARTS,
    PENALTY_PARTS,
    PRINCIPAL_PARTS,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE, MOMENT = DateType(), TimestampNTZType()
AMOUNT = DecimalType(12, 2)
SUM = DecimalType(18, 2)
REAL = DoubleType()


class SchemaError(ValueError):
    """A declared column is missing or cannot be cast losslessly to its declared type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LEDGER_SCHEMAS = {
    "control_values": columns(
        setting=TEXT, text_value=TEXT, date_value=DATE, id_value=LONG
    ),
    "loans": columns(
        loan_id=LONG,
        credit_line_id=LONG,
        customer_id=LONG,
        product_id=LONG,
        branch_id=LONG,
        status=TEXT,
        frequency_id=TEXT,
        start_date=DATE,
        maturity_date=DATE,
        first_default_date=DATE,
        amount=AMOUNT,
        fixed_rate=DecimalType(12, 4),
        **dict.fromkeys(PRINCIPAL_PARTS + INTEREST_PARTS + PENALTY_PARTS, AMOUNT),
    ),
    "installments": columns(
        loan_id=LONG,
        installment_no=INT,
        status=TEXT,
        start_date=DATE,
        due_date=DATE,
        payable_date=DATE,
        scheduled_principal=AMOUNT,
        scheduled_interest=AMOUNT,
        accrued_to_date=AMOUNT,
        **dict.fromkeys(PRINCIPAL_PARTS + INTEREST_PARTS, AMOUNT),
    ),
    "payments": columns(
        loan_id=LONG,
        paid_date=DATE,
        **dict.fromkeys(PAID_PRINCIPAL_PARTS + PAID_INTEREST_PARTS, AMOUNT),
    ),
    "customers": columns(
        customer_id=LONG,
        partner_account=LONG,
        tax_id=TEXT,
        national_id=TEXT,
        person_ref=TEXT,
    ),
    "credit_lines": columns(credit_line_id=LONG, authorized=AMOUNT, available=AMOUNT),
    "products": columns(product_id=LONG, product_name=TEXT),
    "frequencies": columns(frequency_id=TEXT, description=TEXT),
    "movements": columns(
        movement_id=LONG,
        loan_id=LONG,
        op_date=DATE,
        posted_at=MOMENT,
        kind=TEXT,
        amount=AMOUNT,
    ),
    "migration_xref": columns(
        kind=TEXT, legacy_loan_id=TEXT, loan_id=LONG, customer_id=LONG
    ),
}

LOG_SCHEMAS = {
    "service_runs": columns(run_id=LONG, service_id=LONG, run_ts=MOMENT, ok=FLAG),
    "deliveries": columns(
        delivery_id=LONG,
        run_id=LONG,
        object_key=LONG,
        original_request=TEXT,
        end_point=TEXT,
        error_kind=TEXT,
        error_message=TEXT,
        status_code=INT,
        reason=TEXT,
        response_text=TEXT,
        elapsed_ms=LONG,
        finished_at=MOMENT,
        audit_error=TEXT,
        audit_status_code=INT,
    ),
}

# Payments recovered after a write-off, which are recorded outside the ledger.
RECOVERIES_SCHEMA = columns(
    recovery_id=LONG, loan_id=LONG, received_date=DATE, amount=AMOUNT, channel=TEXT
)

SCHEMAS = LEDGER_SCHEMAS | LOG_SCHEMAS | {"recoveries": RECOVERIES_SCHEMA}

_INTEGER_TYPES = [ByteType(), ShortType(), INT, LONG]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select exactly the table's declared columns, upcasting narrower types.

    Raises:
        SchemaError: if any columns are missing or cannot be upcast. The message lists them all.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table_name]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
    return df.select(
        *(col(field.name).cast(field.dataType) for field in SCHEMAS[table_name])
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual in (expected, NullType())
