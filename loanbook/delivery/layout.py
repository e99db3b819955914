"""The partner's wire format: statement field mapping and JSON serialization."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit

from loanbook.functions.documents import to_json_document
from loanbook.functions.money import TOTAL_TYPE
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules

# Fields that are parsed back out of sent payloads.
LOAN_ID = "PrestamoId"
ACCOUNT_STATUS = "EstatusCuenta"
PRINCIPAL_BALANCE = "SaldoCuenta"
PAST_DUE_PRINCIPAL = "VencidoCapital"
DAYS_PAST_DUE = "DiasVencido"


@dataclass(frozen=True)
class PartnerLayout:
    """The partner's 68 fields, for statements with the standard bands and months.

    Attributes:
        lender: the lender's name, which is part of six field names and, in capitals, of one value.
        source_system: the name under which the partner knows the ledger.
    """

    lender: str = "Lender"
    source_system: str = "LEDGER"

    def check(self, rules: StatementRules) -> None:
        """Raise ``ValueError`` if the layout would omit or mislabel metrics under these rules."""
        if (rules.bands, rules.months) != (
            DEFAULT_STATEMENT_RULES.bands,
            DEFAULT_STATEMENT_RULES.months,
        ):
            raise ValueError(
                "the partner's layout carries only the standard bands and months"
            )

    def fields(self, now: datetime) -> dict[str, Column]:
        """Map field names to column expressions, using the partner's exact spelling and order."""
        lender, blank = self.lender, lit("")
        return {
            "FolioActualizacion": blank,
            "SistemaOriginaActividad": lit(self.source_system),
            "UsuarioOriginaActividad": lit(self.source_system),
            "FechaHoraCreaRegistro": blank,
            "NumeroPersonaElemento": col("person_ref"),
            f"NumeroPersonaElemento{lender}": col("person_ref"),
            "NivenAcumulado": lit("DETALLE"),
            "Segmento": lit("PROD-FIN"),
            "OrigenProducto": lit(lender.upper()),
            "IdProducto": col("product_code"),
            "Negocio": lit(0),
            "Cuenta": col("partner_account"),
            "Serie": blank,
            "NumeroTienda": col("branch_id"),
            "TipoCuenta": blank,
            "GrupoTasa": blank,
            "PlazoMaximo": col("term_days"),
            f"Identificador{lender}": col("customer_id").cast("string"),
            f"Cuenta{lender}": col("loan_id").cast("string"),
            f"SerieCuenta{lender}": blank,
            f"NumeroSucursal{lender}": lit(0),
            f"TipoCuenta{lender}": lit("0"),
            ACCOUNT_STATUS: col("account_status"),
            "LimiteCredito": col("credit_limit"),
            "PorcentajeLimiteDisponible": lit("0.00"),
            "CapacidadPago": lit("0.0"),
            "CapacidadDisponible": lit("0.0"),
            "CapacidadPagoProductoFinanciero": lit("0.0"),
            "CapacidadPagoPFUsado": lit("0.0"),
            "MotoParaDisponer": lit("0.0"),
            PRINCIPAL_BALANCE: col("principal_balance"),
            PAST_DUE_PRINCIPAL: col("past_due_principal"),
            "VencidoCapital30Dias": col("aged_30"),
            "VencidoCapital60Dias": col("aged_60"),
            "VencidoCapital90Dias": col("aged_90"),
            "VencidoCapitalMas90Dias": col("aged_over_90"),
            "SaldoInteresFinanciero": col("interest_balance"),
            "InteresMoratorio": col("penalty_balance"),
            DAYS_PAST_DUE: col("days_past_due"),
            **{
                f"PagoMes{month_no:02d}": col(name)
                for month_no, name in enumerate(DEFAULT_STATEMENT_RULES.due_columns)
            },
            "NumeroTransaccion": lit("0"),
            "IdParcialidad": blank,
            "FechaUltimoPagoCapital": col("last_principal_date"),
            "FechaUltimoPagoInteres": col("last_interest_date"),
            "FechaPrimerIncumplimiento": col("first_default_date"),
            LOAN_ID: col("loan_id").cast("string"),
            "FolioArchivoMaestro": blank,
            "FechaHoraDatos": lit(format_snapshot_timestamp(now)),
            "Rfc": col("tax_id"),
            "Curp": col("national_id"),
        }


STANDARD_LAYOUT = PartnerLayout()


def format_snapshot_timestamp(now: datetime) -> str:
    """Format the wall-clock time to the second, with the ``.000000`` suffix the partner expects."""
    return f"{now:%Y-%m-%d %H:%M:%S}.000000"


def to_partner_layout(
    statements: DataFrame, now: datetime, layout: PartnerLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Project statements onto the partner's field names, field order and constant values."""
    metric_columns = {
        name for name in statements.columns if name.startswith(("aged_", "due_m"))
    }
    if metric_columns != {
        *DEFAULT_STATEMENT_RULES.aged_columns,
        *DEFAULT_STATEMENT_RULES.due_columns,
    }:
        raise ValueError(
            "the partner's layout carries only the standard bands and months"
        )
    return statements.select(
        *(value.alias(name) for name, value in layout.fields(now).items())
    )


def to_json_messages(df: DataFrame, key_column: str = LOAN_ID) -> DataFrame:
    """Serialize each row as a ``(message_key, payload)`` pair with a JSON payload."""
    payload = to_json_document(df.columns)
    return df.select(col(key_column).alias("message_key"), payload.alias("payload"))


def extract_key_metrics(payload: Column | str) -> list[Column]:
    """Extract ``principal_balance`` and ``days_past_due`` from a JSON payload in this layout."""
    parsed = from_json(
        payload, f"{PRINCIPAL_BALANCE} {TOTAL_TYPE}, {DAYS_PAST_DUE} int"
    )
    return [
        parsed[PRINCIPAL_BALANCE].alias("principal_balance"),
        parsed[DAYS_PAST_DUE].alias("days_past_due"),
    ]
