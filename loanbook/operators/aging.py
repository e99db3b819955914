"""Aging of outstanding principal by days past the payable date.

Aging uses only payable dates and balances and ignores statuses, so a residual balance on a paid
installment is still aged. Each band's total is rounded once, after aggregation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from loanbook.functions.dates import day
from loanbook.functions.money import (
    PRINCIPAL_PARTS,
    TOTAL_TYPE,
    from_cents,
    or_zero,
    strict_sum,
    to_cents,
)
from loanbook.rules import (
    AGING_BANDS,
    DEFAULT_STATEMENT_RULES,
    AgingBand,
    StatementRules,
)

NOT_LATE = 0


def aging_band_id(
    days_late: Column, bands: Sequence[AgingBand] = AGING_BANDS
) -> Column:
    """Return the ID of the band containing ``days_late``, or 0 if no band matches."""
    band_cases = (
        when(days_late >= band.first_day, band.band_id) for band in reversed(bands)
    )
    return coalesce(*band_cases, lit(NOT_LATE))


def is_overdue(as_of: date | None) -> Column:
    return col("payable_date") < day(as_of)


def days_late(as_of: date | None) -> Column:
    return datediff(day(as_of), "payable_date")


def assign_aging_band(
    installments: DataFrame,
    as_of: date | None,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Add ``band_id`` and ``aged_cents``, the installment's overdue principal in cents."""
    return installments.withColumns(
        {
            "band_id": aging_band_id(days_late(as_of), rules.bands),
            "aged_cents": when(
                is_overdue(as_of), to_cents(strict_sum(PRINCIPAL_PARTS))
            ),
        }
    )


def sum_aged_principal(in_band: Column, rules: StatementRules) -> Column:
    """Aggregate a band's ``aged_cents`` into a rounded amount, or 0 if the band is empty."""
    total_cents = F.sum(when(in_band, col("aged_cents")))
    return F.round(from_cents(or_zero(total_cents)), rules.aging_scale).cast(TOTAL_TYPE)


def aging_pivot(rules: StatementRules) -> list[Column]:
    """Return aggregate expressions that pivot ``assign_aging_band`` output to a total per band."""
    return [
        sum_aged_principal(col("band_id") == band.band_id, rules).alias(band.column)
        for band in rules.bands
    ]


def get_overdue_installments(
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return installments past their payable date, with days late, principal and aging band."""
    label_cases = (
        when(col("band_id") == band.band_id, band.label) for band in rules.bands
    )
    return assign_aging_band(
        installments.filter(is_overdue(as_of)), as_of, rules
    ).select(
        "loan_id",
        "installment_no",
        days_late(as_of).alias("days_late"),
        strict_sum(PRINCIPAL_PARTS).alias("principal"),
        "band_id",
        coalesce(*label_cases).alias("label"),
    )


def aging_buckets(
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return one row per loan with an overdue installment, with a principal column per band."""
    overdue_df = assign_aging_band(installments.filter(is_overdue(as_of)), as_of, rules)
    return overdue_df.groupBy("loan_id").agg(*aging_pivot(rules))


def aggregate_by_aging_band(
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return one row per band, including empty bands, for each loan with an overdue installment."""

    def aggregate_band(band: AgingBand) -> Column:
        in_band = col("band_id") == band.band_id
        return struct(
            lit(band.band_id).alias("band_id"),
            lit(band.label).alias("label"),
            count_if(in_band).alias("installments"),
            sum_aged_principal(in_band, rules).alias("principal"),
        )

    overdue_df = assign_aging_band(installments.filter(is_overdue(as_of)), as_of, rules)
    per_loan_df = overdue_df.groupBy("loan_id").agg(
        array(*map(aggregate_band, rules.bands)).alias("bands")
    )
    return per_loan_df.select("loan_id", inline("bands"))
