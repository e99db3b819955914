"""Portfolio-level aggregations of statement figures by product, branch, customer and cohort."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    grouping,
    last_day,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from loanbook.functions.codes import is_not_cancelled, is_open
from loanbook.functions.dates import day, month_start, calendar_months_between
from loanbook.functions.money import TOTAL_TYPE, or_zero, safe_divide, total
from loanbook.operators.aging import aging_buckets
from loanbook.operators.delinquency import with_days_past_due
from loanbook.operators.dues import compute_monthly_dues
from loanbook.operators.payments import payment_activity, with_last_payment_dates
from loanbook.operators.profile import BALANCE_COLUMNS, with_balances
from loanbook.operators.statement import with_schedule_figures
from loanbook.rules import DEFAULT_STATEMENT_RULES, StatementRules
from loanbook.scaling.joins import IdSet, null_safe_join
from loanbook.sources.folders import materialize

AT_RISK_DAYS = (30, 60, 90)
WORKLIST_LENGTH = 5


def get_open_portfolio(loans: DataFrame) -> DataFrame:
    """Return the open loans with their balances."""
    return with_balances(loans.filter(is_open()))


def portfolio_aging_report(
    loans: DataFrame,
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Roll up open principal by aging band per branch and product, per branch, and overall."""
    aged_loans = get_open_portfolio(loans).join(
        aging_buckets(installments, as_of, rules), "loan_id", "left"
    )
    amount_columns = ["principal_balance", *rules.aged_columns]
    grain = (
        when(grouping("branch_id") == 1, "total")
        .when(grouping("product_id") == 1, "branch")
        .otherwise("branch_product")
    )
    totals = aged_loans.rollup("branch_id", "product_id").agg(
        grain.alias("grain"),
        count("*").alias("loans"),
        *(total(name).alias(name) for name in amount_columns),
    )
    return totals.select("grain", "branch_id", "product_id", "loans", *amount_columns)


def portfolio_at_risk(
    loans: DataFrame,
    installments: DataFrame,
    as_of: date,
    threshold_days: tuple[int, ...] = AT_RISK_DAYS,
) -> DataFrame:
    """Return each product's full balance of loans past due beyond each threshold, and its share."""
    balance = col("principal_balance")
    days_past_due = col("days_past_due")
    totals = (
        with_days_past_due(get_open_portfolio(loans), installments, as_of)
        .groupBy("product_id")
        .agg(
            count("*").alias("loans"),
            total(balance).alias("principal_balance"),
            *(
                total(when(days_past_due > days, balance)).alias(f"at_risk_{days}")
                for days in threshold_days
            ),
        )
    )
    shares = {
        f"share_{days}": safe_divide(f"at_risk_{days}", balance)
        for days in threshold_days
    }
    return totals.withColumns(shares)


def cash_flow_projection(
    loans: DataFrame,
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Return the amount due and its running total per statement month and product with open loans."""
    open_loans = loans.filter(is_open()).select("loan_id", "product_id")
    dues = (
        compute_monthly_dues(installments, as_of, rules)
        .join(open_loans, "loan_id")
        .groupBy("product_id", "month_no")
        .agg(
            count("*").alias("loans"),
            total("principal").alias("principal"),
            total("interest").alias("interest"),
        )
    )
    month_offsets = sequence(lit(0), lit(rules.months - 1))
    product_months = (
        open_loans.select("product_id")
        .distinct()
        .withColumn("month_no", explode(month_offsets))
    )
    first_day = month_start(as_of, col("month_no"))
    amount_due = or_zero("principal") + or_zero("interest")
    cumulative_window = Window.partitionBy("product_id").orderBy("month_no")
    return null_safe_join(
        product_months, dues, ["product_id", "month_no"], "left"
    ).select(
        "product_id",
        "month_no",
        first_day.alias("month_start"),
        last_day(first_day).alias("month_end"),
        *(or_zero(name).alias(name) for name in ("loans", "principal", "interest")),
        F.sum(amount_due)
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_due"),
    )


def customer_exposure(
    customers: DataFrame,
    loans: DataFrame,
    installments: DataFrame,
    as_of: date,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> DataFrame:
    """Aggregate open loans per customer: balances, amount due this month and worst delinquency."""
    current_month_rules = replace(rules, months=1)
    most_delinquent = F.min(
        struct((-col("days_past_due")).alias("days_ahead"), "loan_id")
    )
    exposure = (
        with_schedule_figures(
            get_open_portfolio(loans), installments, as_of, current_month_rules
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_loans"),
            *(total(name).alias(name) for name in BALANCE_COLUMNS),
            total(current_month_rules.due_columns[0]).alias("due_this_month"),
            F.max("days_past_due").alias("worst_days_past_due"),
            most_delinquent["loan_id"].alias("worst_loan_id"),
        )
    )
    return exposure.join(customers, "customer_id", "semi")


def credit_line_usage(credit_lines: DataFrame, loans: DataFrame) -> DataFrame:
    """Compare each credit line's drawn principal with its limit and its reported available credit."""
    line_totals = (
        get_open_portfolio(loans)
        .groupBy("credit_line_id")
        .agg(count("*").alias("open_loans"), total("principal_balance").alias("drawn"))
    )
    drawn = or_zero("drawn")
    limit = col("authorized")
    return credit_lines.join(line_totals, "credit_line_id", "left").select(
        "credit_line_id",
        or_zero("open_loans").alias("open_loans"),
        drawn.alias("drawn"),
        when(limit > 0, safe_divide(drawn, limit)).alias("utilization"),
        (drawn > limit).alias("over_limit"),
        (limit - drawn - col("available")).cast(TOTAL_TYPE).alias("availability_gap"),
    )


def rank_delinquent_loans(
    loans: DataFrame,
    installments: DataFrame,
    as_of: date,
    limit_per_branch: int = WORKLIST_LENGTH,
) -> DataFrame:
    """Return each branch's top delinquent open loans, ranked by past-due principal.

    Spark applies the rank limit within each task before the shuffle, so even a very large branch
    shuffles only ``limit_per_branch`` rows per task.
    """
    past_due_loans = get_open_portfolio(loans).filter(col("past_due_principal") > 0)
    rank_window = Window.partitionBy("branch_id").orderBy(
        desc("past_due_principal"), desc("days_past_due"), "loan_id"
    )
    return (
        with_days_past_due(past_due_loans, installments, as_of)
        .filter(col("days_past_due") > 0)
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= limit_per_branch)
    )


def collections_worklist(
    loans: DataFrame,
    installments: DataFrame,
    payments: DataFrame,
    as_of: date,
    limit_per_branch: int = WORKLIST_LENGTH,
) -> DataFrame:
    """Return the top delinquent loans with their last payment date, aggregating only their payments."""
    ranked_loans = materialize(
        rank_delinquent_loans(loans, installments, as_of, limit_per_branch)
    )
    activity = payment_activity(IdSet.of(ranked_loans, "loan_id").pick(payments))
    return with_last_payment_dates(ranked_loans, activity).select(
        "loan_id",
        "branch_id",
        "list_rank",
        "customer_id",
        "past_due_principal",
        "days_past_due",
        "last_principal_date",
    )


def vintage_default_curves(loans: DataFrame, as_of: date) -> DataFrame:
    """Compute the cumulative default rate of each monthly cohort for every month on book."""
    today = day(as_of)
    start_date = col("start_date")
    first_default_date = col("first_default_date")
    has_defaulted = first_default_date.between(start_date, today)
    default_month = when(
        has_defaulted, calendar_months_between(start_date, first_default_date)
    )
    cohorts = (
        loans.filter(is_not_cancelled() & (start_date <= today))
        .groupBy(
            trunc(start_date, "month").alias("cohort"), default_month.alias("month")
        )
        .count()
        .groupBy("cohort")
        .agg(
            F.sum("count").alias("loans"),
            # The map has at most one entry per month on book.
            map_from_entries(
                collect_list(when(col("month").isNotNull(), struct("month", "count")))
            ).alias("defaults"),
        )
    )
    months_on_book = explode(sequence(lit(0), calendar_months_between("cohort", today)))
    cumulative_window = Window.partitionBy("cohort").orderBy("months_on_book")
    cumulative_defaults = F.sum(or_zero(col("defaults")[col("months_on_book")])).over(
        cumulative_window
    )
    return (
        cohorts.withColumn("months_on_book", months_on_book)
        .select(
            "cohort", "months_on_book", "loans", cumulative_defaults.alias("defaulted")
        )
        .withColumn("default_rate", safe_divide("defaulted", "loans"))
    )
