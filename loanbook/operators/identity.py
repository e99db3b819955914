"""Entity resolution: link customer records that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    trim,
    upper,
)

from loanbook.functions.money import total
from loanbook.operators.portfolio import get_open_portfolio
from loanbook.scaling.components import connected_components
from loanbook.scaling.slices import slice_hot_keys

LINKING_IDENTIFIERS = ("tax_id", "national_id")
PLACEHOLDER_VALUES = ("", "UNKNOWN")


def build_identity_edges(customers: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between records that share an identifier of the same type.

    Each record is linked only to the lowest customer ID with that identifier, which yields the same
    connected components as linking all pairs.
    """
    identifier_structs = (
        struct(lit(id_column).alias("kind"), upper(trim(id_column)).alias("value"))
        for id_column in LINKING_IDENTIFIERS
    )
    identifiers_df = customers.select(
        col("customer_id").alias("a"), inline(array(*identifier_structs))
    )
    identifiers_df = identifiers_df.filter(~col("value").isin(*PLACEHOLDER_VALUES))
    shared_identifiers_df = (
        identifiers_df.groupBy("kind", "value")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges_df = slice_hot_keys(identifiers_df, ["kind", "value"], ["a"]).join(
        shared_identifiers_df
    )
    return edges_df.filter(col("a") != col("b")).select("a", "b")


def customer_identity_groups(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each customer with its identity group's lowest ID, size and open principal."""
    components_df = connected_components(build_identity_edges(customers)).toDF(
        "customer_id", "component"
    )
    # A component ID is one of its members' IDs, so it cannot collide with an unlinked customer's.
    members_df = customers.join(components_df, "customer_id", "left").select(
        "customer_id", coalesce("component", "customer_id").alias("person")
    )
    open_principal = total("principal_balance").alias("debt")
    customer_debt_df = (
        get_open_portfolio(loans).groupBy("customer_id").agg(open_principal)
    )
    groups_df = (
        members_df.join(customer_debt_df, "customer_id", "left")
        .groupBy("person")
        .agg(
            F.min("customer_id").alias("group_id"),
            count("*").alias("group_size"),
            total("debt").alias("group_principal"),
        )
    )
    return (
        slice_hot_keys(members_df, ["person"], ["customer_id"])
        .join(groups_df)
        .drop("person")
    )
