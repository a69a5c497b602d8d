"""Parties, customer codes and which customers are active.

A customer code may sit on more than one party; profiles use the party with
the lowest id in binary order, which `choose_party` finds with one grouped
`min` over (id, fields) structs instead of a window, so no code's parties are
ever gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MOVEMENT_RULES, MovementRules
from ..functions.columns import non_empty
from . import movements as mv


def customer_codes(customers: DataFrame) -> DataFrame:
    """customer_id, customer_code, name ('' when null) of every party with a code."""
    return customers.filter(F.col("customer_code").isNotNull()).select(
        "customer_id", "customer_code", F.coalesce(F.col("name"), F.lit("")).alias("name")
    )


def customer_names(customers: DataFrame) -> DataFrame:
    """customer_id, customer_code, name of every party with a name."""
    return customers.filter(F.col("name").isNotNull()).select("customer_id", "customer_code", "name")


def choose_party(customers: DataFrame, keep_empty_code: bool = False) -> DataFrame:
    """One party per code: the lowest customer id. Keeps all typed columns.

    Null codes never match; the empty code is kept only on request.
    """
    fields = [c for c in customers.columns if c not in ("customer_id", "customer_code")]
    best = F.min(F.struct(F.col("customer_id"), *[F.col(c) for c in fields])).alias("_p")
    coded = F.col("customer_code").isNotNull() if keep_empty_code else non_empty("customer_code")
    return (
        customers.filter(coded)
        .groupBy("customer_code")
        .agg(best)
        .select("customer_code", F.col("_p.customer_id").alias("customer_id"), *[F.col(f"_p.{c}").alias(c) for c in fields])
    )


def duplicate_codes(customers: DataFrame) -> DataFrame:
    """Codes on two or more parties: count, the chosen (lowest) id and the others, ascending."""
    agg = (
        customers.filter(F.col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(F.count(F.lit(1)).alias("parties"), F.min("customer_id").alias("chosen_id"), F.collect_list("customer_id").alias("_ids"))
        .filter(F.col("parties") >= 2)
    )
    return agg.select(
        "customer_code",
        "parties",
        "chosen_id",
        F.array_sort(F.array_remove(F.col("_ids"), F.col("chosen_id"))).alias("other_ids"),
    )


def lookup_customers(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve (request_id, party_id, customer_code) requests; an id wins over a code.

    A code request takes the lowest id among the parties holding exactly that
    code. Unmatched requests give no row.
    """
    parties = customers.select("customer_id", "customer_code", "name")
    by_id = (
        requests.filter(F.col("party_id").isNotNull())
        .select("request_id", "party_id")
        .join(parties, F.col("party_id") == parties["customer_id"], "inner")
        .select("request_id", "customer_id", "customer_code", "name")
    )
    chosen = choose_party(parties, keep_empty_code=True)
    by_code = (
        requests.filter(F.col("party_id").isNull() & F.col("customer_code").isNotNull())
        .select("request_id", "customer_code")
        .join(chosen, "customer_code", "inner")
        .select("request_id", "customer_id", "customer_code", "name")
    )
    return by_id.unionByName(by_code).select(
        F.col("request_id").cast("long").alias("request_id"),
        "customer_id",
        "customer_code",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
    )


def sale_codes(movements: DataFrame, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """Distinct non-empty codes with at least one sale event (cancelled or not)."""
    return movements.filter(non_empty("customer_code") & mv.is_sale(rules)).select("customer_code").distinct()


def customers_with_sales(customers: DataFrame, movements: DataFrame, rules: MovementRules = DEFAULT_MOVEMENT_RULES) -> DataFrame:
    """Parties (all of a shared code) whose code has a sale movement."""
    return customers.filter(F.col("customer_code").isNotNull()).join(
        sale_codes(movements, rules), "customer_code", "left_semi"
    ).select("customer_id", "customer_code", "name")


def active_codes(codes_with_sale: DataFrame, allowlist: DataFrame | None) -> DataFrame:
    """Sale codes limited to the allowlist; `None` means no limit, an empty list keeps none."""
    if allowlist is None:
        return codes_with_sale
    return codes_with_sale.join(allowlist.select("customer_code"), "customer_code", "left_semi")


def skipped_customers(
    customers: DataFrame,
    codes_with_sale: DataFrame,
    allowlist: DataFrame,
) -> DataFrame:
    """Why eligible customers got no profile.

    `no_party`: an active code that no party holds. `no_sale`: a party code on
    the allowlist without any sale movement.
    """
    party = customers.filter(non_empty("customer_code")).select("customer_code").distinct()
    active = active_codes(codes_with_sale, allowlist)
    no_party = active.join(party, "customer_code", "left_anti").select("customer_code", F.lit("no_party").alias("reason"))
    listed = party.join(allowlist.select("customer_code"), "customer_code", "left_semi")
    no_sale = listed.join(codes_with_sale, "customer_code", "left_anti").select("customer_code", F.lit("no_sale").alias("reason"))
    return no_party.unionByName(no_sale)
