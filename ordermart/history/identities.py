"""Identity resolution: link accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, lit

from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup
from ordermart.operators.relational import union_all
from ordermart.sources.scratch import materialize


def resolve_identities(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign each account an ``identity_id``: the minimum id among accounts transitively linked by person ids.

    Each account is represented by its minimum person id (``customer_unique_id``). Only accounts with multiple
    person ids produce edges, so connected components runs on a small subset of the data.
    """
    id_pairs = union_all(
        df.select("customer_id", "customer_unique_id") for df in (customers, updates)
    )
    min_id = F.min("customer_unique_id")
    max_id = F.max("customer_unique_id")
    accounts = materialize(
        id_pairs.groupBy("customer_id").agg(
            min_id.alias("node"), (min_id < max_id).alias("bridges")
        )
    )
    edges = lookup(id_pairs, accounts.filter("bridges"), "customer_id")
    components = materialize(
        connected_components(edges.select("node", "customer_unique_id").toDF("a", "b"))
    )

    with_component = lookup(accounts, components, "node", "left")
    members = materialize(
        with_component.select(
            "customer_id", coalesce("component", "node").alias("component")
        )
    )
    per_identity = members.unionByName(components, allowMissingColumns=True).groupBy(
        "component"
    )
    identities = per_identity.agg(
        F.min("customer_id").alias("identity_id"),
        count("customer_id").alias("account_count"),
        greatest(count("node"), lit(1)).alias("person_id_count"),
    )
    return lookup(members, identities, "component").drop("component")
