"""Recommend products bought by customers with similar preferences.

A mixture model clusters customers into preference groups. Each group has its own purchase probability per product,
fitted by expectation-maximization (EM) in a few passes over the purchases. Each customer is recommended the most
probable products in their group that they have not yet bought.

The model is a table with one row per product. Customers are hash-partitioned into blocks. In each iteration, a block
receives the rows for the products its customers bought and returns partial updates for them, so product parameters are
shuffled once per block rather than once per purchase. This avoids customer-product and product-product cross joins.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.analytics.products import get_distinct_purchases
from tillhouse.models.evaluation import record_metrics
from tillhouse.operators.keyed import sum_per_key, top_n_per_key, union_all
from tillhouse.operators.ranking import with_running_total
from tillhouse.operators.skew import repartition_by_key, join_lookup
from tillhouse.scratch import stage
from tillhouse.sources.warehouse import Warehouse

RECOMMENDATIONS_TABLE = "ml.product_recommendations"

GROUPS = tuple(f"group_{number}" for number in range(16))
PASSES = 8

# The ``taste`` index of the popularity baseline, which follows the preference group indices.
POPULAR = len(GROUPS)

# Smoothing prior: each group gets this many pseudo-counts, distributed by overall product popularity.
PRIOR_PURCHASES = 200

# Cap on a customer's total purchase weight. Larger baskets are down-weighted so a shared account can't dominate a group.
FULL_BASKET = 20

# Approximate maximum number of purchases per task, plus the largest basket. Smaller blocks increase shuffle volume.
BLOCK_PURCHASES = 4_000_000


def recommend_products(
    warehouse: Warehouse, orders: DataFrame, cutoff: date, places: int = 5
) -> DataFrame:
    """Publish recommendations for every customer who bought before ``cutoff``, and record hits on later orders."""
    purchases = stage(
        get_distinct_purchases(orders.filter(F.col("order_date") < cutoff))
    )
    customers, products = _fit_preference_groups(purchases)
    recommendations = stage(
        _get_top_unpurchased(
            purchases, customers, _rank_by_preference_group(products), places
        )
    )
    personalized = recommendations.filter(F.col("taste") != POPULAR).drop("taste")
    published = (
        warehouse.table(RECOMMENDATIONS_TABLE)
        .replace(personalized, "New products for every buyer")
        .read()
    )
    hits = recommendations.join(
        get_distinct_purchases(orders.filter(F.col("order_date") >= cutoff)),
        purchases.columns,
    )
    hit_counts = hits.selectExpr(
        f"count_if(taste != {POPULAR}) AS model",
        f"count_if(taste = {POPULAR}) AS most_popular",
    )
    record_metrics(warehouse, "recommendations", hits=hit_counts.first().asDict())
    return published


def _fit_preference_groups(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the mixture model with EM.

    Returns each customer's ``basket`` size and most likely group (``taste``), and each product's expected purchase
    count in each of the ``GROUPS``.
    """
    init_exprs = [
        f"buyers * exp(xxhash64('{group}', product_id) / 5e18) AS {group}"
        for group in GROUPS
    ]
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products, totals = _stage_with_totals(buyer_counts.selectExpr("*", *init_exprs))
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(totals["buyers"] / BLOCK_PURCHASES))
    block = F.pmod(F.hash("customer_id"), F.lit(num_blocks)).alias("block")
    product_blocks = purchases.select(block, "product_id").distinct()
    product_blocks = stage(
        product_blocks.groupBy("product_id").agg(
            F.collect_list("block").alias("blocks")
        )
    )
    prior = PRIOR_PURCHASES / (totals["buyers"] or 1)
    for _ in range(PASSES):
        log_probs = [
            f"ln({group} / {totals[group] or 1}D) AS {group}" for group in GROUPS
        ]
        model = products.join(product_blocks, "product_id").selectExpr(
            "explode(blocks) AS block", "product_id", *log_probs
        )
        log_group_sizes = [math.log(totals[f"{group}_members"] + 1) for group in GROUPS]
        customers, partial_counts = _compute_block_contributions(
            purchases.select(block, "*"), model, log_group_sizes
        )
        product_counts = sum_per_key(
            partial_counts.repartition("product_id"),
            ["product_id"],
            ["buyers", *GROUPS],
        )
        smoothed_counts = [
            f"{group} + {prior}D * buyers AS {group}" for group in GROUPS
        ]
        products, totals = _stage_with_totals(
            product_counts.selectExpr("product_id", "buyers", *smoothed_counts)
        )
    return stage(customers), products


def _compute_block_contributions(
    purchases: DataFrame, model: DataFrame, log_group_sizes: list[float]
) -> tuple[DataFrame, DataFrame]:
    """Run the E-step, returning customer group assignments and each block's expected purchases per product and group.

    A row with a null ``product_id`` holds the block's contribution to the group sizes. The UDFs are nested so that they
    are serialized with the job and executors do not need this package installed.
    """

    def compute_posteriors(
        block_purchases: pa.Table, log_probs: pa.Table
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        customer_ids = pc.unique(block_purchases["customer_id"])
        customer_idx = (
            pc.index_in(block_purchases["customer_id"], customer_ids)
            .to_numpy()
            .astype(np.intp)
        )
        product_idx = (
            pc.index_in(block_purchases["product_id"], log_probs["product_id"])
            .to_numpy()
            .astype(np.intp)
        )
        basket_sizes = np.bincount(customer_idx)
        posteriors = np.array(
            [
                np.bincount(customer_idx, log_probs[group].to_numpy()[product_idx])
                for group in GROUPS
            ]
        )
        posteriors *= np.minimum(basket_sizes, FULL_BASKET) / basket_sizes
        posteriors += np.array(log_group_sizes)[:, None]
        posteriors -= posteriors.max(axis=0)
        np.exp(posteriors, out=posteriors)
        posteriors /= posteriors.sum(axis=0)
        return customer_ids, customer_idx, product_idx, basket_sizes, posteriors

    def assign_groups(block_purchases: pa.Table, log_probs: pa.Table) -> pa.Table:
        customer_ids, _, _, basket_sizes, posteriors = compute_posteriors(
            block_purchases, log_probs
        )
        return pa.table(
            {
                "customer_id": customer_ids,
                "basket": basket_sizes,
                "taste": posteriors.argmax(axis=0).astype(np.int32),
            }
        )

    def compute_expected_counts(
        block_purchases: pa.Table, log_probs: pa.Table
    ) -> pa.Table:
        _, customer_idx, product_idx, basket_sizes, posteriors = compute_posteriors(
            block_purchases, log_probs
        )
        weights = FULL_BASKET / np.maximum(basket_sizes, FULL_BASKET)
        product_ids = log_probs["product_id"]
        columns = {
            "product_id": pa.chunked_array(
                [*product_ids.chunks, pa.nulls(1, product_ids.type)]
            )
        }
        columns["buyers"] = np.append(np.bincount(product_idx), 0)
        for group, posterior in zip(GROUPS, posteriors):
            columns[group] = np.append(
                np.bincount(product_idx, (posterior * weights)[customer_idx]),
                posterior.sum(),
            )
        return pa.table(columns)

    cogrouped = purchases.groupBy("block").cogroup(model.groupBy("block"))
    schema = ", ".join(
        ["product_id string, buyers bigint", *(f"{group} double" for group in GROUPS)]
    )
    customers = cogrouped.applyInArrow(
        assign_groups, "customer_id string, basket bigint, taste int"
    )
    return customers, cogrouped.applyInArrow(compute_expected_counts, schema)


def _stage_with_totals(rows: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Stage product rows, summing ``buyers`` and ``GROUPS`` in the same pass. Null-product rows give the group sizes."""
    exprs = {name: f"IF(product_id IS NULL, 0, {name})" for name in ("buyers", *GROUPS)}
    exprs |= {
        f"{group}_members": f"IF(product_id IS NULL, {group}, 0)" for group in GROUPS
    }
    observation = Observation()
    staged = stage(
        rows.observe(
            observation,
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in exprs.items()
            ),
        )
    )
    return staged.filter("product_id IS NOT NULL"), observation.get


def _rank_by_preference_group(products: DataFrame) -> DataFrame:
    """Return every product's 1-based ``rank`` within each preference group and the popularity baseline."""
    scores = products.select(
        "product_id", F.posexplode(F.array(*GROUPS, "buyers")).alias("taste", "liking")
    )
    sort_order = [F.asc("taste"), F.desc("liking"), F.asc("product_id")]
    ranked = with_running_total(scores.withColumn("one", F.lit(1)), sort_order, "one")
    return stage(
        ranked.selectExpr(
            "taste",
            "product_id",
            f"place - taste * (grand_total DIV {POPULAR + 1}) AS rank",
        )
    )


def _get_top_unpurchased(
    purchases: DataFrame, customers: DataFrame, ranks: DataFrame, places: int
) -> DataFrame:
    """Return each customer's top unpurchased products, both for their most likely group and by overall popularity.

    These must fall within ``places`` ranks after rank 0 or after a purchased product, so only those ranks are checked.
    """
    group_and_baseline = F.explode(F.array("taste", F.lit(POPULAR)))
    ranks_by_product = ranks.groupBy("product_id").agg(
        F.expr("sort_array(collect_list((taste, rank))).rank AS ranks")
    )
    purchased_ranks = join_lookup(
        join_lookup(purchases, customers, ["customer_id"]),
        ranks_by_product,
        ["product_id"],
        sized_by=purchases,
    )
    purchased_ranks = purchased_ranks.withColumn(
        "taste", group_and_baseline
    ).withColumn("rank", F.expr("ranks[taste]"))
    start_ranks = union_all(
        [
            purchased_ranks.filter(f"rank < basket + {places}"),
            customers.withColumn("taste", group_and_baseline),
        ]
    )
    candidate_ranks = (
        # Repartition before the explode to shuffle fewer rows. A customer has at most one row per product and group.
        repartition_by_key(
            start_ranks.fillna(0, "rank"),
            ["customer_id", "taste"],
            purchases.count() * places,
        )
        .selectExpr(
            "customer_id",
            "taste",
            f"posexplode(sequence(rank, rank + {places})) AS (step, rank)",
        )
        .groupBy("customer_id", "taste", "rank")
        .agg(F.min("step").alias("step"))
        .filter("step > 0")
    )
    top_ranks = stage(
        top_n_per_key(
            candidate_ranks, ["customer_id", "taste"], [F.asc("rank")], places
        )
    )
    product_lookup = stage(
        ranks.join(top_ranks.select("taste", "rank").distinct(), ["taste", "rank"])
    )
    return join_lookup(top_ranks, product_lookup, ["taste", "rank"], "inner").select(
        "customer_id", "place", "product_id", "taste"
    )
