"""Tests that block-wise fitting of preference groups is independent of how customers are split into blocks."""

import random

import numpy as np
import pytest

from tests.compare import rows
from tillhouse.models import recommendations
from tillhouse.scratch import stage
from tillhouse.session import create_literal_df


def test_block_size_does_not_affect_model(spark, monkeypatch):
    rng = random.Random(4)
    pairs = {(f"C{rng.randrange(60)}", f"P{rng.randrange(40)}") for _ in range(400)}
    pairs |= {("guest", f"P{i}") for i in range(40)}
    purchases = create_literal_df(
        spark, sorted(pairs), "customer_id string, product_id string"
    )
    customers, products = map(rows, recommendations._fit_preference_groups(purchases))
    monkeypatch.setattr(recommendations, "BLOCK_PURCHASES", 10)
    refit_customers, refit_products = map(
        rows, recommendations._fit_preference_groups(purchases)
    )
    assert customers == refit_customers and sum(
        basket_size for _, basket_size, _ in customers
    ) == len(pairs)
    assert np.array([row[1:] for row in products]) == pytest.approx(
        np.array([row[1:] for row in refit_products])
    )


def test_customers_are_staged_once_not_per_iteration(spark, monkeypatch):
    def stage_spy(df):
        staged_columns.append(df.columns)
        return stage(df)

    staged_columns = []
    monkeypatch.setattr(recommendations, "stage", stage_spy)
    purchases = create_literal_df(
        spark,
        [("C1", "P1"), ("C1", "P2"), ("C2", "P1")],
        "customer_id string, product_id string",
    )
    recommendations._fit_preference_groups(purchases)
    assert [columns for columns in staged_columns if "customer_id" in columns] == [
        ["customer_id", "basket", "taste"]
    ]
