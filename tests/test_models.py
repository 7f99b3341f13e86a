"""Test that models outperform simple baselines on holdout months, with no leakage from the holdout data.

The customer matching tests use synthetic identities.
"""

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import raw
from tests.compare import assert_matches_sql, connect_duckdb, rows
from tillhouse.feeds import CHANGES, CUSTOMERS, ORDERS
from tillhouse.models import customer_matching
from tillhouse.models.customer_matching import match_customers
from tillhouse.models.evaluation import METRICS_TABLE
from tillhouse.models.linear import LinearModel
from tillhouse.models.next_quarter import predict_repurchase, predict_spend
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.return_risk import predict_returns
from tillhouse.models.revenue_forecast import forecast_daily_totals, forecast_revenue
from tillhouse.operators import spelling
from tillhouse.operators.components import with_clusters
from tillhouse.operators.keyed import union_all
from tillhouse.plans.silver import clean_orders
from tillhouse.queries import learning
from tillhouse.queries.inputs import LAST_QUARTER, TYPED_ORDERS_SQL, typed_orders
from tillhouse.session import create_literal_df
from tillhouse.sources.dataset import read_records, read_reviews

JANUARY = date(2025, 1, 1)
DECEMBER = date(2025, 12, 1)


@pytest.fixture
def orders(spark, recorded_data):
    return typed_orders(spark, recorded_data)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def log_loss(probability, labels) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_metric(warehouse, metric: str) -> dict[str, float]:
    return dict(
        rows(
            warehouse.read(METRICS_TABLE).where(F.col("metric") == metric),
            "predictor",
            "value",
        )
    )


def fetch_purchases(data_dir: str, date_op: str) -> set[tuple[str, str]]:
    with connect_duckdb(data_dir) as connection:
        sql = f"SELECT customer_id, product_id FROM sales WHERE order_date {date_op} '{LAST_QUARTER}'"
        return {
            pair
            for pair in connection.sql(f"WITH {TYPED_ORDERS_SQL} {sql}").fetchall()
            if None not in pair
        }


def assert_complete_recommendations(
    recommendations, purchases: set[tuple[str, str]]
) -> None:
    """Assert that each buyer is recommended five unpurchased products (or all, if fewer remain), ranked from 1."""
    products = {product for _, product in purchases}
    by_customer = {customer: [] for customer, _ in purchases}
    for customer, rank, product in rows(recommendations):
        by_customer[customer].append(product)
        assert (
            rank == len(by_customer[customer])
            and product in products
            and (customer, product) not in purchases
        )
    counts = Counter(customer for customer, _ in purchases)
    assert all(
        len(set(recs)) == len(recs) == min(5, len(products) - counts[c])
        for c, recs in by_customer.items()
    )


def test_repurchase_model(warehouse, orders):
    scored = table(predict_repurchase(warehouse, orders, LAST_QUARTER))
    labels = scored.ordered_again
    auc = area_under_roc(scored.probability, labels)
    loss = log_loss(scored.probability, labels)
    assert auc >= area_under_roc(scored.past_orders, labels)
    assert loss < log_loss(labels.mean(), labels)
    assert read_metric(warehouse, "log_loss")["model"] == pytest.approx(loss)
    assert read_metric(warehouse, "area_under_roc")["model"] == pytest.approx(auc)
    no_holdout = table(
        predict_repurchase(
            warehouse, orders.where(F.col("order_date") < LAST_QUARTER), LAST_QUARTER
        )
    )
    assert sorted(no_holdout.probability) == pytest.approx(sorted(scored.probability))


def test_spend_forecast(warehouse, orders):
    scored = table(predict_spend(warehouse, orders, LAST_QUARTER))
    actual, predicted, prev = np.log1p(
        scored[["actual_spend", "predicted_spend", "last_quarter_spend"]]
    ).T.to_numpy()
    assert np.mean((predicted - actual) ** 2) <= min(
        np.mean((prev - actual) ** 2), actual.var()
    )
    no_holdout = table(
        predict_spend(
            warehouse, orders.where(F.col("order_date") < LAST_QUARTER), LAST_QUARTER
        )
    )
    assert sorted(no_holdout.predicted_spend) == pytest.approx(
        sorted(scored.predicted_spend)
    )


def test_return_risk(warehouse, orders):
    scored = table(predict_returns(warehouse, orders, LAST_QUARTER))
    assert log_loss(scored.probability, scored.returned) <= 0.98 * log_loss(
        scored.returned.mean(), scored.returned
    )
    is_holdout_return = f"order_date >= '{LAST_QUARTER}' AND order_status = 'returned'"
    masked_orders = orders.withColumn(
        "order_status", F.expr(f"IF({is_holdout_return}, 'completed', order_status)")
    )
    masked_scored = table(predict_returns(warehouse, masked_orders, LAST_QUARTER))
    assert sorted(masked_scored.probability) == pytest.approx(
        sorted(scored.probability)
    )


def test_recommendations(warehouse, orders, recorded_data):
    train = fetch_purchases(recorded_data, "<")
    holdout = fetch_purchases(recorded_data, ">=")
    recommendations = recommend_products(warehouse, orders, LAST_QUARTER)
    assert_complete_recommendations(recommendations, train)
    buyer_counts = Counter(product for _, product in train)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    candidates = (
        [(c, p) for p in by_popularity if (c, p) not in train]
        for c in {c for c, _ in train}
    )
    baseline_hits = sum(pair in holdout for pairs in candidates for pair in pairs[:5])
    hits = len(holdout & set(rows(recommendations, "customer_id", "product_id")))
    assert hits > baseline_hits
    assert read_metric(warehouse, "hits") == {
        "model": hits,
        "most_popular": baseline_hits,
    }


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, warehouse
):
    by_customer = {
        "all": range(12),
        "most": range(10),
        "gaps": [0, 1, 2, 4, 6, 7],
        "one": [0],
    }
    purchases = {
        (customer, f"P{number:02}")
        for customer, numbers in by_customer.items()
        for number in numbers
    }
    orders = clean_orders(
        raw(spark, ORDERS, *({"customer_id": c, "product_id": p} for c, p in purchases))
    )
    assert_complete_recommendations(
        recommend_products(warehouse, orders, LAST_QUARTER), purchases
    )


def test_recommends_long_tail_product_by_affinity_in_large_catalogue(spark, warehouse):
    common = [
        (f"C{buyer}", f"P{number:05}") for number in range(10_050) for buyer in range(6)
    ]
    niche = [
        (f"fan{buyer}", f"niche{number}") for number in range(5) for buyer in range(40)
    ]
    purchases = [*common, *niche, *((f"fan{buyer}", "rare") for buyer in range(5))]
    orders = clean_orders(
        raw(spark, ORDERS, *({"customer_id": c, "product_id": p} for c, p in purchases))
    )
    recommendations = recommend_products(warehouse, orders, LAST_QUARTER)
    assert rows(
        recommendations.where("customer_id = 'fan39' AND place = 1"), "product_id"
    ) == [("rare",)]


def test_revenue_forecast(spark, warehouse, data_root):
    orders = typed_orders(spark, str(data_root / "sf0.1"))
    forecast = table(forecast_revenue(warehouse, orders, JANUARY, DECEMBER))
    assert forecast.forecast_revenue.sum() == pytest.approx(
        forecast.actual_revenue.sum(), rel=0.2
    )
    errors = read_metric(warehouse, "squared_error")
    assert errors["model"] == pytest.approx(
        ((forecast.forecast_revenue - forecast.actual_revenue) ** 2).sum()
    )
    assert errors["model"] <= 0.8 * errors["daily_mean"]
    no_holdout = table(
        forecast_revenue(
            warehouse, orders.where(F.col("order_date") < DECEMBER), JANUARY, DECEMBER
        )
    )
    assert sorted(no_holdout.forecast_revenue) == pytest.approx(
        sorted(forecast.forecast_revenue)
    )


def test_forecast_preserves_trend_and_seasonality_despite_outlier():
    def revenue(day: int) -> float:
        return (1_000 + 2 * day) * (1.5 if day % 7 == 5 else 1)

    totals = {day: revenue(day) for day in range(-140, 0)} | {-3: 20_000}
    assert forecast_daily_totals(totals, 14) == pytest.approx(
        [revenue(day) for day in range(14)], rel=0.02
    )


def test_value_cluster_inertia_is_close_to_best_kmeans_restart(spark, recorded_data):
    clusters = table(learning.customer_value_clusters(spark, recorded_data))
    points = np.log1p(
        clusters[["recency_days", "order_rows", "lifetime_value"]]
        .to_numpy()
        .clip(min=0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    best_inertia = math.inf
    for initial_centroids in np.random.default_rng(0).choice(points, (15, 5)):
        sq_dists = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(40):
            sq_dists = squared_distances(sq_dists.argmin(axis=1))
        best_inertia = min(best_inertia, sq_dists.min(axis=1).sum())
    labels = clusters.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances(labels)[np.arange(len(labels)), labels].sum()
        <= 1.25 * best_inertia
    )


def test_matching_links_injected_duplicates_without_false_positives(spark, warehouse):
    rng = random.Random(5)
    records = []
    expected_master_ids = {}

    def generate_name() -> str:
        return "".join(
            rng.choice("bdfklmnprstv") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def add_account(
        customer_id: str, master_id: str, name: str | None, email: str | None, city: str
    ) -> None:
        landed_at = datetime(2025, 1 if customer_id == master_id else 2, 1)
        records.append(
            dict(
                customer_id=customer_id,
                customer_name=name,
                email=email,
                city=city,
                landed_at=landed_at,
            )
        )
        expected_master_ids[customer_id] = master_id

    for i in range(300):
        base_id, given, family, city = (
            f"M{i}",
            generate_name(),
            generate_name(),
            f"Town {i % 20}",
        )
        email = "none@shop.example" if i >= 200 else f"{given}.{family}@mail.example"
        add_account(base_id, base_id, f"{given} {family}", email, city)
        if i < 20:
            add_account(
                f"A{i}",
                base_id,
                f"{family}, {given}".upper(),
                f"{given}{family}+x@other.example",
                city.upper(),
            )
        elif i < 40:
            add_account(f"A{i}", base_id, f"{given} {family}h", email, "Elsewhere")
        elif i < 45:
            add_account(f" m{i}", base_id, None, None, city)
    matched = match_customers(warehouse, raw(spark, CUSTOMERS, *records))
    assert dict(rows(matched, "customer_id", "master_id")) == expected_master_ids


def test_matching_links_same_name_and_email_despite_common_mailbox(spark, warehouse):
    people = (
        [("Ann Lee", "lee")] * 2
        + [("Ann Lee", "elsewhere")]
        + [(f"Stranger{n:03} Ito", n) for n in range(200)]
    )
    records = (
        dict(customer_id=f"C{i}", customer_name=name, email=f"info@{domain}.example")
        for i, (name, domain) in enumerate(people)
    )
    matched = match_customers(warehouse, raw(spark, CUSTOMERS, *records))
    assert rows(matched.where("account_count > 1"), "customer_id", "master_id") == [
        ("C0", "C0"),
        ("C1", "C0"),
    ]


def test_matching_links_typo_when_accounts_are_not_adjacent_in_sort_order(
    spark, warehouse
):
    people = [
        ("Ann Lee", user)
        for user in ("annlee7", "annlea7", "annlee1", "annlee2", "annlee3", "annlee4")
    ]
    people += [
        (f"{given} Ito", f"{given}7") for given in ("bob", "eric", "david", "todd")
    ]
    records = (
        dict(customer_id=user, customer_name=name, email=f"{user}@mail.example")
        for name, user in people
    )
    matched = match_customers(warehouse, raw(spark, CUSTOMERS, *records)).where(
        "account_count > 1"
    )
    assert rows(matched, "customer_id", "master_id") == [
        ("annlea7", "annlea7"),
        ("annlee7", "annlea7"),
    ]


@pytest.mark.parametrize(
    "learned",
    [
        {},
        {"same_city": 3.5, "other_number": 2.5},
        {"other_mailbox": 2.5, "same_given_name": 4.2},
        {
            "same_email": -3.0,
            "same_mailbox": -3.0,
            "close_mailbox": 1.0,
            "email_sharers": 1.0,
        },
    ],
)
def test_matching_links_the_same_accounts_as_scoring_all_pairs(
    spark, as_on_a_cluster, learned
):
    def add_typos(text: str) -> str:
        for _ in range(rng.choice([0, 0, 1, 2])):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(["", "ж", "7", text[pos] * 2]) + text[pos + 1 :]
            )
        return text

    def collect_components(edges) -> set[frozenset]:
        component_by_node = {}
        for edge in edges.collect():
            merged = frozenset().union(
                *(component_by_node.get(node, {node}) for node in edge)
            )
            component_by_node |= dict.fromkeys(merged, merged)
        return set(component_by_node.values())

    rng, records = random.Random(2), []
    for person in range(50):
        given, family = (
            "".join(rng.choices("abdeiklnor", k=rng.choice([2, 3, 5, 14])))
            for _ in range(2)
        )
        for _ in range(8):
            email = f"{add_typos(given + family)}@{rng.choice('ab')}.example"
            fields = dict(
                customer_name=add_typos(f"{given} {family}"),
                email=email,
                city=rng.choice("XY"),
            )
            sampled_fields = {
                name: value for name, value in fields.items() if rng.random() > 0.1
            }
            records.append(
                dict(customer_id=f"C{person}-{rng.randrange(12)}", **sampled_fields)
            )
    model = LinearModel(
        customer_matching.PRIOR_MODEL.intercept,
        customer_matching.PRIOR_WEIGHTS | learned,
    )
    profiles = customer_matching._build_profiles(raw(spark, CUSTOMERS, *records))
    accounts = profiles.select(
        "customer_id", F.struct(*customer_matching.COMPARISON_COLUMNS).alias("profile")
    )
    all_pairs = (
        accounts.toDF("a_id", "a")
        .crossJoin(accounts.toDF("b_id", "b"))
        .where("a_id < b_id")
    )
    expected = collect_components(
        customer_matching._compute_pair_features(all_pairs)
        .where(model.score > 0)
        .select("a_id", "b_id")
    )
    assert (
        expected
        and collect_components(customer_matching._build_match_edges(accounts, model))
        == expected
    )


def test_placeholder_email_yields_bounded_candidate_pairs_without_losing_matches(spark):
    rng = random.Random(3)
    names = [
        f"{given} {''.join(rng.choices('bdfklmnprst', k=12))}"
        for given in ("Ann", "Bob")
        for _ in range(150)
    ]
    records = (
        dict(customer_id=name, customer_name=name, email="nobody@shop.example")
        for name in names
    )
    model = LinearModel(
        -9.0,
        customer_matching.PRIOR_WEIGHTS | {"email_sharers": 0.2, "same_mailbox": 6.0},
    )
    profiles = customer_matching._build_profiles(raw(spark, CUSTOMERS, *records))
    accounts = profiles.select(
        "customer_id", F.struct(*customer_matching.COMPARISON_COLUMNS).alias("profile")
    )
    distinct_profiles = accounts.selectExpr(
        "profile", "customer_id AS first_id", "customer_id AS last_id"
    )
    assert customer_matching._generate_candidate_pairs(
        distinct_profiles, model
    ).count() <= 4 * len(names)
    edges = customer_matching._build_match_edges(accounts, model)
    clusters = with_clusters(accounts.select("customer_id"), "customer_id", edges)
    result = clusters.selectExpr(
        "left(customer_id, 3)", "left(cluster_id, 3)", "cluster_size"
    ).distinct()
    assert rows(result) == [("Ann", "Ann", 150), ("Bob", "Bob", 150)]


@pytest.mark.parametrize("few", [0, 100])
def test_similar_spellings_are_consistent_for_small_and_large_blocks(
    spark, monkeypatch, few
):
    monkeypatch.setattr(spelling, "FEW_SPELLINGS", few)
    records = [
        (1, "annabel lee"),
        (1, "anabel lea"),
        (1, "robert ito"),
        (2, "annabel le"),
    ]
    result = spelling.find_similar_spellings(
        create_literal_df(spark, records, "block bigint, spelling string")
    )
    assert rows(result) == [
        (1, "anabel lea", "annabel lee"),
        (1, "annabel lee", "anabel lea"),
    ]


def test_matching_learns_from_reviews_not_to_merge_households_sharing_an_email(
    spark, warehouse
):
    names = ("Mara", "Marc")
    surnames = [
        f"{a}{b}{a}{b}{a}{b}"
        for a in ("ka", "lo", "mi", "su", "te")
        for b in ("bru", "dax", "fen", "gol")
    ]
    people = (
        dict(customer_id=n + s, customer_name=f"{n} {s}", email=f"{s}@a.example")
        for s in surnames
        for n in names
    )
    reviews = [
        (names[0] + surname, names[1] + surname, False, datetime(2025, 1, 1))
        for surname in surnames[:12]
    ]
    schema = "customer_id string, other_customer_id string, same_person boolean, landed_at timestamp_ntz"
    matched = match_customers(
        warehouse,
        raw(spark, CUSTOMERS, *people),
        create_literal_df(spark, reviews, schema),
    )
    assert matched.where("account_count > 1").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matching_finds_injected_typos_and_agrees_with_holdout_reviews(
    spark, warehouse, data_root, scale
):
    def add_typo(text: str, prefix_length: int) -> str:
        pos = rng.randrange(prefix_length)
        return text[:pos] + rng.choice(["", "x", text[pos] * 2]) + text[pos + 1 :]

    rng = random.Random(1)
    data_dir = str(data_root / scale)
    snapshot, changes = (
        read_records(spark, data_dir, feed) for feed in (CUSTOMERS, CHANGES)
    )
    clean = snapshot.where(
        "customer_name RLIKE '^[A-Za-z]+ [A-Za-z]+$' AND email RLIKE '^[a-z.]{10,}[0-9]+@'"
    ).dropna()
    originals = rng.sample(rows(clean, "customer_id", "customer_name", "email"), 150)
    duplicates = [
        dict(
            customer_id=f"second {customer_id}",
            customer_name=name if i % 3 == 0 else add_typo(name, len(name)),
            email=email if i % 3 == 1 else add_typo(email, 10),
        )
        for i, (customer_id, name, email) in enumerate(originals)
    ]
    records = union_all([snapshot, changes, raw(spark, CUSTOMERS, *duplicates)])
    matched = match_customers(
        warehouse, records, read_reviews(spark, data_dir), LAST_QUARTER
    )
    master_ids = dict(rows(matched, "customer_id", "master_id"))
    assert sum(
        master_ids[c] == master_ids[f"second {c}"] for c, *_ in originals
    ) >= 0.9 * len(originals)
    assert (
        min(read_metric(warehouse, name)["model"] for name in ("precision", "recall"))
        >= 0.9
    )


def test_matching_does_not_link_on_common_name_and_city_alone(spark, warehouse):
    records = [
        dict(
            customer_id=f"C{n}",
            customer_name=f"Sam {'ABC'[n % 3]}",
            email=f"u{n}@mail.example",
            city=f"{n % 2}",
        )
        for n in range(120)
    ]
    assert {
        row.account_count
        for row in match_customers(warehouse, raw(spark, CUSTOMERS, *records)).collect()
    } == {1}


CUSTOMER_ORDERS = (
    "valid_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"
)
PAST_CUSTOMERS = f"{CUSTOMER_ORDERS} GROUP BY 1 HAVING min(order_date) < '2025-10-01'"

# Maps each model to a predicate its predictions must satisfy and the reference SQL for its other columns.
MODEL_INVARIANTS = {
    learning.customer_repurchase_model: (
        "probability > 0 AND probability < 1",
        f"""SELECT customer_id, count(*) FILTER (order_date < '2025-10-01') AS past_orders,
                   bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-31') AS ordered_again FROM {PAST_CUSTOMERS}""",
    ),
    learning.customer_spend_forecast: (
        "predicted_spend >= 0 AND predicted_spend < double('inf')",
        f"""SELECT customer_id,
                   sum(IF(order_date BETWEEN '2025-07-01' AND '2025-09-30', total_amount, 0))::DOUBLE
                       AS last_quarter_spend,
                   sum(IF(order_date BETWEEN '2025-10-01' AND '2025-12-31', total_amount, 0))::DOUBLE
                       AS actual_spend
            FROM {PAST_CUSTOMERS}""",
    ),
    learning.customer_value_clusters: (
        "cluster_id BETWEEN 0 AND 4",
        f"""SELECT customer_id, (DATE '2026-01-31' - max(order_date))::INT AS recency_days, count(*) AS order_rows,
                   sum(total_amount)::DOUBLE AS lifetime_value FROM {CUSTOMER_ORDERS} GROUP BY 1""",
    ),
    learning.order_return_risk: (
        "probability > 0 AND probability < 1",
        """SELECT order_id, customer_id, product_id, order_date, total_amount, order_status = 'returned' AS returned
           FROM valid_orders WHERE order_status IN ('completed', 'returned') AND order_date >= '2025-10-01'""",
    ),
    learning.daily_revenue_forecast: (
        "forecast_revenue >= 0 AND forecast_revenue < double('inf')",
        """SELECT shipping_city, forecast_date, coalesce(sum(total_amount), 0)::DOUBLE AS actual_revenue
           FROM (SELECT DISTINCT shipping_city, DATE '2025-12-01' + unnest(range(28))::INT AS forecast_date FROM sales
                 WHERE shipping_city IS NOT NULL AND order_date BETWEEN '2025-01-01' AND '2025-11-30')
           LEFT JOIN (SELECT *, order_date AS forecast_date FROM sales) USING (shipping_city, forecast_date)
           GROUP BY ALL""",
    ),
    learning.customer_fuzzy_match: (
        "master_id IS NOT NULL AND account_count > 0",
        """SELECT DISTINCT customer_id FROM (FROM customers_raw UNION ALL BY NAME FROM customer_cdc_raw)
           WHERE customer_id IS NOT NULL""",
    ),
}


@pytest.mark.parametrize("any_data", ["odd", "empty"], indirect=True)
@pytest.mark.parametrize("query", MODEL_INVARIANTS)
def test_model_scores_every_row_of_edge_case_and_empty_data(spark, any_data, query):
    invariant, select_sql = MODEL_INVARIANTS[query]
    result = query(spark, any_data)
    sql = f"WITH {TYPED_ORDERS_SQL} {select_sql}"
    with connect_duckdb(any_data) as connection:
        assert_matches_sql(result.select(*connection.sql(sql).columns), sql, any_data)
    assert result.where(f"({invariant}) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize("any_data", ["odd", "empty"], indirect=True)
def test_recommendations_cover_every_buyer_in_edge_case_and_empty_data(spark, any_data):
    assert_complete_recommendations(
        learning.product_recommendations(spark, any_data),
        fetch_purchases(any_data, "<"),
    )
