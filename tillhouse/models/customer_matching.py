"""Entity resolution: find customer ids that belong to the same person and merge them into master records.

Accounts with the same normalized id, or the same name and email address, always match. Other pairs are scored:

1. Pair features capture name and email agreement (exact or by edit distance) and how many accounts share the email.
2. A logistic model scores the features. It starts from ``PRIOR_WEIGHTS`` and is trained on manual reviews, if any.
3. Candidate pairs come from joining profiles on a blocking key for each agreement level that the fitted weights can
   accept, which gives the same master records as scoring all pairs. Accounts that share an email are also blocked by
   name. If a hub profile is guaranteed to match the rest of its block, only its pairs are generated.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT
from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.functions.names import address, mailbox, normalize_name, normalize_text
from tillhouse.models.evaluation import record_metrics
from tillhouse.models.linear import LinearModel
from tillhouse.operators.components import build_star_edges, with_clusters
from tillhouse.operators.keyed import greatest_per_key, union_all
from tillhouse.operators.skew import join_lookup
from tillhouse.operators.spelling import find_similar_spellings, is_fuzzy_match
from tillhouse.scratch import stage
from tillhouse.sources.warehouse import Warehouse

MASTERS_TABLE = "ml.customer_masters"
WEIGHTS_TABLE = "ml.customer_matching_weights"
REVIEWS_TABLE = "ml.customer_pair_reviews"

# Profiles that are equal on any of these keys always match, however many accounts share the value.
EXACT_MATCH_KEYS = ("upper(trim(customer_id))", "name || '|' || address")

# The only profile columns used to compute model features.
COMPARISON_COLUMNS = (
    "name",
    "mailbox",
    "letters",
    "digits",
    "city",
    "letters_users",
    "mailbox_users",
)

# Agreement levels for profiles ``a`` and ``b``. People with the same name often add a number to their mailbox, so
# different digits are not treated as a typo.
NAME_AGREEMENT = f"""CASE
    WHEN a.name = b.name THEN 'same_name'
    WHEN {is_fuzzy_match("a.name", "b.name")} THEN 'close_name'
    WHEN substring_index(a.name, ' ', 1) = substring_index(b.name, ' ', 1) THEN 'same_given_name'
    WHEN a.name != b.name THEN 'other_name' END"""
EMAIL_AGREEMENT = f"""CASE
    WHEN a.letters = b.letters THEN 'same_email'
    WHEN a.mailbox = b.mailbox THEN 'same_mailbox'
    WHEN {is_fuzzy_match("a.mailbox", "b.mailbox")} THEN IF(a.digits = b.digits, 'close_mailbox', 'other_number')
    WHEN a.mailbox != b.mailbox THEN 'other_mailbox' END"""

# Agreement level -> (expression to match exactly, expression to match fuzzily).
NAME_BLOCKING_KEYS = {
    "same_name": ("name", "''"),
    "close_name": ("''", "name"),
    "same_given_name": ("substring_index(name, ' ', 1)", "''"),
}
EMAIL_BLOCKING_KEYS = {
    "same_email": ("letters", "''"),
    "same_mailbox": ("mailbox", "''"),
    "close_mailbox": ("digits", "mailbox"),
    "other_number": ("''", "mailbox"),
}

# Each feature's contribution to the log-odds of a match before training. ``email_sharers`` is the log of the number of
# other accounts using the email, and discounts matches on placeholder addresses.
PRIOR_WEIGHTS = {
    "same_name": 5.0,
    "close_name": 4.0,
    "same_given_name": 2.5,
    "other_name": -5.0,
    "same_email": 6.0,
    "same_mailbox": 5.0,
    "close_mailbox": 4.5,
    "other_number": -1.0,
    "other_mailbox": -3.0,
    "same_city": 0.5,
    "email_sharers": -1.0,
}
PRIOR_MODEL = LinearModel(-7.0, PRIOR_WEIGHTS)
FIT_ITERATIONS = 2_000

# Score bounds sum the weights in a different order than the score itself, so floating-point rounding may differ.
ROUNDING_TOLERANCE = 1e-9


def match_customers(
    warehouse: Warehouse,
    records: DataFrame,
    reviews: DataFrame | None = None,
    cutoff: date = date.max,
) -> DataFrame:
    """Publish the master record for every id in ``records``, which must have name, email, city and ``landed_at``.

    A master record takes the earliest-seen id in its cluster, and the latest name, email and city across the cluster.

    ``reviews`` label whether ``customer_id`` and ``other_customer_id`` are the ``same_person``. Reviews that landed
    before ``cutoff`` train the model; the rest are held out to record its precision and recall.
    """
    records = records.filter("customer_id IS NOT NULL")
    profiles = _build_profiles(records)
    accounts = profiles.select(
        "customer_id", F.struct(*COMPARISON_COLUMNS).alias("profile")
    )
    model = PRIOR_MODEL
    if reviews is not None:
        labels = _normalize_reviews(
            reviews.filter(F.col(LANDED_AT) < timestamp_ntz_literal(cutoff))
        )
        model = _fit(
            _compute_pair_features(_get_reviewed_pairs(accounts, labels)), labels
        )
    model.save(
        warehouse.table(WEIGHTS_TABLE),
        "What each kind of agreement adds to the log-odds of one person",
    )
    exact_keys = profiles.select(
        "customer_id",
        F.posexplode(F.array(*map(F.expr, EXACT_MATCH_KEYS))).alias("form", "value"),
    )
    exact_edges = build_star_edges(
        exact_keys.dropna(), "customer_id", ["form", "value"]
    )
    masters = _build_master_records(
        records, union_all([exact_edges, _build_match_edges(accounts, model)])
    )
    masters = (
        warehouse.table(MASTERS_TABLE)
        .replace(masters, "The master record of every customer id")
        .read()
    )
    if reviews is not None:
        _record_match_metrics(
            warehouse,
            masters,
            _normalize_reviews(
                reviews.filter(F.col(LANDED_AT) >= timestamp_ntz_literal(cutoff))
            ),
        )
    return masters


def _build_profiles(records: DataFrame) -> DataFrame:
    """Return each id's distinct normalized name and email combinations, with the number of accounts per email."""
    normalized = records.select(
        "customer_id",
        normalize_name(F.col("customer_name")).alias("name"),
        address(F.col("email")).alias("address"),
        mailbox(F.col("email")).alias("mailbox"),
        F.expr(
            r"nullif(regexp_replace(lower(email), r' at |[^\p{L}\p{N}]', ''), '') AS letters"
        ),
        F.struct(LANDED_AT, normalize_text(F.col("city")).alias("city")).alias("home"),
    )
    deduplicated = normalized.groupBy(*normalized.columns[:-1]).agg(
        F.max("home")["city"].alias("city")
    )
    profiles = with_counts = stage(
        deduplicated.withColumn("digits", F.regexp_replace("mailbox", r"\D", ""))
    )
    for column in ("letters", "mailbox"):
        user_counts = profiles.groupBy(column).agg(
            F.count_distinct("customer_id").alias(f"{column}_users")
        )
        with_counts = join_lookup(
            with_counts,
            stage(user_counts.filter(f"{column}_users > 2")),
            [column],
            sized_by=profiles,
        )
    return stage(with_counts)


def _get_reviewed_pairs(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every combination of profiles ``a`` and ``b`` for each reviewed pair of accounts."""
    pairs = labels.filter("a != b").selectExpr("a AS a_id", "b AS b_id").distinct()
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, accounts.toDF(f"{side}_id", side), [f"{side}_id"], "inner"
        )
    return pairs


def _build_match_edges(accounts: DataFrame, model: LinearModel) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full set of pairs the model accepts.

    Profiles are deduplicated before scoring. If a profile matches any profile, including itself, all its accounts are
    linked with star edges.
    """
    id_bounds = F.min("customer_id").alias("first_id"), F.max("customer_id").alias(
        "last_id"
    )
    pairs = _compute_pair_features(
        _generate_candidate_pairs(accounts.groupBy("profile").agg(*id_bounds), model)
    )
    matches = stage(pairs.filter(model.score > 0).select("a", "a_id", "b", "b_id"))
    star_centres = (
        matches.select("a", "a_id")
        .union(matches.select("b", "b_id"))
        .toDF("profile", "b")
        .distinct()
    )
    star_edges = join_lookup(accounts, star_centres, ["profile"], "inner").selectExpr(
        "customer_id AS a", "b"
    )
    return star_edges.union(matches.select("a_id", "b_id")).filter("a != b").distinct()


def _build_blocking_keys(model: LinearModel) -> list[Column]:
    """Build a profile's ``block`` and ``spelling`` for each agreement level, or null if no pair could score above 0.

    ``seeks`` is set when only some profiles in a block can match all the others, and ``hub`` when a profile is
    guaranteed to.
    """
    weights, entries = model.weights, []
    base_score = model.intercept + ROUNDING_TOLERANCE
    max_city_weight = max(weights["same_city"], 0)
    max_name_weight = max(
        0, *(weights[level] for level in (*NAME_BLOCKING_KEYS, "other_name"))
    )
    for level, (exact_key, fuzzy_key) in EMAIL_BLOCKING_KEYS.items():
        user_count_sql = {"same_email": "letters_users", "other_number": "NULL"}.get(
            level, "mailbox_users"
        )
        max_score = F.expr(_log_other_users_sql(user_count_sql)) * weights[
            "email_sharers"
        ] + (base_score + max_name_weight + weights[level] + max_city_weight)
        # A fuzzy-matched mailbox may have more users than this one, so this profile's user count only bounds the
        # score if its weight is not positive.
        is_unbounded = level == "close_mailbox" and weights["email_sharers"] > 0
        can_match = F.lit(is_unbounded) | (max_score > 0)
        if level in ("same_email", "same_mailbox"):
            entries += _build_shared_email_blocking_keys(model, level, user_count_sql)
            can_match &= F.isnull(user_count_sql)
        entries.append(_build_blocking_entry(level, [exact_key], fuzzy_key, can_match))
    # Name blocks only need to cover pairs where the mailboxes are dissimilar or one is missing.
    for level, (exact_key, fuzzy_key) in NAME_BLOCKING_KEYS.items():
        max_score = base_score + weights[level] + max(weights["other_mailbox"], 0)
        is_probe = (
            "NULL"
            if base_score + weights[level] + weights["other_mailbox"] + max_city_weight
            > 0
            else "mailbox IS NULL"
        )
        entries.append(
            _build_blocking_entry(
                level,
                [exact_key] if max_score > 0 else [exact_key, "city"],
                fuzzy_key,
                F.lit(max_score + max_city_weight > 0),
                is_probe,
            )
        )
    return entries


def _build_shared_email_blocking_keys(
    model: LinearModel, email_level: str, user_count_sql: str
) -> list[Column]:
    """Build blocking keys for a shared email, one for each name agreement level that can produce a match."""

    def email_score_sql(level: str, count_sql: str) -> str:
        return f"({model.intercept + weights[level]}D + {_log_other_users_sql(count_sql)} * {weights['email_sharers']}D)"

    weights, entries = model.weights, []
    email_score = email_score_sql(email_level, user_count_sql)
    city_weight = weights["same_city"]
    # A pair may agree at a stricter level than its block requires, and that level may have a lower weight.
    min_email_score = (
        f"least({email_score}, {email_score_sql('same_email', 'letters_users')})"
    )
    min_name_weight = weights["same_name"]
    for name_level, (exact_key, fuzzy_key) in (
        NAME_BLOCKING_KEYS
        | {"other_name": ("left(name, 0)", "''"), "no_name": ("''", "''")}
    ).items():
        min_name_weight, is_probe = (
            (0, "name IS NULL")
            if name_level == "no_name"
            else (min(min_name_weight, weights[name_level]), "NULL")
        )
        max_score = (
            f"{email_score} + {weights.get(name_level, 0) + ROUNDING_TOLERANCE}D"
        )
        min_score = f"{min_email_score} + {min_name_weight - ROUNDING_TOLERANCE}D + IF({max_score} > 0, {min(city_weight, 0)}D, {city_weight}D)"
        keys = [
            EMAIL_BLOCKING_KEYS[email_level][0],
            exact_key,
            f"IF({max_score} > 0, '', city)",
        ]
        can_match = F.expr(
            f"{user_count_sql} IS NOT NULL AND {max_score} + {max(city_weight, 0)}D > 0"
        )
        is_hub = (
            "false"
            if name_level == "close_name"
            else f"{min_score} > 0 AND coalesce({is_probe}, true)"
        )
        entries.append(
            _build_blocking_entry(
                f"{email_level} {name_level}",
                keys,
                fuzzy_key,
                can_match,
                is_probe,
                is_hub,
            )
        )
    return entries


def _build_blocking_entry(
    level: str,
    exact_keys: list[str],
    fuzzy_key: str,
    can_match: Column,
    is_probe: str = "NULL",
    is_hub: str = "false",
) -> Column:
    keys = ", ".join(exact_keys)
    hub = f"IF({is_hub}, xxhash64(profile), NULL)"
    fields = f"xxhash64('{level}', {keys}) AS block, {fuzzy_key} AS spelling, boolean({is_probe}) AS seeks, {hub} AS hub"
    return F.when(
        can_match & F.expr(f"concat({keys}, {fuzzy_key}) IS NOT NULL"),
        F.expr(f"struct({fields})"),
    )


def _generate_candidate_pairs(
    distinct_profiles: DataFrame, model: LinearModel
) -> DataFrame:
    """Generate enough candidate profile pairs ``(a, b)`` to connect all accounts that the model would link."""
    owner = F.expr("IF(first_id = last_id, first_id, NULL) AS owner")
    entries = distinct_profiles.select("*", "profile.*").select(
        "profile", "first_id", owner, F.inline(F.array(_build_blocking_keys(model)))
    )
    entries = stage(entries.filter("block IS NOT NULL"))
    owner_counts = entries.groupBy("block", "owner").agg(
        F.count("*").alias("count"), F.min("hub").alias("hub")
    )
    block_aggs = (
        "max((count, owner)).owner AS busiest",
        "count(*) AS owners",
        "min(hub) AS first_hub",
    )
    block_stats = owner_counts.groupBy("block").agg(*map(F.expr, block_aggs))
    shared_blocks = stage(
        block_stats.filter("owners > 1 OR busiest IS NULL").drop("owners")
    )
    entries = stage(join_lookup(entries, shared_blocks, ["block"], "inner"))
    # By default, the account with the most profiles in a block is left off the probe side and matched by the others.
    # This avoids pairing a guest account's profiles with each other.
    probes = entries.filter(
        "IF(first_hub IS NULL, coalesce(seeks, owner != busiest, true), hub = first_hub)"
    )
    probes = probes.selectExpr("block", "spelling", "profile AS a", "first_id AS a_id")
    fuzzy_probes = join_lookup(
        probes, stage(find_similar_spellings(entries)), ["block", "spelling"], "inner"
    )
    all_probes = union_all(
        [probes.filter("spelling = ''").withColumn("other", F.lit("")), fuzzy_probes]
    )
    candidates = entries.selectExpr(
        "block", "spelling AS other", "profile AS b", "first_id AS b_id"
    )
    return join_lookup(all_probes, candidates, ["block", "other"], "inner")


def _log_other_users_sql(user_count_sql: str) -> str:
    return f"round(ln(coalesce({user_count_sql}, 2) - 1), 1)"


def _compute_pair_features(pairs: DataFrame) -> DataFrame:
    """Return the profile pairs with any name or email agreement, with their ids and one feature column per weight."""
    user_count_sql = """CASE WHEN emails = 'same_email' THEN a.letters_users
                      WHEN emails IN ('same_mailbox', 'close_mailbox') THEN greatest(a.mailbox_users, b.mailbox_users)
                 END"""
    features = {
        name: f"('{name}' IN (names, emails)) IS TRUE" for name in PRIOR_WEIGHTS
    } | {
        "same_city": "(a.city = b.city) IS TRUE",
        "email_sharers": _log_other_users_sql(user_count_sql),
    }
    agreement = (
        f"inline(array(({NAME_AGREEMENT} AS names, {EMAIL_AGREEMENT} AS emails)))"
    )
    return (
        pairs.selectExpr("*", agreement)
        .filter("names != 'other_name' OR emails != 'other_mailbox'")
        .selectExpr(
            "a",
            "a_id",
            "b",
            "b_id",
            *(f"double({expr}) AS {name}" for name, expr in features.items()),
        )
    )


def _normalize_reviews(reviews: DataFrame) -> DataFrame:
    id_columns = "customer_id, other_customer_id"
    return reviews.dropna().selectExpr(
        f"least({id_columns}) AS a", f"greatest({id_columns}) AS b", "same_person"
    )


def _fit(pairs: DataFrame, labels: DataFrame) -> LinearModel:
    """Fit maximum a posteriori (MAP) weights, with a unit-variance Gaussian prior centred on each prior weight.

    Each account pair is represented by its most similar profile pair. The features have low cardinality, so any number
    of labels aggregates to a table small enough to collect on the driver.
    """
    pairs = pairs.selectExpr("a_id AS a", "b_id AS b", *PRIOR_WEIGHTS)
    best_pairs = greatest_per_key(
        pairs, ["a", "b"], [PRIOR_MODEL.score, *PRIOR_WEIGHTS]
    )
    pattern_counts = (
        best_pairs.join(labels, ["a", "b"])
        .groupBy(*PRIOR_WEIGHTS)
        .agg(F.count_if("same_person"), F.count("*"))
    )
    matrix = np.array(
        [(1, *row) for row in sorted(pattern_counts.collect())], float
    ).reshape(-1, len(PRIOR_WEIGHTS) + 3)
    features = matrix[:, :-2]
    positives = matrix[:, -2]
    totals = matrix[:, -1]
    weights = prior = np.array([PRIOR_MODEL.intercept, *PRIOR_WEIGHTS.values()])
    # Use an upper bound on the Hessian of the loss so that Newton steps never overshoot.
    inverse_hessian = np.linalg.inv(
        features.T * totals @ features / 4 + np.eye(len(prior))
    )
    for _ in range(FIT_ITERATIONS):
        residuals = totals / (1 + np.exp(-features @ weights)) - positives
        weights = weights - inverse_hessian @ (features.T @ residuals + weights - prior)
    return LinearModel(
        float(weights[0]), dict(zip(PRIOR_WEIGHTS, weights[1:].tolist()))
    )


def _record_match_metrics(
    warehouse: Warehouse, masters: DataFrame, labels: DataFrame
) -> None:
    for side in ("a", "b"):
        master_ids = masters.selectExpr(
            f"customer_id AS {side}", f"master_id AS master_{side}"
        )
        labels = join_lookup(labels, master_ids, [side], "inner")
    true_positives = "count_if(same_person AND master_a = master_b)"
    metric_exprs = [
        f"try_divide({true_positives}, count_if({condition}))"
        for condition in ("master_a = master_b", "same_person")
    ]
    precision, recall = labels.selectExpr(*metric_exprs).first()
    record_metrics(
        warehouse,
        "customer_matching",
        precision={"model": precision},
        recall={"model": recall},
    )


def _build_master_records(records: DataFrame, edges: DataFrame) -> DataFrame:
    attributes = {
        "master_name": F.expr("nullif(trim(customer_name), '')"),
        "master_email": address(F.col("email")),
        "master_city": F.expr("nullif(trim(city), '')"),
    }
    latest_values = [
        F.max(F.when(F.isnotnull(name), F.struct(LANDED_AT, name))).alias(name)
        for name in attributes
    ]
    accounts = (
        records.withColumns(attributes)
        .groupBy("customer_id")
        .agg(F.min(LANDED_AT).alias("first_seen"), *latest_values)
    )
    members = stage(with_clusters(accounts, "customer_id", stage(edges)))
    masters = members.groupBy("cluster_id").agg(
        F.min(F.struct("first_seen", "customer_id"))["customer_id"].alias("master_id"),
        F.count("*").alias("account_count"),
        *(F.max(name)[name].alias(name) for name in attributes),
    )
    return join_lookup(
        members.select("customer_id", "cluster_id"), masters, ["cluster_id"]
    ).drop("cluster_id")
