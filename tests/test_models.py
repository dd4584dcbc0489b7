"""Test the models against simple baselines on held-out data, and on degenerate input."""

from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from basketline.plans.models.comments import unhappy_comment_model
from basketline.plans.models.late_delivery import late_delivery_model
from basketline.plans.models.recommendations import product_recommendations
from basketline.plans.models.repeat_purchase import repeat_purchase_model
from basketline.plans.models.segments import RFM_COLUMNS, customer_segments
from basketline.sql_specs import build_sql_spec
from tests.support import to_epoch_seconds, parse_timestamp, rows, run_sql

SCALES = ["sf0.01", "sf0.1"]
BACKTEST_CUTOFFS = ("2023-12-01", "2024-01-01")
NOVEMBER = to_epoch_seconds("2023-11-01")
JANUARY = to_epoch_seconds("2024-01-01")
ORDERS_SQL = "FROM carts WHERE status = 'delivered' AND user_id IS NOT NULL AND date_delivered NOT NULL"


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as 0.5."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def copy_sample_with_carts(source_dir: str, output_dir: Path, carts_sql: str) -> str:
    """Symlink the sample's products and cart lines, and write the query result as the carts table."""
    for name in ("cart_products", "shop_products"):
        (output_dir / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))
    duckdb.from_arrow(run_sql(carts_sql, source_dir)).to_parquet(
        str(output_dir / "carts.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize("scale", SCALES)
def test_repeat_purchase_beats_recency_baseline(spark, sample_dir, scale):
    labels_pdf = run_sql(
        f"""SELECT user_id, max(date_delivered) FILTER (date_delivered < {NOVEMBER}) AS latest,
            bool_or(date_delivered - {NOVEMBER} BETWEEN 0 AND 30 * 86400 - 1) AS reordered
        {ORDERS_SQL} GROUP BY user_id HAVING latest IS NOT NULL""",
        sample_dir(scale),
    ).to_pandas()
    scored_pdf = repeat_purchase_model(spark, sample_dir(scale)).toPandas()
    joined_pdf = scored_pdf.merge(labels_pdf, on=["user_id", "reordered"])

    assert len(joined_pdf) == len(scored_pdf) == len(labels_pdf)
    assert joined_pdf.score.between(0, 1).all()
    baseline_auc = area_under_curve(joined_pdf.reordered, joined_pdf.latest)
    assert area_under_curve(joined_pdf.reordered, joined_pdf.score) > baseline_auc


def test_repeat_purchase_scores_use_only_orders_before_cutoff(
    spark, sample_dir, tmp_path
):
    source_dir = sample_dir("sf0.01")
    history_dir = copy_sample_with_carts(
        source_dir, tmp_path, f"{ORDERS_SQL} AND date_delivered < {NOVEMBER}"
    )
    assert rows(repeat_purchase_model(spark, history_dir), "user_id", "score") == rows(
        repeat_purchase_model(spark, source_dir), "user_id", "score"
    )


@pytest.mark.parametrize("scale", SCALES)
def test_late_delivery_beats_basket_size_baseline(spark, sample_dir, scale):
    labels_pdf = run_sql(
        f"""SELECT id AS cart_id, date_delivered >= slot_finish AS late,
            ifnull(num_products, 0) AS products
        FROM carts WHERE status = 'delivered' AND late IS NOT NULL AND slot_finish >= {JANUARY}""",
        sample_dir(scale),
    ).to_pandas()
    scored_pdf = late_delivery_model(spark, sample_dir(scale)).toPandas()
    joined_pdf = scored_pdf.merge(labels_pdf, on=["cart_id", "late"])

    assert len(joined_pdf) == len(scored_pdf) == len(labels_pdf)
    assert joined_pdf.score.between(0, 1).all()
    assert area_under_curve(joined_pdf.late, joined_pdf.score) > area_under_curve(
        joined_pdf.late, joined_pdf.products
    )


def test_late_delivery_scores_have_no_label_leakage(spark, sample_dir, tmp_path):
    source_dir = sample_dir("sf0.01")
    delayed_expr = (
        f"if(slot_finish >= {JANUARY}, date_delivered + 86400, date_delivered)"
    )
    all_late_dir = copy_sample_with_carts(
        source_dir,
        tmp_path,
        f"SELECT * REPLACE ({delayed_expr} AS date_delivered) FROM carts",
    )
    assert rows(late_delivery_model(spark, all_late_dir), "cart_id", "score") == rows(
        late_delivery_model(spark, source_dir), "cart_id", "score"
    )


@pytest.mark.parametrize("scale", SCALES)
def test_comment_risk_auc_is_within_tolerance_of_word_rate_baseline(
    spark, sample_dir, scale
):
    responses_pdf = run_sql(
        f"""SELECT id, survey_type, comment, created_at < '2024-01-01' AS is_history,
            score <= if(survey_type = 'csat', 2, 6) AS unhappy
        FROM ({build_sql_spec("response_records")})
        WHERE is_latest AND survey_type IN ('csat', 'nps') AND comment <> ''
            AND unhappy IS NOT NULL AND created_at IS NOT NULL""",
        sample_dir(scale),
    ).to_pandas()
    labels_by_word = defaultdict(list)
    for response in responses_pdf[responses_pdf.is_history].itertuples():
        for word in set(response.comment.split(" ")):
            labels_by_word[word].append(response.unhappy)

    def predict_baseline(comment: str) -> float:
        known_words = set(comment.split(" ")) & labels_by_word.keys()
        return np.mean([np.mean(labels_by_word[word]) for word in known_words] or [0])

    scored_pdf = unhappy_comment_model(spark, sample_dir(scale)).toPandas()
    joined_pdf = scored_pdf.merge(
        responses_pdf[~responses_pdf.is_history], on=["id", "survey_type", "unhappy"]
    )

    assert len(joined_pdf) == len(scored_pdf) == (~responses_pdf.is_history).sum()
    assert joined_pdf.risk.between(0, 1).all()
    assert (joined_pdf.groupby("comment").risk.nunique() == 1).all()
    baseline_auc = area_under_curve(
        joined_pdf.unhappy, joined_pdf.comment.map(predict_baseline)
    )
    assert area_under_curve(joined_pdf.unhappy, joined_pdf.risk) > baseline_auc - 0.1


@pytest.mark.parametrize("scale", SCALES)
def test_segments_match_nearest_centroid_and_beat_spend_quintiles(
    spark, sample_dir, scale
):
    result_df = customer_segments(spark, sample_dir(scale))
    expected = run_sql(
        f"""SELECT user_id, DATE '2024-01-31' - epoch_ms(max(date_delivered) * 1000)::date AS days,
            count(*) AS orders, sum(coalesce(shopper_total_price, total_price, 0)) AS spend
        {ORDERS_SQL} GROUP BY user_id""",
        sample_dir(scale),
    )
    assert rows(result_df, "user_id", *RFM_COLUMNS) == rows(expected)

    buyers_pdf = result_df.toPandas().sort_values(
        ["spend", "user_id"], ignore_index=True
    )
    log_features = np.log1p(buyers_pdf[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std()

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(buyers_pdf.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.spend.is_monotonic_increasing
    assert (distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert compute_inertia(buyers_pdf.segment) <= compute_inertia(
        buyers_pdf.index * 5 // len(buyers_pdf)
    )


# The last case is a backtest ending at the default cutoff, like those used to tune the parameters.
@pytest.mark.parametrize(
    ("scale", "cutoff", "end"),
    [
        *((scale, "2024-01-01", "2100-01-01") for scale in SCALES),
        ("sf0.1", *BACKTEST_CUTOFFS),
    ],
)
def test_recommendations_exclude_past_purchases_and_beat_bestsellers(
    spark, sample_dir, scale, cutoff, end
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user, product, is_history in rows(
        run_sql(
            f"""SELECT DISTINCT user_id, product_id, delivered_at < '{cutoff}' AS is_history
            FROM ({build_sql_spec("delivered_lines")})
            WHERE user_id NOT NULL AND delivered_at < '{end}'""",
            sample_dir(scale),
        )
    ):
        (train_purchases if is_history else holdout_purchases)[user].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    result_df = product_recommendations(
        spark, sample_dir(scale), parse_timestamp(cutoff)
    )
    for user, position, product in rows(result_df):
        recommendations[user][position] = product

    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for user, purchased in train_purchases.items():
        candidates = [product for product in bestsellers if product not in purchased]
        products = set(recommendations[user].values())
        assert list(recommendations[user]) == list(range(1, len(candidates[:8]) + 1))
        assert len(products) == len(recommendations[user]) and products <= set(
            candidates
        )
        hits += len(products & holdout_purchases[user])
        baseline_hits += len(holdout_purchases[user].intersection(candidates[:8]))
    assert hits > baseline_hits


def test_recommendations_ignore_purchases_after_cutoff(spark, sample_dir, tmp_path):
    source_dir = sample_dir("sf0.01")
    history_dir = copy_sample_with_carts(
        source_dir, tmp_path, f"{ORDERS_SQL} AND date_delivered < {JANUARY}"
    )
    assert rows(product_recommendations(spark, history_dir)) == rows(
        product_recommendations(spark, source_dir)
    )


def test_recommends_all_unpurchased_products_from_small_catalog(spark, inputs):
    delivered_fields = {"status": "delivered", "date_delivered": NOVEMBER}
    inputs.add(
        "carts",
        *({"id": user, "user_id": user, **delivered_fields} for user in (1, 2, 3)),
    )
    inputs.add("shop_products", *({"id": n, "product_id": n} for n in (10, 20, 30)))
    cart_lines = [(1, 10), (1, 20), (1, 30), (2, 10), (3, 30)]
    inputs.add(
        "cart_products",
        *(
            {"id": i, "cart_id": c, "product_shop_id": p}
            for i, (c, p) in enumerate(cart_lines)
        ),
    )
    assert rows(product_recommendations(spark, inputs.dir)) == [
        (2, 1, 30),
        (2, 2, 20),
        (3, 1, 10),
        (3, 2, 20),
    ]


def test_single_class_training_data_falls_back_to_base_rate(spark, inputs):
    on_time_fields = {
        "status": "delivered",
        "date_delivered": NOVEMBER,
        "slot_finish": NOVEMBER + 1,
    }
    inputs.add("carts", {"id": 1, **on_time_fields}, {"id": 2, **on_time_fields})
    inputs.add(
        "carts",
        {"id": 3, **on_time_fields, "date_delivered": JANUARY, "slot_finish": JANUARY},
    )
    assert rows(late_delivery_model(spark, inputs.dir)) == [(3, True, 0.25)]


def test_identical_buyers_share_one_segment(spark, inputs):
    delivered_fields = {
        "status": "delivered",
        "date_delivered": JANUARY,
        "total_price": -5,
    }
    inputs.add(
        "carts", *({"id": user, "user_id": user, **delivered_fields} for user in (1, 2))
    )
    assert rows(customer_segments(spark, inputs.dir), "segment") == [(0,), (0,)]
