"""Tests that the ML models use correct inputs, beat simple baselines and avoid data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shoptally import Store
from shoptally.plans import learning
from shoptally.standard import TODAY
from tests.support.compare import to_multiset, collect_dicts
from tests.support.sales import dated_sales, group_rows

CUTOFF = datetime(2025, 10, 23)
FORECAST_START = date(2025, 12, 24)
TRAINING_END = datetime(2025, 1, 1)


@pytest.fixture
def data(contents):
    return contents("sample")


@pytest.fixture
def run(spark, folders, tmp_path_factory):
    """Run a job (on the sample by default); return its rows and metrics keyed by first column."""

    def run_job(job, as_of_date, folder=folders["sample"]):
        output_path = str(tmp_path_factory.mktemp("model"))
        rows = collect_dicts(job(spark, folder, output_path, as_of_date))
        store = Store(spark, output_path)
        [metrics_df] = [
            store.read(name) for name in store.names() if name.endswith("_resumen")
        ]
        return rows, {
            row[metrics_df.columns[0]]: row for row in collect_dicts(metrics_df)
        }

    return run_job


@pytest.fixture
def known_before(export, data):
    """Return a function that exports the sample with only the orders created before a cutoff."""
    return lambda cutoff: export(
        **{
            **data,
            "ordenes": [
                o for o in data["ordenes"] if (o["created_at"] or cutoff) < cutoff
            ],
        }
    )


def column(rows, name):
    return np.array([row[name] for row in rows])


def auc(scores, labels):
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


@pytest.mark.parametrize("query", ["predict_inactivity"])
def test_inactivity_recency_and_labels_match_source_data(
    standard, contents, query, data_set
):
    data = contents(data_set)
    orders_by_customer = group_rows(
        (o for o in data["ordenes"] if o["created_at"]), lambda o: o["usuario_id"]
    )
    expected = []
    for customer in data["usuarios"]:
        day_offsets = [
            (o["created_at"] - CUTOFF).days
            for o in orders_by_customer.get(customer["id"], [])
        ]
        if any(offset < 0 for offset in day_offsets):
            recency_days = -max(offset for offset in day_offsets if offset < 0)
            expected.append(
                (
                    customer["id"],
                    recency_days,
                    not any(0 <= offset < 90 for offset in day_offsets),
                )
            )
    rows = standard.rows(query, data_set)
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected)
    assert all(0 <= row["probabilidad"] <= 1 for row in rows)


def test_inactivity_model_beats_recency_baseline_without_leakage(run, known_before):
    rows, metrics = run(learning.predict_inactivity, CUTOFF.date())
    probabilities = column(rows, "probabilidad")
    labels = column(rows, "inactivo")
    assert metrics["modelo"]["auc"] == pytest.approx(
        auc(probabilities, labels), abs=1e-3
    )
    assert metrics["base"]["auc"] == pytest.approx(
        auc(column(rows, "dias_sin_orden"), labels)
    )
    assert metrics["modelo"]["auc"] >= metrics["base"]["auc"]
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)

    history_only_rows, _ = run(
        learning.predict_inactivity, CUTOFF.date(), known_before(CUTOFF)
    )
    assert {
        row["usuario_id"]: row["probabilidad"] for row in history_only_rows
    } == pytest.approx(
        {row["usuario_id"]: row["probabilidad"] for row in rows}, abs=2e-8
    )


def squared_distances(points, centroids):
    return ((points[:, None, :] - np.array(centroids)[None, :, :]) ** 2).sum(axis=2)


def test_segmentation_cost_is_close_to_best_kmeans_restart(run, standard):
    rows, metrics = run(learning.segment_customers, TODAY)
    rfm_profiles = [
        tuple(row.values())[:4]
        for row in standard.rows("customer_rfm_profile", "sample")
    ]
    assert sorted(tuple(row.values())[:4] for row in rows) == sorted(rfm_profiles)

    log_features = np.log1p(
        [[row["recencia_dias"], row["ordenes"], float(row["gasto"])] for row in rows]
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = column(rows, "segmento")
    segment_means = [points[segments == segment].mean(axis=0) for segment in range(5)]
    distances = squared_distances(points, segment_means)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97

    best_cost, rng = np.inf, np.random.default_rng(0)
    for _ in range(20):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == n].mean(axis=0) for n in set(assignments)
            ]
        best_cost = min(
            best_cost, squared_distances(points, centroids).min(axis=1).sum()
        )
    assert distances[np.arange(len(rows)), segments].sum() <= 1.1 * best_cost

    for segment, mean in enumerate(segment_means):
        _, size, *centroid = list(metrics[segment].values())[:5]
        assert (size, centroid) == (
            (segments == segment).sum(),
            pytest.approx(mean.tolist()),
        )


def bought(data, time_filter):
    """Return the product IDs each known customer bought at times matching `time_filter`."""
    customer_ids = {customer["id"] for customer in data["usuarios"]}
    sales = (
        s
        for s in dated_sales(data)
        if s["usuario_id"] in customer_ids and time_filter(s["created_at"])
    )
    sales_by_customer = group_rows(sales, lambda sale: sale["usuario_id"])
    return {
        customer_id: {s["producto_id"] for s in customer_sales}
        for customer_id, customer_sales in sales_by_customer.items()
    }


@pytest.mark.parametrize("query", ["recommend_products"])
def test_recommendations_match_brute_force_scoring(standard, contents, query, data_set):
    data = contents(data_set)
    history = bought(data, lambda timestamp: timestamp < CUTOFF)
    category_by_product = {
        product["id"]: product["categoria_id"] for product in data["productos"]
    }
    buyer_counts = Counter(
        product_id for purchased in history.values() for product_id in purchased
    )
    category_counts = Counter(category_by_product[p] for p in buyer_counts.elements())
    total_purchases = buyer_counts.total()

    recommendations_by_customer = group_rows(
        standard.rows(query, data_set), lambda row: row["usuario_id"]
    )
    assert set(recommendations_by_customer) <= set(history)
    for customer_id, purchased in history.items():
        category_affinity = Counter(
            category_by_product[product_id] for product_id in purchased
        )
        scores = {
            p: count
            * (
                15 / total_purchases
                + category_affinity[category_by_product[p]]
                / category_counts[category_by_product[p]]
            )
            for p, count in buyer_counts.items()
            if p not in purchased
        }
        recommendations = sorted(
            recommendations_by_customer.get(customer_id, []),
            key=lambda row: row["posicion"],
        )
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [row["posicion"] for row in recommendations] == list(
            range(1, len(top_scores) + 1)
        )
        assert np.allclose(
            [row["puntaje"] for row in recommendations], top_scores, rtol=1e-9
        )
        assert np.allclose(
            [scores.pop(row["producto_id"]) for row in recommendations],
            top_scores,
            rtol=1e-9,
        )


def test_recommendations_beat_best_seller_baseline(run, data):
    rows, metrics = run(learning.recommend_products, CUTOFF.date())
    history = bought(data, lambda t: t < CUTOFF)
    holdout = bought(data, lambda t: t >= CUTOFF)
    buyer_counts = Counter(
        product_id for purchased in history.values() for product_id in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    recommendations_by_method = {
        "modelo": [(row["usuario_id"], row["producto_id"]) for row in rows],
        "base": [
            (customer_id, product_id)
            for customer_id, purchased in history.items()
            for product_id in [p for p in ranking if p not in purchased][:10]
        ],
    }
    for method, pairs in recommendations_by_method.items():
        assert metrics[method]["aciertos"] == sum(
            p in holdout.get(c, ()) for c, p in pairs
        )
        assert metrics[method]["productos"] == len(
            {p for c, p in pairs if c in holdout}
        )
    assert metrics["modelo"]["aciertos"] > metrics["base"]["aciertos"]
    assert metrics["modelo"]["productos"] > 2 * metrics["base"]["productos"]


def compute_daily_units(data):
    units = Counter()
    for sale in dated_sales(data):
        units[sale["categoria_id"], sale["created_at"].date()] += sale["cantidad"]
    return units


@pytest.mark.parametrize("query", ["forecast_category_demand"])
def test_forecast_has_correct_actuals_and_valid_predictions(
    standard, contents, query, data_set
):
    units = compute_daily_units(contents(data_set))
    rows = standard.rows(query, data_set)
    days = [FORECAST_START + timedelta(days=n) for n in range(28)]
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(
        (category["id"], day, units[category["id"], day])
        for category in contents(data_set)["categorias"]
        for day in days
    )
    categories_with_history = {
        category_id for category_id, day in units if day < FORECAST_START
    }
    for row in rows:
        assert 0 <= row["pronostico"] < np.inf
        assert row["categoria_id"] in categories_with_history or row["pronostico"] == 0


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    run, data, known_before
):
    rows, metrics = run(learning.forecast_category_demand, FORECAST_START)
    units = compute_daily_units(data)
    actual = column(rows, "unidades")

    def predict_seasonal_naive(row):
        day = FORECAST_START + timedelta(
            days=(row["dia"] - FORECAST_START).days % 7 - 7
        )
        return units[row["categoria_id"], day]

    absolute_error = np.abs(column(rows, "pronostico") - actual).sum()
    assert metrics["modelo"]["error_absoluto"] == pytest.approx(absolute_error)
    assert (
        metrics["base"]["error_absoluto"]
        == np.abs(list(map(predict_seasonal_naive, rows)) - actual).sum()
    )
    assert absolute_error < 0.9 * metrics["base"]["error_absoluto"]
    assert column(rows, "pronostico").sum() == pytest.approx(actual.sum(), rel=0.3)

    history_folder = known_before(datetime(2025, 12, 24))
    history_only_rows, _ = run(
        learning.forecast_category_demand, FORECAST_START, history_folder
    )
    assert {
        (r["categoria_id"], r["dia"]): r["pronostico"] for r in history_only_rows
    } == pytest.approx(
        {(r["categoria_id"], r["dia"]): r["pronostico"] for r in rows}, abs=2e-6
    )


def get_training_product_categories(data):
    category_ids = {category["id"] for category in data["categorias"]}
    pre_cutoff_products = (
        p for p in data["productos"] if (p["created_at"] or TRAINING_END) < TRAINING_END
    )
    return {
        p["id"]: p["categoria_id"]
        for p in pre_cutoff_products
        if p["categoria_id"] in category_ids
    }


@pytest.mark.parametrize("query", ["suggest_product_category"])
def test_holdout_products_get_valid_and_consistent_category_suggestions(
    standard, contents, query, data_set
):
    data = contents(data_set)
    rows = standard.rows(query, data_set)
    training_labels = get_training_product_categories(data)
    category_ids = {c["id"] for c in data["categorias"]}
    holdout_products = {
        p["id"]: p for p in data["productos"] if p["id"] not in training_labels
    }
    assert sorted(row["producto_id"] for row in rows) == sorted(holdout_products)
    suggestion_by_text = {}
    for row in rows:
        product = holdout_products[row["producto_id"]]
        suggestion = row["categoria_sugerida"]
        actual = product["categoria_id"]
        assert row["categoria_actual"] == (actual if actual in category_ids else None)
        assert suggestion in training_labels.values()
        text = (product["nombre"], product["descripcion"] or "")
        assert suggestion_by_text.setdefault(text, suggestion) == suggestion


def test_category_suggestions_halve_baseline_error_without_leakage(run, data, export):
    rows, metrics = run(learning.suggest_product_category, TRAINING_END.date())
    training_labels = get_training_product_categories(data)
    [(majority_class, _)] = Counter(training_labels.values()).most_common(1)
    labeled_rows = [row for row in rows if row["categoria_actual"] is not None]
    actual = column(labeled_rows, "categoria_actual")
    accuracy = (actual == column(labeled_rows, "categoria_sugerida")).mean()
    baseline = metrics["base"]
    assert metrics["modelo"]["exactitud"] == pytest.approx(accuracy)
    assert baseline["exactitud"] == pytest.approx((actual == majority_class).mean())
    assert 1 - accuracy <= (1 - baseline["exactitud"]) / 2

    masked_products = [
        p if p["id"] in training_labels else {**p, "categoria_id": -1}
        for p in data["productos"]
    ]
    folder = export(categorias=data["categorias"], productos=masked_products)
    masked_rows, _ = run(learning.suggest_product_category, TRAINING_END.date(), folder)
    assert to_multiset(masked_rows) == to_multiset(
        {**row, "categoria_actual": None} for row in rows
    )


def make_single_product_shop(export, orders):
    """Export a shop with one single-unit order per (customer ID, timestamp) pair in `orders`."""
    return export(
        categorias=[{"id": 1}],
        usuarios=[{"id": customer_id} for customer_id in dict(orders)],
        productos=[{"id": 1, "categoria_id": 1}],
        ordenes=[
            {
                "id": n,
                "usuario_id": customer_id,
                "total": 5,
                "status": "pagado",
                "created_at": timestamp,
            }
            for n, (customer_id, timestamp) in enumerate(orders)
        ],
        orden_detalles=[
            {"id": n, "orden_id": n, "producto_id": 1, "cantidad": 1}
            for n in range(len(orders))
        ],
    )


@pytest.mark.parametrize("days_ago", [[3], [3, 3, 3], [3, 3, 200]])
def test_segment_count_is_capped_at_distinct_point_count(run, export, days_ago):
    orders = [(n, CUTOFF - timedelta(days=days)) for n, days in enumerate(days_ago)]
    rows, _ = run(
        learning.segment_customers, TODAY, make_single_product_shop(export, orders)
    )
    assert len(rows) == len(days_ago)
    assert set(column(rows, "segmento")) == set(range(len(set(days_ago))))


def test_inactivity_model_predicts_base_rate_for_constant_training_features(
    run, export
):
    old_order_time = CUTOFF - timedelta(days=200)
    recent_order_time = CUTOFF - timedelta(days=10)
    orders = [(n, old_order_time) for n in range(4)] + [(0, recent_order_time)]
    rows, _ = run(
        learning.predict_inactivity,
        CUTOFF.date(),
        make_single_product_shop(export, orders),
    )
    assert column(rows, "probabilidad") == pytest.approx(0.75, abs=0.01)


@pytest.mark.parametrize("days_of_history", [10, 200])
def test_constant_demand_produces_constant_forecast(run, export, days_of_history):
    days = range(1, days_of_history + 1)
    orders = [(1, datetime(2025, 12, 24) - timedelta(days=n)) for n in days] * 3
    folder = make_single_product_shop(export, orders)
    rows, _ = run(learning.forecast_category_demand, FORECAST_START, folder)
    assert column(rows, "pronostico") == pytest.approx(3)


def test_spike_in_short_history_is_not_treated_as_trend(run, export):
    orders = [(1, datetime(2025, 12, 24) - timedelta(days=n)) for n in range(1, 36)]
    folder = make_single_product_shop(export, orders * 3 + orders[:1] * 500)
    rows, _ = run(learning.forecast_category_demand, FORECAST_START, folder)
    assert 3 <= column(rows, "pronostico").mean() <= 6


def test_three_year_old_orders_affect_forecast_seasonality(run, export):
    recent_orders = [
        (1, datetime(2025, 12, 24) - timedelta(days=n)) for n in range(1, 60)
    ]
    old_january_orders = [(1, datetime(2023, 1, 10))] * 40

    def compute_january_to_december_ratio(orders):
        folder = make_single_product_shop(export, orders)
        rows, _ = run(learning.forecast_category_demand, FORECAST_START, folder)
        forecast_by_day = {row["dia"]: row["pronostico"] for row in rows}
        return (
            forecast_by_day[FORECAST_START + timedelta(days=14)]
            / forecast_by_day[FORECAST_START]
        )

    assert compute_january_to_december_ratio(recent_orders) == pytest.approx(1)
    assert compute_january_to_december_ratio(recent_orders + old_january_orders) > 1.2


def test_no_category_is_suggested_without_training_products(run, export):
    folder = export(productos=[{"id": 1, "nombre": "Taza", "categoria_id": 4}])
    rows, _ = run(learning.suggest_product_category, TRAINING_END.date(), folder)
    assert rows == [
        {"producto_id": 1, "categoria_actual": None, "categoria_sugerida": None}
    ]
