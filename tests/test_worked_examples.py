"""Check the built-in queries against hand-computed results on the 14-row Play Tennis dataset.

Outlook, temperature, humidity and wind map to the first four attribute columns of each table.
"""

from __future__ import annotations

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import brute_force
from tests.samples import (
    CAR_DOMAINS,
    TENNIS_DOMAINS,
    TENNIS_LINES,
    TENNIS_ROWS,
    TENNIS_TREE,
    generate_car_rows,
    format_header,
)
from tests.support import collect_sorted_rows
from treeframe.plans.catalog import get_all_plans
from treeframe.sources.tables import TABLE_SCHEMAS

# "Snow" never occurs in the training data, which leaves one branch empty.
DOMAINS = {**TENNIS_DOMAINS, "Outlook": [*TENNIS_DOMAINS["Outlook"], "Snow"]}
DOMAIN_VALUES = list(DOMAINS.values())
CAR_COLUMNS = ("buying", "maint", "doors", "persons", "class_label")
INSPECTION_COLUMNS = ("engine", "gearbox", "brakes", "tyres", "verdict")
TEMPERATURES = (85, 80, 83, 70, 68, 65, 64, 72, 69, 75, 75, 72, 81, 71)
HUMIDITY = (85, 90, 86, 96, 80, 70, 65, 95, 70, 80, 70, 90, 75, 91)
JANUARY = datetime(2025, 1, 15)
FEBRUARY = datetime(2025, 2, 15)
LINEITEM_COLUMNS = "l_extendedprice double, l_quantity double, l_returnflag string, l_linestatus string"

FULL_TREE = [
    ("", "inner", 0, "Yes"),
    ("0", "inner", 2, "No"),
    ("0.0", "leaf", -1, "No"),
    ("0.1", "leaf", -1, "Yes"),
    ("1", "leaf", -1, "Yes"),
    ("2", "inner", 3, "Yes"),
    ("2.0", "leaf", -1, "Yes"),
    ("2.1", "leaf", -1, "No"),
    ("3", "leaf", -1, None),
]
HUMIDITY_STUMP = [
    ("", "inner", 2, "Yes"),
    ("0", "leaf", -1, "No"),
    ("1", "leaf", -1, "Yes"),
]
OPEN_ROOT = [("", "open", -1, None)]
OPEN_OUTLOOKS = [("", "inner", 0, "No"), *((path, "open", -1, None) for path in "0123")]


def nodes(tree, **keys):
    return [
        dict(zip(("node_path", "kind", "attr_idx", "node_label"), node), **keys)
        for node in tree
    ]


def ratings(rows):
    timestamps = [JANUARY] * 7 + [FEBRUARY] * 7
    return [
        dict(
            zip(CAR_COLUMNS, row), rating_id=i, dealer_id=1, rated_at=ts, arrived_at=ts
        )
        for i, (row, ts) in enumerate(zip(rows, timestamps))
    ]


def make_line_records(lines):
    return [
        dict(dataset_id=1, file_id=1, line_no=i, line=line)
        for i, line in enumerate(lines)
    ]


def report(report_id, written_at, body):
    text = "\n".join(
        ["Elapsed time: 1.0", "", "---new tree---", "", *body, "", "---end tree---"]
    )
    return dict(
        report_id=report_id, dataset_id=1, written_at=written_at, file_text=text
    )


TABLES = {
    "car_domains": [
        dict(attr=name, attr_idx=index, is_target=index == 4, declared=values)
        for index, (name, values) in enumerate(zip(CAR_COLUMNS, DOMAIN_VALUES))
    ],
    "car_ratings": ratings(TENNIS_ROWS),
    "car_offers": [
        dict(
            zip(CAR_COLUMNS, row),
            offer_id=i,
            revision=1,
            dealer_id=i,
            offered_at=JANUARY,
        )
        for i, row in enumerate(
            [("Sunny", "Hot", "High"), ("Rain", "Mild"), ("Snow",)], 1
        )
    ],
    "car_trees": nodes(FULL_TREE, model_name="live")
    + nodes(HUMIDITY_STUMP, model_name="trial"),
    "dealer_trees": nodes(OPEN_OUTLOOKS, dealer_id=1),
    "inspections": [
        dict(
            zip(INSPECTION_COLUMNS, row),
            inspection_id=5 * i + 1,
            mileage_km=temperature,
            exhaust=humidity,
        )
        for i, (row, temperature, humidity) in enumerate(
            zip(TENNIS_ROWS, TEMPERATURES, HUMIDITY)
        )
    ],
    "header_files": [dict(dataset_id=1, file_text=format_header(DOMAINS))],
    "data_lines": make_line_records(TENNIS_LINES),
    "report_files": [
        report(1, JANUARY, [*TENNIS_TREE[:4], "Outlook = Rain : Yes"]),
        report(2, FEBRUARY, TENNIS_TREE),
    ],
    "weather_header": [dict(file_text=format_header(DOMAINS))],
    "weather_lines": make_line_records(TENNIS_LINES),
}
# Add two holdout rows. The full tree classifies only the first one correctly.
INSPECTIONS_WITH_HOLDOUT = TABLES["inspections"] + [
    dict(
        zip(INSPECTION_COLUMNS, ("Sunny", "Cool", "High", "Strong", "No")),
        inspection_id=0,
    ),
    dict(
        zip(INSPECTION_COLUMNS, ("Rain", "Hot", "Normal", "Strong", "Yes")),
        inspection_id=5,
    ),
]


@pytest.fixture
def query(spark, tmp_path_factory):
    """Return a function that runs a named query on `TABLES`, with optional table overrides."""

    def run_query(name, **overrides):
        data_dir = tmp_path_factory.mktemp("days")
        for table, records in {**TABLES, **overrides}.items():
            schema = to_arrow_schema(
                StructType.fromDDL(TABLE_SCHEMAS.get(table, LINEITEM_COLUMNS))
            )
            pq.write_table(
                pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
            )
        return get_all_plans()[name](spark, str(data_dir)).drop(
            "dealer_id", "dataset_id"
        )

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def fit_and_predict(train_rows, test_rows):
    tree = brute_force.grow(train_rows, DOMAIN_VALUES)
    labels = {path: label for path, _, _, label in tree}
    return tree, [
        (row[-1], labels[brute_force.trace_decision_path(tree, DOMAIN_VALUES, row)[-1]])
        for row in test_rows
    ]


def test_unpivot_candidates_and_dense_counts(query):
    candidates_df = query("unpivot_candidates")
    assert candidates_df.count() == 14 * 3
    assert collect_sorted_rows(candidates_df.where("rating_id = 5")) == [
        (5, "2", 1, "Cool", "No"),
        (5, "2", 2, "Normal", "No"),
        (5, "2", 3, "Strong", "No"),
    ]
    cube = collect_sorted_rows(query("dense_counts"))
    assert len(cube) == 4 * (4 + 3 + 2 + 2) * 2
    assert [cell[2:] for cell in cube if cell[:2] == ("0", 2)] == [
        ("High", "No", 3),
        ("High", "Yes", 0),
        ("Normal", "No", 0),
        ("Normal", "Yes", 2),
    ]
    assert {n for path, attr_idx, _, _, n in cube if attr_idx == 0 or path == "3"} == {
        0
    }


def test_split_scores(query):
    assert collect_sorted_rows(
        query("split_scores").where("path = '0'")
    ) == approx_rows(
        ("0", 1, 5, 2.0, 0.4, 0.570951),
        ("0", 2, 5, 0.0, 0.0, 0.970951),
        ("0", 3, 5, 4.754888, 0.950978, 0.019973),
    )


def test_best_split_and_tie_breaking(query):
    assert collect_sorted_rows(query("best_split")) == [
        ("0", 2, "doors", 0.0, 1),
        ("1", 1, "maint", 0.0, 3),
        ("2", 3, "persons", 0.0, 1),
    ]
    # Temperature and humidity are the only attributes that differ between these two rows.
    records = ratings([TENNIS_ROWS[0], TENNIS_ROWS[8]])
    tree = nodes(OPEN_ROOT, dealer_id=1)
    best_split_df = query("best_split", car_ratings=records, dealer_trees=tree)
    assert collect_sorted_rows(best_split_df) == [("", 1, "maint", 0.0, 2)]


def test_node_decisions_and_frontier_expansion(query):
    assert collect_sorted_rows(query("decide_nodes")) == [
        ("0", 5, "No", "split", "doors"),
        ("1", 4, "Yes", "pure", None),
        ("2", 5, "Yes", "split", "persons"),
        ("3", 0, None, "empty", None),
    ]
    assert collect_sorted_rows(query("expand_children")) == [
        ("0.0", "0", 5, "doors", "High", "1,3", 3),
        ("0.1", "0", 6, "doors", "Normal", "1,3", 2),
        ("2.0", "2", 13, "persons", "Weak", "1,2", 3),
        ("2.1", "2", 14, "persons", "Strong", "1,2", 2),
    ]


def test_purity_and_class_distribution(query):
    assert collect_sorted_rows(query("node_purity")) == approx_rows(
        ("0", 5, 2, False, 0.970951),
        ("1", 4, 1, True, 0.0),
        ("2", 5, 2, False, 0.970951),
        ("3", 0, 0, True, 0.0),
    )
    distribution_df = query("class_distribution").where("model_name = 'trial'")
    assert collect_sorted_rows(
        distribution_df, "path", "label", "n", "share"
    ) == approx_rows(
        ("", "No", 5, 5 / 14),
        ("", "Yes", 9, 9 / 14),
        ("0", "No", 4, 4 / 7),
        ("0", "Yes", 3, 3 / 7),
        ("1", "No", 1, 1 / 7),
        ("1", "Yes", 6, 6 / 7),
    )


def test_branch_totals(query):
    assert collect_sorted_rows(
        query("branch_totals").where("attr_idx = 0")
    ) == approx_rows(
        (0, 0, "Sunny", 5, 5 / 14),
        (0, 1, "Overcast", 4, 4 / 14),
        (0, 2, "Rain", 5, 5 / 14),
        (0, 3, "Snow", 0, 0.0),
    )


def test_ranks_car_attributes_by_information_gain(query):
    header = [dict(dataset_id=1, file_text=format_header(CAR_DOMAINS))]
    car_records = make_line_records(map(",".join, generate_car_rows()))
    ranked_df = query("rank_attributes", header_files=header, data_lines=car_records)
    assert collect_sorted_rows(
        ranked_df, "gain_rank", "attr", "n", "gain"
    ) == approx_rows(
        (1, "safety", 1728, 0.262184),
        (2, "persons", 1728, 0.219663),
        (3, "buying", 1728, 0.096449),
        (4, "maint", 1728, 0.073704),
        (5, "lug_boot", 1728, 0.030008),
        (6, "doors", 1728, 0.004486),
    )


def test_gain_ratios(query):
    columns = "ratio_rank", "attr", "n_values", "gain", "split_info", "gain_ratio"
    ranked = collect_sorted_rows(query("rank_by_gain_ratio"), *columns)
    assert ranked[:4] == approx_rows(
        (1, "engine", 3, 0.246750, 1.577406, 0.156428),
        (2, "brakes", 2, 0.151836, 1.0, 0.151836),
        (3, "tyres", 2, 0.048127, 0.985228, 0.048849),
        (4, "gearbox", 3, 0.029223, 1.556657, 0.018773),
    )
    assert [(rank, *scores) for rank, _, *scores in ranked[4:]] == [
        (5, 1, 0, 0, 0)
    ] * 11


def test_bucketed_line_items(query):
    # One item is low-priced, one is mid-priced and two are high-priced. Price and flag each
    # separate the high-priced items from the rest.
    items = [
        (4_999, 5, "A", "F"),
        (5_000, 5, "A", "O"),
        (35_000, 10, "R", "F"),
        (7e4, 1, "R", "O"),
    ]
    columns = [column.split()[0] for column in LINEITEM_COLUMNS.split(", ")]
    ranked_df = query(
        "rank_bucketed_lineitems", lineitem=[dict(zip(columns, item)) for item in items]
    )
    assert collect_sorted_rows(ranked_df) == approx_rows(
        (0, "price", 4, 0.5, 1.0, True),
        (1, "qty", 4, 1.5, 0.0, False),
        (2, "flag", 4, 0.5, 1.0, False),
        (3, "status", 4, 1.0, 0.5, False),
    )


def test_pair_gains_and_forward_selection(query):
    # Splitting on outlook and humidity leaves two impure groups, both Rain, with class counts
    # of 1:1 and 2:1.
    conditional_entropy = (2 + 3 * 0.918296) / 14
    pair_df = query("attribute_pair_gains").where(
        "attr_a = 'engine' AND attr_b = 'brakes'"
    )
    joint_gain = 0.940286 - conditional_entropy
    mutual_info = 1 - (10 * 0.970951 + 4) / 14
    assert collect_sorted_rows(pair_df) == approx_rows(
        ("engine", "brakes", joint_gain, joint_gain - 0.398585, mutual_info)
    )
    assert collect_sorted_rows(query("select_attributes_forward"))[:3] == approx_rows(
        (1, "engine", 0.693536, 3),
        (2, "brakes", conditional_entropy, 6),
        (3, "tyres", 0.0, 12),
    )


def test_cut_points(query):
    expected = approx_rows(
        ("exhaust", 80, 7, 7, 0.151836), ("mileage_km", 83, 13, 1, 0.113401)
    )
    assert collect_sorted_rows(query("numeric_cut_points")) == expected


def test_naive_bayes(query):
    yes_factor = 9 / (12 * 12 * 11 * 11)
    no_factor = 5 / (8 * 8 * 7 * 7)
    sunny_yes = yes_factor * 3 * 4 * 4 * 4
    sunny_no = no_factor * 4 * 2 * 5 * 4
    rainy_yes = yes_factor * 4 * 3 * 7 * 4
    rainy_no = no_factor * 3 * 3 * 2 * 4
    assert collect_sorted_rows(
        query("naive_bayes_baseline", inspections=INSPECTIONS_WITH_HOLDOUT)
    ) == approx_rows(
        (0, "No", sunny_no / (sunny_yes + sunny_no)),
        (5, "Yes", rainy_yes / (rainy_yes + rainy_no)),
    )


def test_probabilities_and_fallbacks(query):
    probabilities_df = query("predict_probabilities").where("label = 'Yes'")
    expected = approx_rows((1, 3, 1 / 5), (2, 5, 4 / 7), (3, 0, 1 / 2))
    assert (
        collect_sorted_rows(probabilities_df, "offer_id", "support", "probability")
        == expected
    )
    assert collect_sorted_rows(query("predict_with_fallback").drop("revision")) == [
        (1, "dealer", "", "No"),
        (2, "live", "2", "Yes"),
        (3, "live", "", "Yes"),
    ]


def test_report_scoring_and_diff(query):
    scored = collect_sorted_rows(
        query("score_from_reports"), "line_no", "report_id", "prediction"
    )
    assert scored == [(line_no, 2, row[-1]) for line_no, row in enumerate(TENNIS_ROWS)]
    assert collect_sorted_rows(query("diff_tree_reports")) == [(2, 1, 3, 2, 1, False)]


def test_confusion_matrix_and_model_comparison(query):
    assert collect_sorted_rows(query("confusion_matrix")) == [
        ("live", "No", "No", 5),
        ("live", "Yes", "Yes", 9),
        ("trial", "No", "No", 4),
        ("trial", "No", "Yes", 1),
        ("trial", "Yes", "No", 3),
        ("trial", "Yes", "Yes", 6),
    ]
    assert collect_sorted_rows(query("compare_models")) == [(14, 4, 10, 4, 0, 0, 4.0)]


def test_drift_and_importance(query):
    # Six leaf buckets plus one for rows that reach no leaf, each with add-one smoothing.
    baseline = [n / 21 for n in (4, 3, 5, 4, 3, 1, 1)]
    observed = [n / 10 for n in (2, 1, 1, 1, 1, 2, 2)]
    psi = sum(
        (p_obs - p_base) * math.log(p_obs / p_base)
        for p_obs, p_base in zip(observed, baseline)
    )
    assert collect_sorted_rows(
        query("leaf_drift"), "n", "n_stuck", "psi"
    ) == approx_rows((3, 1, psi))
    assert collect_sorted_rows(query("attribute_importance").fillna(-1)) == approx_rows(
        ("buying", 1, 0, 0.246750),
        ("doors", 1, 1, 5 / 14 * 0.970951),
        ("maint", 0, -1, 0.0),
        ("persons", 1, 1, 5 / 14 * 0.970951),
    )


def test_depth_sweep_and_reduced_error_pruning(query):
    sweep_rows = collect_sorted_rows(
        query("depth_sweep", inspections=INSPECTIONS_WITH_HOLDOUT)
    )
    full_tree_rows = ((depth, 8, 1.0, 0.5) for depth in range(2, 13))
    assert sweep_rows == approx_rows(
        (0, 1, 9 / 14, 0.5), (1, 4, 10 / 14, 1.0), *full_tree_rows
    )
    pruned_df = query("prune_reduced_error", inspections=INSPECTIONS_WITH_HOLDOUT)
    expected = [("", 14, 2), ("0", 4, 0), ("1", 5, 1), ("2", 5, 1)]
    assert collect_sorted_rows(pruned_df, "path", "n", "n_held") == expected


def test_cross_validation_and_backtest_match_brute_force(query):
    expected = []
    for fold in range(5):
        train_rows = [row for i, row in enumerate(TENNIS_ROWS) if i % 5 != fold]
        tree, predictions = fit_and_predict(train_rows, TENNIS_ROWS[fold::5])
        n_correct = sum(actual == predicted for actual, predicted in predictions)
        test_counts = (
            len(predictions),
            n_correct,
            sum(predicted is None for _, predicted in predictions),
        )
        expected.append(
            (
                fold,
                len(train_rows),
                len(tree),
                *test_counts,
                n_correct / len(predictions),
            )
        )
    assert collect_sorted_rows(query("cross_validate")) == expected

    tree, predictions = fit_and_predict(TENNIS_ROWS[:7], TENNIS_ROWS[7:])
    n_correct = sum(actual == predicted for actual, predicted in predictions)
    expected_backtest = (
        date(2025, 2, 1),
        7,
        CAR_COLUMNS[tree[0][1]],
        7,
        n_correct,
        n_correct / 7,
    )
    assert collect_sorted_rows(query("monthly_backtest")) == [expected_backtest]


def test_class_metrics(query):
    # The full tree predicts No for the first two holdout rows and has no prediction for the third.
    holdout_lines = [
        "Sunny,Hot,High,Weak,No",
        "Rain,Hot,High,Strong,Yes",
        "Snow,Hot,High,Weak,No",
    ]
    records = [dict(line_no=5 * i, line=line) for i, line in enumerate(holdout_lines)]
    records += [
        dict(line_no=5 * i + 1, line=line) for i, line in enumerate(TENNIS_LINES)
    ]
    assert collect_sorted_rows(
        query("holdout_class_metrics", weather_lines=records)
    ) == [
        ("No", 2, 2, 1, 0.5, 0.5, 0.5),
        ("Yes", 1, 0, 0, None, 0.0, 0.0),
    ]
