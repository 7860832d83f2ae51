"""Tests for how streaming jobs handle duplicates, late data, restarts and crashes."""

from __future__ import annotations

import random
import uuid
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from tests import brute_force
from tests.samples import (
    CAR_DOMAINS,
    TENNIS_DOMAINS,
    TENNIS_LINES,
    TENNIS_ROWS,
    generate_car_rows,
)
from tests.support import (
    crashing_commit,
    collect_sorted_rows,
    settings,
    count_written_rows,
    subtrees_stay_small,
    create_df,
    create_string_df,
)
from treeframe import Limit, Schema, fit
from treeframe.operators.prediction import Predictor
from treeframe.operators.schema import Schemas
from treeframe.session import run_concurrently
from treeframe.sources.headers import parse_headers
from treeframe.sources.tables import TABLE_SCHEMAS
from treeframe.streaming.learning import HoeffdingTree, RetrainedTree, WeeklyGains
from treeframe.streaming.runtime import STATE_STORE_CONFIG, stream_lines, stream_table
from treeframe.streaming.scoring import DelayedLabelJoin, LivePredictions
from treeframe.streaming.validation import LineQualityMonitor

CAR_SCHEMA = Schema.from_lists(
    [*list(CAR_DOMAINS)[:-1], "class_label"], CAR_DOMAINS.values()
)
SAFE, UNSAFE, UNTESTED = (
    ("low", "low", "4", "4", "big", safety) for safety in ("high", "low", None)
)
MONDAY = datetime(2025, 3, 3)
DAY = timedelta(days=1)


class LandingZone:
    """A landing directory for one table's Parquet batches, and the stream that reads it."""

    def __init__(self, spark, base_dir, table):
        self._spark = spark
        self._path = base_dir / table
        self._table = table
        self._path.mkdir()
        self.stream = stream_table(spark, str(self._path), table)

    def deliver(self, *rows):
        df = create_df(self._spark, rows, TABLE_SCHEMAS[self._table])
        df.coalesce(1).write.parquet(str(self._path / uuid.uuid4().hex))


@pytest.fixture(scope="module")
def safety_model(spark):
    training_df = create_string_df(
        spark, [(*SAFE, "vgood"), (*UNSAFE, "unacc")], CAR_SCHEMA.columns
    )
    return Predictor(fit(training_df, CAR_SCHEMA).nodes, CAR_SCHEMA)


def make_offer(offer_id, car, revision=1, at=MONDAY, withdrawn=False):
    return (offer_id, revision, None, at, MONDAY, withdrawn, *car)


def make_rating(rating_id, offer_id, at, label="vgood", car=SAFE):
    return (rating_id, offer_id, None, at, MONDAY, *car, label)


def test_lines_are_deduplicated_and_counted_by_event_date(spark, tmp_path):
    header_df = create_df(
        spark, [(1, "a: x\nClass values: p")], "dataset_id bigint, file_text string"
    )
    job = LineQualityMonitor(
        spark, str(tmp_path / "job"), Schemas(parse_headers(header_df))
    )
    lines = LandingZone(spark, tmp_path, "data_lines")
    first_batch = [
        (1, 1, 1, MONDAY, "x,p"),
        (1, 1, 2, MONDAY, None),
        (1, 2, 1, MONDAY + 90 * DAY, "x,p"),
    ]
    lines.deliver(*first_batch, *first_batch)
    job.start(lines.stream).awaitTermination()
    lines.deliver(*first_batch, (1, 3, 1, MONDAY, "y,p"), (2, 4, 1, MONDAY, "x,p"))
    with crashing_commit(after=1):
        job.start(lines.stream).awaitTermination()
    job.start(lines.stream).awaitTermination()
    job.compact()

    assert collect_sorted_rows(job.daily()) == [
        (1, date(2025, 3, 3), 3, 1, 2, 0),
        (1, date(2025, 6, 1), 1, 1, 0, 0),
        (2, date(2025, 3, 3), 1, 0, 0, 1),
    ]
    expected = [(1, "blank"), (3, "undeclared"), (4, "no_header")]
    assert collect_sorted_rows(job.quarantine.read(), "file_id", "status") == expected
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)


def test_line_deduplication_uses_per_file_bitmaps(spark, tmp_path):
    header_df = create_df(
        spark, [(1, "a: x\nClass values: p")], "dataset_id bigint, file_text string"
    )
    create_monitor = partial(
        LineQualityMonitor,
        spark,
        str(tmp_path / "job"),
        Schemas(parse_headers(header_df)),
    )
    lines = LandingZone(spark, tmp_path, "data_lines")

    def write_lines(*line_keys):
        lines.deliver(*((1, *key, MONDAY, "y,p") for key in line_keys))

    edge_case_keys = [
        (1, -1),
        (1, 2**63 - 1),
        (1, -(2**63)),
        (1, None),
        (None, 0),
        (None, None),
        (5, 0),
    ]
    contiguous_keys = [(1, line_no) for line_no in range(640)]
    write_lines(*contiguous_keys[::2], *edge_case_keys, *edge_case_keys)
    create_monitor().start(lines.stream).awaitTermination()
    write_lines(*contiguous_keys, *contiguous_keys)
    with crashing_commit(after=2):
        create_monitor().start(lines.stream).awaitTermination()
    create_monitor().compact()
    write_lines((None, 0), (None, None))
    query = create_monitor().start(lines.stream)
    query.awaitTermination()

    assert collect_sorted_rows(create_monitor().daily()) == [
        (1, MONDAY.date(), 647, 0, 647, 0)
    ]
    quarantined = collect_sorted_rows(
        create_monitor().quarantine.read(), "file_id", "line_no"
    )
    assert len(quarantined) == 647 and set(quarantined) == {
        *contiguous_keys,
        *edge_case_keys,
    }
    assert not query.lastProgress.stateOperators
    # The first batch, the failed batch and its replay each write ten bitmap blocks.
    assert count_written_rows(tmp_path / "job" / "seen") == 3 * 10 + len(edge_case_keys)


@pytest.mark.parametrize("broadcast_bytes", [Limit.BROADCAST_BYTES.default, 0])
def test_each_revision_is_predicted_once(
    spark, tmp_path, safety_model, broadcast_bytes
):
    offers = LandingZone(spark, tmp_path, "car_offers")
    first_batch = [
        make_offer(1, SAFE),
        make_offer(1, SAFE),
        make_offer(2, UNTESTED, at=None),
    ]
    for rows in (
        first_batch,
        [
            *first_batch,
            make_offer(1, UNSAFE, 2),
            make_offer(2, SAFE, 2, withdrawn=True),
        ],
    ):
        offers.deliver(*rows)
        job = LivePredictions(spark, str(tmp_path / "job"), safety_model)
        with settings(spark, {Limit.BROADCAST_BYTES.setting: broadcast_bytes}):
            job.start(offers.stream).awaitTermination()
    assert collect_sorted_rows(job.read()) == [
        (1, 1, "2", False, "vgood"),
        (1, 2, "0", False, "unacc"),
        (2, 1, "", True, None),
    ]


def test_ratings_join_offers_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, safety_model
):
    offers, ratings = (
        LandingZone(spark, tmp_path, table) for table in ("car_offers", "car_ratings")
    )
    microsecond = timedelta(microseconds=1)

    def run_and_collect():
        job = DelayedLabelJoin(spark, str(tmp_path / "job"), safety_model)
        job.start(offers.stream, ratings.stream).awaitTermination()
        job.compact()
        return collect_sorted_rows(job.read())

    offers.deliver(
        make_offer(1, SAFE),
        make_offer(2, SAFE, revision=2),
        make_offer(3, SAFE, at=None),
    )
    ratings.deliver(
        make_rating(1, 1, MONDAY),
        make_rating(2, 2, MONDAY + 7 * DAY),
        make_rating(3, 3, MONDAY),
    )
    assert run_and_collect() == [(1, 1, 0, "vgood", "vgood", True)]

    offers.deliver(make_offer(1, SAFE), make_offer(2, UNTESTED))
    with crashing_commit(after=1):
        run_and_collect()
    ratings.deliver(
        make_rating(1, 1, MONDAY),
        make_rating(4, 1, MONDAY + 7 * DAY - microsecond, "acc"),
        make_rating(5, 1, MONDAY + 7 * DAY + microsecond),
        make_rating(6, 1, MONDAY - microsecond),
        make_rating(7, 1, MONDAY, "undeclared"),
        make_rating(8, None, MONDAY),
    )
    assert run_and_collect() == [
        (1, 1, 0, "vgood", "vgood", True),
        (2, 2, 604_800, None, "vgood", False),
        (4, 1, 604_799, "vgood", "acc", False),
    ]


def test_late_rating_scans_only_partitions_in_join_window(
    spark, tmp_path, safety_model
):
    offers, ratings = (
        LandingZone(spark, tmp_path, table) for table in ("car_offers", "car_ratings")
    )
    job = DelayedLabelJoin(spark, str(tmp_path / "job"), safety_model)
    offers.deliver(*(make_offer(i, SAFE, at=MONDAY + 30 * i * DAY) for i in range(4)))
    job.start(offers.stream, ratings.stream).awaitTermination()

    # Corrupt the partitions between the two join windows so the job fails if it reads them.
    out_of_window_files = list(tmp_path.glob("job/events/*/day=2025-0[45]-*/part-*"))
    assert len(out_of_window_files) == 2
    for file in out_of_window_files:
        file.write_bytes(b"unreadable")
    ratings.deliver(
        make_rating(1, 0, MONDAY + DAY), make_rating(2, 3, MONDAY + 90 * DAY)
    )
    job.start(offers.stream, ratings.stream).awaitTermination()
    assert collect_sorted_rows(job.read(), "rating_id", "offer_id") == [(1, 0), (2, 3)]


def test_late_row_updates_gains_for_its_week(spark, tmp_path):
    ratings = LandingZone(spark, tmp_path, "car_ratings")

    def ingest_and_collect_best_gains(*rows):
        ratings.deliver(*rows)
        job = WeeklyGains(spark, str(tmp_path / "job"), CAR_SCHEMA, "rated_at")
        job.start(ratings.stream).awaitTermination()
        return collect_sorted_rows(job.gains.read().filter("is_best").drop("is_best"))

    expected_next_week = (date(2025, 3, 10), "buying", 1, 0.0)
    on_time_rows = [
        make_rating(1, None, MONDAY),
        make_rating(2, None, MONDAY + 7 * DAY),
        make_rating(3, None, None),
    ]
    assert ingest_and_collect_best_gains(*on_time_rows) == [
        (date(2025, 3, 3), "buying", 1, 0.0),
        expected_next_week,
    ]
    late_row = make_rating(4, None, MONDAY + 6.9 * DAY, "unacc", UNSAFE)
    assert ingest_and_collect_best_gains(late_row) == [
        (date(2025, 3, 3), "safety", 2, 1.0),
        expected_next_week,
    ]
    assert count_written_rows(tmp_path / "job" / "gains") == (2 + 1) * CAR_SCHEMA.width
    WeeklyGains(spark, str(tmp_path / "job"), CAR_SCHEMA, "rated_at").compact()
    assert ingest_and_collect_best_gains(late_row, on_time_rows[0]) == [
        (date(2025, 3, 3), "safety", 4, 1.0),
        expected_next_week,
    ]


def test_retrained_tree_includes_data_from_deleted_source_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RetrainedTree(spark, str(tmp_path / "job"), Schema.declare(TENNIS_DOMAINS))
    for start, end in ((0, 2), (2, 7), (7, 14)):
        source_file = landing_dir / f"{start}.txt"
        source_file.write_text("\n".join([*TENNIS_LINES[start:end], "not valid"]))
        with subtrees_stay_small():
            job.start(stream_lines(spark, str(landing_dir))).awaitTermination()
        source_file.unlink()
        expected = brute_force.grow(TENNIS_ROWS[:end], list(TENNIS_DOMAINS.values()))
        assert (
            collect_sorted_rows(job.tree.read(), "path", "split_attr_idx", "n", "label")
            == expected
        )
    assert collect_sorted_rows(job.quarantine.read(), "file_name") == [
        ("0.txt",),
        ("2.txt",),
        ("7.txt",),
    ]


def test_hoeffding_tree_does_not_split_small_sample_and_counts_each_batch_once(
    spark, tmp_path
):
    sample_rows = generate_car_rows()[::85]
    batch_df = create_string_df(
        spark, [*sample_rows, (*UNTESTED, "acc")], CAR_SCHEMA.columns
    )
    job = HoeffdingTree(spark, str(tmp_path), CAR_SCHEMA)
    with crashing_commit():
        job.take("few", batch_df)
    for _ in range(2):
        job.take("few", batch_df)
    assert collect_sorted_rows(job.model().nodes, "path", "kind", "n") == [
        ("", "leaf", len(sample_rows))
    ]


def test_hoeffding_tree_depth_and_accuracy_are_stable_across_batch_sizes(
    spark, tmp_path
):
    cars = generate_car_rows()
    training_rows = [car for index, car in enumerate(cars) if index % 5] * 20
    random.Random(22).shuffle(training_rows)
    holdout_df = create_string_df(spark, cars[::5], CAR_SCHEMA.columns)

    def train_and_evaluate(n_batches):
        job_dir = tmp_path / str(n_batches)
        job = HoeffdingTree(spark, str(job_dir), CAR_SCHEMA)
        for batch_id in range(n_batches):
            job.take(
                str(batch_id),
                create_string_df(
                    spark, training_rows[batch_id::n_batches], CAR_SCHEMA.columns
                ),
            )
        model = job.model()
        depth, root_split = model.nodes.selectExpr(
            "max(depth)", "min_by(split_attr, depth)"
        ).first()
        results = collect_sorted_rows(
            model.predict(holdout_df), "class_label", "prediction"
        )
        assert (
            root_split == "safety"
            and count_written_rows(job_dir) / n_batches < len(training_rows) / 20
        )
        return depth, sum(actual == predicted for actual, predicted in results) / len(
            results
        )

    depths, accuracies = zip(
        *run_concurrently(spark, *(partial(train_and_evaluate, n) for n in (1, 4, 8)))
    )
    assert min(depths) >= max(max(depths) - 1, 5)
    assert min(accuracies) > max(max(accuracies) - 0.03, 0.85)
