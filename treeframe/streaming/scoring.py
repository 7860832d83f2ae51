"""Streaming predictions for offers, and a join of those predictions with delayed ratings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from treeframe.functions.sql import quoted
from treeframe.operators.lookup import Lookup
from treeframe.operators.prediction import Predictor
from treeframe.sources.batches import AppendTable
from treeframe.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    start_parquet_append,
    start_foreach_batch,
)


class LivePredictions:
    """Appends one prediction per offer revision, even with duplicate or late-arriving events."""

    def __init__(self, spark: SparkSession, folder: str, model: Predictor) -> None:
        self._spark = spark
        self._folder = folder
        self._model = model

    def start(
        self, offers: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a streaming query that scores offers, skipping withdrawals."""
        dedup_keys = ["offer_id", "revision"]
        predictions = (
            self._model.predict(offers.filter("NOT withdrawn"))
            .selectExpr(*dedup_keys, "path", "outcome = 'stuck' AS stuck", "prediction")
            .dropDuplicates(dedup_keys)
        )
        return start_parquet_append(
            predictions, f"{self._folder}/predictions", self._folder, trigger
        )

    def read(self) -> DataFrame:
        """Return the stored predictions: ``offer_id, revision, path, stuck, prediction``."""
        return self._spark.read.parquet(f"{self._folder}/predictions")


class DelayedLabelJoin:
    """Joins the prediction for each offer's first revision with ratings made within the horizon.

    Either side may arrive first and lateness is unbounded, so state can never be evicted. A
    stream-stream join would keep all ratings of an offer under one state key, so both sides are
    appended to a table partitioned by day instead. Each micro-batch reads only the partitions
    within the horizon of its events, and a heavily rated offer is split like any other hot key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: Predictor, horizon_days: int = 7
    ) -> None:
        self._events = AppendTable(spark, f"{folder}/events", partition_by="day")
        self._pairs = AppendTable(spark, f"{folder}/pairs", partition_by="day")
        self._folder = folder
        self._model = model
        self._horizon_days = horizon_days

    def start(
        self, offers: DataFrame, ratings: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a streaming query that joins offer predictions with ratings."""
        schema = self._model.schema
        labelled = ratings.selectExpr(
            "offer_id",
            "rating_id",
            "rated_at AS happened_at",
            f"{quoted(schema.target)} AS label",
        )
        rating_events = schema.with_declared_class(labelled).select(*labelled.columns)
        offer_events = self._model.predict(offers.filter("revision = 1")).selectExpr(
            "offer_id", "NULL", "offered_at", "prediction"
        )
        events = (
            rating_events.dropna()
            .union(offer_events)
            .dropna(subset=["offer_id", "happened_at"])
        )
        events_with_day = events.selectExpr("*", "date(happened_at) AS day")
        return start_foreach_batch(events_with_day, self._take, self._folder, trigger)

    def read(self) -> DataFrame:
        """Return the pairs: ``rating_id, offer_id, delay_seconds, prediction, actual, correct``."""
        return self._pairs.read().drop("day")

    def compact(self) -> None:
        """Compact the small files from previous batches. Call only while the query is stopped."""
        self._events.compact()
        self._pairs.compact()

    def _take(self, batch_id: str, events: DataFrame) -> None:
        self._events.append(batch_id, events)
        new_events = self._events.read_newest()
        # Prune partitions: both rows of any new pair fall within the horizon of a new event.
        batch_days = (row.day for row in new_events.select("day").distinct().collect())
        partition_filter = col("day").isin(_days_around(batch_days, self._horizon_days))
        candidate_events = self._events.read().filter(partition_filter)

        offers = (
            candidate_events.filter("rating_id IS NULL")
            .selectExpr("offer_id", "happened_at AS offered_at", "label AS prediction")
            .distinct()
            .join(new_events.select("offer_id").distinct(), "offer_id", "left_semi")
        )
        delay_expr = "(happened_at - offered_at)"
        pairs = (
            Lookup.of(offers, ["offer_id"])
            .join(candidate_events.filter("rating_id IS NOT NULL"))
            .filter(
                f"{delay_expr} BETWEEN INTERVAL 0 DAYS AND INTERVAL {self._horizon_days} DAYS"
            )
            .selectExpr(
                "rating_id",
                "offer_id",
                f"bigint({delay_expr}) AS delay_seconds",
                "prediction",
                "label AS actual",
                "label <=> prediction AS correct",
                "day",
            )
            .distinct()
        )
        if self._pairs.batches():
            pairs = pairs.join(
                self._pairs.read().filter(partition_filter), "rating_id", "left_anti"
            )
        self._pairs.append(batch_id, pairs)


def _days_around(days: Iterable[date], horizon_days: int) -> list[date]:
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-horizon_days, horizon_days + 1)
    }
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]
