"""Load the car tables from a data directory in the format the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeframe.functions import paths
from treeframe.functions.sql import literal
from treeframe.operators.domains import declared_domains
from treeframe.operators.prediction import Predictor
from treeframe.operators.schema import Schema
from treeframe.operators.validation import validate_rows
from treeframe.sources.tables import load_table

DEALER_KEYS = ["dealer_id"]
MODEL_KEYS = ["model_name"]
LIVE_MODEL, TRIAL_MODEL = "live", "trial"


class CarTables:
    """Loader for car ratings, offers and stored trees, which share the ``car_domains`` schema."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.schema = Schema.of(declared_domains(self._load("car_domains")))

    def ratings(self) -> DataFrame:
        """Return the raw table of labelled cars."""
        return self._load("car_ratings")

    def valid_ratings(self) -> DataFrame:
        """Return the ratings that pass domain validation, with ``features`` and ``label``."""
        ratings = self.ratings()
        valid_df = validate_rows(ratings, self.schema).filter("valid")
        return valid_df.selectExpr(*ratings.columns, "features", "label")

    def offers(self) -> DataFrame:
        """Return the raw change feed of unlabelled cars."""
        return self._load("car_offers")

    def revisions(self) -> DataFrame:
        """Return deduplicated offer revisions with their attributes."""
        return (
            self.offers()
            .select("offer_id", "revision", *self.schema.attributes)
            .distinct()
        )

    def dealer_trees(self) -> DataFrame:
        """Return the node table of the per-dealer trees, most of which are incomplete."""
        return self._nodes("dealer_trees", DEALER_KEYS)

    def models(self) -> DataFrame:
        """Return the node table of the fully trained models, keyed by model name."""
        return self._nodes("car_trees", MODEL_KEYS)

    def model(self, model_name: str) -> DataFrame:
        """Return the node table of the given model."""
        return (
            self.models()
            .filter(f"model_name = {literal(model_name)}")
            .drop(*MODEL_KEYS)
        )

    def live_predictor(self) -> Predictor:
        """Return a predictor for the production model."""
        return Predictor(self.model(LIVE_MODEL), self.schema)

    def _load(self, table_name: str) -> DataFrame:
        return load_table(self._spark, self._data_dir, table_name)

    def _nodes(self, table_name: str, keys: list[str]) -> DataFrame:
        return self._load(table_name).selectExpr(
            *keys,
            "node_path AS path",
            f"{paths.depth('node_path')} AS depth",
            "kind",
            "if(kind = 'inner', attr_idx, NULL) AS split_attr_idx",
            "node_label AS label",
        )
