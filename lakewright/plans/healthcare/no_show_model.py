"""Predict the probability of a patient no-show from historical appointments."""

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import utc_clock
from lakewright.operators.summaries import alias_columns
from lakewright.session import staged
from lakewright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    "appointment_type",
    "referral_source",
    "is_telemedicine",
    "insurance_payer",
    "provider_id",
    "facility_id",
)
BOOKING_COLUMNS = (
    *CATEGORICAL_COLUMNS,
    "scheduled_date_time",
    "duration_scheduled_mins",
    "patient_age",
)
NUM_HASH_FEATURES = 2**14
DEFAULT_RISK = 0.5


def _with_features(
    appointments: DataFrame, passthrough_column: Column, num_features: int
) -> DataFrame:
    """Return ``passthrough_column`` and a hashed ``features`` vector of the values known at booking time.

    Strings are treated as categorical; numeric features are scaled to roughly unit magnitude.
    """
    scheduled_utc = utc_clock("scheduled_date_time")
    age = F.when(F.col("patient_age").between(0, 120), F.col("patient_age"))
    feature_exprs = {
        **{name: F.col(name) for name in CATEGORICAL_COLUMNS},
        "hour": F.hour(scheduled_utc).cast("string"),
        "weekday": F.dayname(scheduled_utc),
        "duration": F.col("duration_scheduled_mins").cast("string"),
        "age": (age - 45) / 50,
    }
    hasher = FeatureHasher(
        inputCols=list(feature_exprs), outputCol="features", numFeatures=num_features
    )
    return hasher.transform(
        appointments.select(passthrough_column, *alias_columns(feature_exprs))
    ).drop(*feature_exprs)


class NoShowModel:
    """A logistic regression model saved in the warehouse. Scoring uses the most recently trained version.

    Feature hashing avoids collecting a provider vocabulary on the driver, and null or unseen values simply
    carry no weight.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.registry = warehouse.journal(
            "no_show_models", {"model": "string", "training_rows": "bigint"}
        )

    def train(self, past_appointments: DataFrame) -> None:
        """Fit and save a new model. No model is saved if the input is empty."""
        label = F.col("is_no_show").cast("double").alias("label")
        with self.warehouse.working():
            self._fit(
                staged(_with_features(past_appointments, label, NUM_HASH_FEATURES))
            )

    def _fit(self, training_df: DataFrame) -> None:
        row_count = training_df.count()
        if not row_count:
            return
        # Without standardisation, regularisation penalises rare categories most, such as providers with few bookings.
        estimator = LogisticRegression(
            regParam=0.002,
            standardization=False,
            maxIter=25,
            tol=1e-4,
            family="binomial",
        )
        model_path = f"models/no_show/{uuid.uuid4().hex}"
        estimator.fit(training_df).save(self.warehouse.path(model_path))
        self.registry.append({"model": model_path, "training_rows": row_count})

    def score(self, appointments: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return ``passthrough_columns`` and a ``no_show_risk`` between 0 and 1 for each appointment."""
        latest_entry = self.registry.last_entry()
        if not latest_entry:
            logger.warning(
                "No model has been trained; every appointment gets the risk %s",
                DEFAULT_RISK,
            )
            return appointments.select(
                *passthrough_columns, F.lit(DEFAULT_RISK).alias("no_show_risk")
            )
        model = LogisticRegressionModel.load(
            self.warehouse.path(latest_entry[0]["model"])
        )
        features_df = _with_features(
            appointments,
            F.struct(*passthrough_columns).alias("kept"),
            model.numFeatures,
        )
        return model.transform(features_df).select(
            "kept.*", vector_to_array("probability")[1].alias("no_show_risk")
        )
