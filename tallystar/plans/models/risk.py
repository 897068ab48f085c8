"""Risk models that predict whether a payment will be disputed and whether a dispute is fraud."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import to_day
from tallystar.functions.money import log_size
from tallystar.operators.joins import skew_aware_join
from tallystar.operators.matching import with_dispute_flags
from tallystar.operators.validation import with_valid_date
from tallystar.sources.dataset import Dataset
from tallystar.sources.frames import union_all
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store

#: Bucket width for log amounts. One step is a change of about 28 percent in the amount.
_SIZE_STEP = 0.25


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression persisted in a store, together with each currency's mean log amount.

    ``features`` are row-level SQL expressions. One more is always added: the log amount, centered on its
    currency's mean. Strings are feature-hashed, so codes unseen in training need no special handling, and
    null features are ignored.
    """

    name: str
    features: Mapping[str, str]

    def train(self, store: Store, df: DataFrame, label: str) -> None:
        """Fit the model to predict the SQL condition ``label`` and publish it, replacing any previous version.

        The input is read once. Rows with identical features and label are aggregated into one weighted
        example, so the cost of the optimizer's iterations is nearly independent of the input size.
        """
        labelled = self._with_features(df).withColumn(
            "label", F.expr(f"double({label})")
        )
        grouped = labelled.groupBy("currency_code", "log_size", *self._inputs, "label")
        examples = materialize(
            grouped.agg(F.expr("double(count(*)) AS weight")), "examples"
        )
        mean_log_amount = "sum(log_size * weight) / sum(weight) FILTER (WHERE log_size IS NOT NULL) AS usual_size"
        # One featureless example per class keeps the fit finite when the input is empty or has a single class.
        prior = store.spark.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1D AS weight"
        )
        regression = LogisticRegression(
            family="binomial", weightCol="weight", regParam=0.001, maxIter=50, tol=1e-4
        )
        with store.transaction() as transaction:
            sizes = transaction.replace(
                f"{self.name}_sizes",
                examples.groupBy("currency_code").agg(F.expr(mean_log_amount)),
            )
            model = regression.fit(
                self._with_vectors(union_all([examples, prior]), sizes)
            )
            path = f"{self.name}/{uuid.uuid4().hex[:12]}"
            model.save(str(store.root / path))
            transaction.notes[self.name] = path

    def score(self, store: Store, df: DataFrame, output_column: str) -> DataFrame:
        """Add the stored model's predicted probability as ``output_column``."""
        snapshot = store.snapshot()
        model = LogisticRegressionModel.load(
            str(store.root / snapshot.notes[self.name])
        )
        examples = self._with_vectors(
            self._with_features(df), snapshot.read(f"{self.name}_sizes")
        )
        return model.transform(examples).select(
            *df.columns, vector_to_array("probability")[1].alias(output_column)
        )

    @property
    def _inputs(self) -> dict[str, Column]:
        return {
            f"feature_{name}": F.expr(expression)
            for name, expression in self.features.items()
        }

    def _with_features(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"log_size": F.rint(log_size() / _SIZE_STEP) * _SIZE_STEP, **self._inputs}
        )

    def _with_vectors(self, df: DataFrame, sizes: DataFrame) -> DataFrame:
        centered = skew_aware_join(df, sizes, ["currency_code"]).selectExpr(
            "*", "log_size - usual_size AS relative_size"
        )
        hasher = FeatureHasher(
            inputCols=[*self._inputs, "relative_size"],
            outputCol="features",
            numFeatures=4096,
        )
        return hasher.transform(centered)


#: Fraud is notified sooner than other disputes and involves larger amounts.
FRAUD_MODEL = RiskModel(
    "fraud_model",
    {
        "currency": "currency_code",
        "log_delay": "log1p(delay)",
        "delay_months": "delay / 30",
        "no_delay": "double(delay IS NULL)",
    },
)

DISPUTE_MODEL = RiskModel(
    "dispute_model",
    {
        "currency": "coalesce(currency_code, '')",
        "gateway": "coalesce(gateway_code, '')",
        "method": "coalesce(payment_method, '')",
        "credit": "is_credit",
        "debit": "is_debit",
        "no_token": "double(token_customer IS NULL)",
    },
)


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    score_from: date = date(2022, 3, 1),
) -> DataFrame:
    """Train the fraud model on chargebacks notified before ``score_from``, and score those on or after it.

    Training uses only rows whose ``is_fraud`` is exactly ``t`` or ``f``. Labels of scored rows are not used.
    """
    store = Store(spark, out)
    chargebacks = (
        with_valid_date(
            Dataset(spark, data_dir).chargebacks, "notified_on", "notification_date"
        )
        .withColumn("delay", F.datediff("notified_on", to_day("payment_date")))
        # A delay that is negative or longer than two years indicates a mistyped date.
        .withColumn("delay", F.expr("IF(delay BETWEEN 0 AND 730, delay, NULL)"))
        .select(
            "chargebacks_id",
            "notified_on",
            "is_fraud",
            "currency_code",
            "amount",
            "delay",
        )
    )
    in_scoring_period = f"notified_on >= DATE '{score_from}'"
    FRAUD_MODEL.train(
        store,
        chargebacks.filter(f"NOT ({in_scoring_period}) AND is_fraud IN ('t', 'f')"),
        "is_fraud = 't'",
    )
    scored = FRAUD_MODEL.score(
        store, chargebacks.filter(in_scoring_period), "fraud_probability"
    )
    return scored.select(
        "chargebacks_id", "notified_on", "is_fraud", "fraud_probability"
    )


def payment_dispute_scores(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    score_from: date = date(2022, 1, 1),
) -> DataFrame:
    """Train the dispute model on positive payments before ``score_from``, and score those on or after it.

    ``disputed`` is the actual outcome of each scored payment; the scores do not depend on it.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out)

    def label_payments(date_filter: str) -> DataFrame:
        return with_dispute_flags(
            dataset.payments.filter(date_filter),
            dataset.chargebacks.filter(date_filter),
        )

    DISPUTE_MODEL.train(
        store, label_payments(f"payment_date < {score_from:%Y%m%d}"), "disputed"
    )
    scored = DISPUTE_MODEL.score(
        store,
        label_payments(f"payment_date >= {score_from:%Y%m%d}"),
        "dispute_probability",
    )
    return scored.select(
        "payment_id", "paid_on", "amount", "disputed", "dispute_probability"
    )
