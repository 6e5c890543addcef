"""Logistic regression on numeric features and per-entity label counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit

from poolbuy.operators.frames import create_literal_df
from poolbuy.operators.ordered import with_window_measures, sum_before
from poolbuy.sources.scratch import materialize_with_metrics
from poolbuy.sources.store import Store, StoredTable

INTERCEPT = "intercept"

# Just enough regularization to keep the weights finite when a feature perfectly separates the classes.
REGULARIZATION = 1e-3


@dataclass(frozen=True)
class Classifier:
    """Specification of a binary classifier trained on examples with a boolean ``outcome`` label.

    ``features`` are nullable numeric columns. ``parties`` are entity ID columns, such as the buyer. Each adds
    two features, derived from the entity's positive and negative label counts in the training data.
    """

    name: str
    features: Sequence[str]
    parties: Sequence[str]

    def train(self, store: Store, examples: DataFrame) -> dict[str, StoredTable]:
        """Fit the model and stage its tables: ``<name>_weights`` and one ``<name>_record_<entity>`` per ID column."""
        label_counts = [
            expr("count_if(outcome) AS yes"),
            expr("count_if(NOT outcome) AS no"),
        ]
        tables = store.stage_all(
            {
                self._record(entity): examples.dropna(subset=entity)
                .groupBy(entity)
                .agg(*label_counts)
                for entity in self.parties
            }
        )
        terms = [
            *self.features,
            *(
                f"{entity}_{label}"
                for entity in self.parties
                for label in ("yes", "no")
            ),
        ]
        features_df, means = materialize_with_metrics(
            self._with_records(store, tables, examples, in_training=True).select(
                "outcome", *terms
            ),
            **{term: expr(f"coalesce(avg({term}), 0D)") for term in terms},
        )
        # Add one mean-imputed example per class so the fit succeeds on any training set, even an empty one.
        prior_df = store.spark.range(0, 2, 1, 1).selectExpr("id = 1 AS outcome")
        train_df = (
            features_df.unionByName(prior_df, allowMissingColumns=True)
            .fillna(means)
            .select(
                expr("double(outcome) AS label"),
                array_to_vector(array(*terms)).alias("features"),
            )
        )
        lr_model = LogisticRegression(regParam=REGULARIZATION, family="binomial").fit(
            train_df
        )
        weights = [
            (term, float(weight), means[term])
            for term, weight in zip(terms, lr_model.coefficients.toArray())
        ]
        weights_df = create_literal_df(
            store.spark,
            [(INTERCEPT, lr_model.intercept, 1.0), *weights],
            "term string, weight double, if_null double",
        )
        return tables | store.stage_all({f"{self.name}_weights": weights_df})

    def predict(
        self, store: Store, tables: Mapping[str, StoredTable], examples: DataFrame
    ) -> DataFrame:
        """Add ``probability`` to new examples, using ``tables`` returned by ``train`` or published in the store."""
        weights = store.read(tables[f"{self.name}_weights"]).collect()
        log_odds = sum(
            coalesce(row.term, lit(row.if_null)) * row.weight for row in weights
        )
        return (
            self._with_records(store, tables, examples, in_training=False)
            .withColumn(INTERCEPT, lit(1.0))
            .select(*examples.columns, (1 / (1 + exp(-log_odds))).alias("probability"))
        )

    def _record(self, entity: str) -> str:
        return f"{self.name}_record_{entity}"

    def _with_records(
        self,
        store: Store,
        tables: Mapping[str, StoredTable],
        examples: DataFrame,
        in_training: bool,
    ) -> DataFrame:
        """Add log-scaled label counts per entity. Training uses leave-one-out counts to avoid target leakage."""
        own_counts = (
            {"yes": "int(outcome)", "no": "int(NOT outcome)"}
            if in_training
            else {"yes": "0", "no": "0"}
        )
        for entity in self.parties:
            log_counts = (
                f"ln(1 + coalesce({label} - {own_counts[label]}, 0)) AS {entity}_{label}"
                for label in own_counts
            )
            examples = examples.join(
                store.read(tables[self._record(entity)]), entity, "left"
            ).selectExpr(*examples.columns, *log_counts)
        return examples


def quality(predictions: DataFrame, outcome: str) -> DataFrame:
    """Return one row with the example count, ROC AUC (null unless both classes are present) and Brier score."""
    bins = predictions.groupBy("probability").agg(
        expr(f"double(count_if({outcome})) AS yes"),
        expr(f"double(count_if(NOT {outcome})) AS no"),
    )
    return with_window_measures(
        bins, [], ["probability"], no_below=sum_before(col("no"))
    ).selectExpr(
        "bigint(coalesce(sum(yes + no), 0)) AS case_count",
        "try_divide(sum(yes * (no_below + no / 2)), sum(yes) * sum(no)) AS area_under_roc",
        "sum(yes * pow(1 - probability, 2) + no * pow(probability, 2)) / sum(yes + no) AS brier_score",
    )
