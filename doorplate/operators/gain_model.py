"""Logistic regression predicting which municipalities will add coordinates in the next release."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.progress import LOCATED, ROWS, build_counts_and_calendar
from doorplate.operators.report import count_addresses
from doorplate.sources.scratch import materialize


def _build_examples(addresses: DataFrame) -> DataFrame:
    """Build features and a ``gained`` label per municipality for every release but the latest.

    Features use only the current and earlier releases to prevent label leakage.
    """
    history_window = Window.partitionBy("codice_comune").orderBy("position")
    address_count = F.col(ROWS)
    located_count = F.col(LOCATED)
    position = F.col("position")

    def get_located_count(offset: int) -> Column:
        is_adjacent = F.lead(position, offset).over(history_window) == position + offset
        return F.when(
            is_adjacent, F.lead(located_count, offset).over(history_window)
        ).otherwise(0)

    def compute_drawdown(count: Column) -> Column:
        return F.zeroifnull(1 - F.try_divide(count, F.max(count).over(history_window)))

    coverage = located_count / address_count
    has_coords = (located_count > 0).cast("double")
    just_gained = F.col("just_gained").cast("double")
    features = [
        F.log(address_count),
        has_coords,
        F.log1p(located_count),
        has_coords * F.log1p(address_count - located_count),
        coverage,
        coverage * (1 - coverage),
        just_gained,
        F.sum(just_gained).over(history_window) / F.greatest(position, F.lit(1)),
        compute_drawdown(located_count),
        compute_drawdown(address_count) * has_coords,
    ]
    counts, calendar = build_counts_and_calendar(count_addresses(addresses))
    return (
        counts.join(calendar, "release_id")
        .withColumn(
            "just_gained", (position > 0) & (located_count > get_located_count(-1))
        )
        .select(
            "codice_comune",
            position,
            (F.col("next_id") == F.col("newest_id")).alias("held_out"),
            (get_located_count(1) > located_count).alias("gained"),
            array_to_vector(F.array(*features)).alias("features"),
        )
        .dropna(subset="held_out")
    )


def predict_gains(addresses: DataFrame) -> DataFrame:
    """Return each municipality's ``gain_probability`` and ``gained`` label for the latest release.

    The model trains on all earlier release transitions; the latest release is held out. With
    fewer than three releases there is no training data and the result is empty. If the training
    set has only one class, every prediction is the Laplace-smoothed gain rate.
    """
    examples = materialize(_build_examples(addresses))
    train_df = examples.filter(~F.col("held_out")).withColumn(
        "label", F.col("gained").cast("double")
    )
    holdout_df = examples.filter(F.col("held_out") & (F.col("position") > 0))
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("gained")
    ).first()
    if 0 < positive_count < train_count:
        model = LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df)
        holdout_df = model.transform(holdout_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((positive_count + 1) / (train_count + 2))
    return holdout_df.select(
        "codice_comune", "gained", F.round(probability, 6).alias("gain_probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the class counts, ROC AUC and Brier score.

    Tied scores count as half a concordant pair. The unpartitioned window sorts only the distinct
    six-decimal probabilities.
    """
    score = F.col("gain_probability")
    positives = F.col("gains")
    negatives = F.col("others")
    negatives_below = F.sum(negatives).over(Window.orderBy(score)) - negatives / 2
    squared_error = positives * (1 - score) ** 2 + negatives * score**2
    return (
        predictions.groupBy(score)
        .agg(
            F.count_if("gained").alias("gains"),
            F.count_if(~F.col("gained")).alias("others"),
        )
        .withColumn("right_pairs", positives * negatives_below)
        .agg(
            F.zeroifnull(F.sum(positives)).alias("gained"),
            F.zeroifnull(F.sum(negatives)).alias("not_gained"),
            F.try_divide(
                F.sum("right_pairs"), F.sum(positives) * F.sum(negatives)
            ).alias("auc"),
            F.try_divide(F.sum(squared_error), F.sum(positives + negatives)).alias(
                "brier_score"
            ),
        )
    )
