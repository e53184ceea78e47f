"""Join stored predictions to observed outcomes and rank them for dashboards."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import NEW_YORK, local_label
from stationflow.functions.columns import to_aliased_columns, nan_to_null
from stationflow.functions.instants import MINUTE, elapsed, shift
from stationflow.functions.scores import clip, threshold_or_default
from stationflow.operators import grid
from stationflow.operators.keys import last_by
from stationflow.operators.ranking import with_rank
from stationflow.operators.rows import get_latest_batch, unpivot_variants
from stationflow.schemas import POLL_KEY

# The prediction log stores both model families' scores in the same two columns.
ONSET_SCORE_COLUMNS = {"bike": "p_empty", "dock": "p_full"}
_SCORE_COLUMNS = tuple(ONSET_SCORE_COLUMNS.values())
_THRESHOLD_COLUMNS = ("threshold_empty", "threshold_full")


def filter_by_horizon(prediction_log: DataFrame, horizon: timedelta) -> DataFrame:
    """Filter the prediction log to the model family with the given horizon."""
    return prediction_log.filter(F.col("horizon_minutes") == horizon // MINUTE)


def to_onset_log(predictions: DataFrame) -> DataFrame:
    """Convert stored onset predictions to the prediction log schema."""
    scores = {
        score: f"p_{outcome}_stockout" for outcome, score in ONSET_SCORE_COLUMNS.items()
    }
    model_version = F.concat_ws(
        "+", *(f"{outcome}_model_version" for outcome in ONSET_SCORE_COLUMNS)
    )
    id_cols = ["station_id", "prediction_time", "fetched_at", "horizon_minutes"]
    return predictions.select(
        *id_cols, *to_aliased_columns(**scores, model_version=model_version)
    )


def to_grid_log(predictions: DataFrame) -> DataFrame:
    """Convert stored grid predictions to the prediction log schema."""
    derived_cols = to_aliased_columns(
        prediction_time=grid.TIME,
        horizon_minutes=elapsed(grid.TIME, "target_time_utc").cast("int"),
        model_version=F.concat_ws(
            "+", *(f"model_version_{outcome}" for outcome in grid.OUTCOMES)
        ),
    )
    return predictions.select(
        "station_id", *derived_cols, *_SCORE_COLUMNS, *_THRESHOLD_COLUMNS, "scored_at"
    )


def join_outcomes_by_alias(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Like ``join_onset_outcomes``, but for stored predictions with a ``model_alias`` and per-outcome model versions."""
    templates = {
        "probability": "p_{}_stockout",
        "observed": "int({}_target)",
        "model_version": "{}_model_version",
        "c": "{}_c",
    }
    variants = {
        outcome: {name: sql.format(outcome) for name, sql in templates.items()}
        for outcome in ONSET_SCORE_COLUMNS
    }
    rows = unpivot_variants(
        predictions.join(targets, list(POLL_KEY)),
        ["model_alias", "prediction_time"],
        "outcome",
        variants,
    )
    return rows.filter("probability IS NOT NULL AND observed IS NOT NULL")


def with_observed_states(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per stored grid prediction and outcome, with its ``observed`` label (null if unknown)."""
    label_cols = [
        name.format(outcome)
        for outcome in grid.OUTCOMES
        for name in ("is_{}_now", "{}_label")
    ]
    joined = predictions.join(
        labels.select(*grid.GRID_KEY, *label_cols, "eligible"),
        list(grid.GRID_KEY),
        "left",
    )
    templates = {
        "state_now": "is_{}_now",
        "probability": "p_{}",
        "threshold": "threshold_{}",
        "predicted": "pred_{}",
        "model_version": "model_version_{}",
        "observed": "if(eligible = 1, {}_label, NULL)",
    }
    variants = {
        outcome: {name: sql.format(outcome) for name, sql in templates.items()}
        for outcome in grid.OUTCOMES
    }
    id_cols = [*grid.GRID_KEY, "snapshot_ts", "capacity"]
    return unpivot_variants(joined, id_cols, "outcome", variants).select(
        "outcome", *id_cols, *templates
    )


def join_onset_outcomes(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per onset prediction and outcome that has both a score and a target."""
    id_cols = ["station_id", "prediction_time", "fetched_at", "model_version"]
    joined = (
        predictions.select(*id_cols, *_SCORE_COLUMNS)
        .distinct()
        .join(targets, list(POLL_KEY))
    )
    variants = {
        outcome: {
            "probability": nan_to_null(score),
            "observed": f"int({outcome}_target)",
        }
        for outcome, score in ONSET_SCORE_COLUMNS.items()
    }
    rows = unpivot_variants(joined, id_cols, "outcome", variants).filter(
        "probability IS NOT NULL AND observed IS NOT NULL"
    )
    return rows.select("outcome", *id_cols, "probability", "observed")


def grid_outcomes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join grid predictions to eligible labels, returning one row per scored outcome with its predicted class."""
    id_cols = ["station_id", "prediction_time", "model_version"]
    ground_truth = grid.eligible(labels).withColumnRenamed(grid.TIME, "prediction_time")
    joined = (
        predictions.select(*id_cols, *_SCORE_COLUMNS, *_THRESHOLD_COLUMNS)
        .distinct()
        .join(ground_truth, id_cols[:2])
    )
    variants = {
        outcome: {
            "probability": clip(nan_to_null(f"p_{outcome}"), 0.0, 1.0),
            "threshold": threshold_or_default(f"threshold_{outcome}"),
            "state_now": f"is_{outcome}_now",
            "observed": f"{outcome}_label",
        }
        for outcome in grid.OUTCOMES
    }
    rows = unpivot_variants(joined, id_cols, "outcome", variants).filter(
        "probability IS NOT NULL"
    )
    predicted = F.expr("int(probability >= threshold)").alias("predicted")
    return rows.select(
        "outcome",
        *id_cols,
        "probability",
        "threshold",
        predicted,
        "state_now",
        "observed",
    )


def get_latest_station_details(station_versions: DataFrame) -> DataFrame:
    """Return the latest version of each station's details."""
    return last_by(station_versions, ["station_id"], ["info_at"])


def rank_onset_risk(
    predictions: DataFrame,
    station_versions: DataFrame,
    as_of: datetime | None = None,
    top: int = 15,
) -> DataFrame:
    """Rank the latest batch (at or before ``as_of``, if given) per outcome and join point-in-time station details."""
    batch = get_latest_batch(predictions, "prediction_time", as_of)
    scores = unpivot_variants(
        batch.select("station_id", "prediction_time", *_SCORE_COLUMNS).distinct(),
        ["station_id", "prediction_time"],
        "outcome",
        {
            outcome: {"probability": nan_to_null(score)}
            for outcome, score in ONSET_SCORE_COLUMNS.items()
        },
    ).filter("probability IS NOT NULL")
    ranked = with_rank(
        scores, ["outcome"], [F.desc("probability"), "station_id"], "risk_rank"
    )
    versions_as_of_batch = station_versions.filter(
        F.col("info_at") <= batch.agg(F.max("prediction_time")).scalar()
    )
    return ranked.join(
        get_latest_station_details(versions_as_of_batch), "station_id", "left"
    ).selectExpr(
        "outcome",
        "station_id",
        "prediction_time",
        "probability",
        "risk_rank",
        f"risk_rank <= {top} AS is_top",
        "station_name",
        "lat",
        "lon",
    )


def build_risk_board(
    predictions: DataFrame,
    station_versions: DataFrame,
    horizon: timedelta = grid.DEFAULT_RULES.horizon,
    zone: str = NEW_YORK,
    top: int = 20,
) -> DataFrame:
    """Rank the latest grid predictions by their higher risk score, adding a risk label and the latest station details."""
    batch = get_latest_batch(predictions, "prediction_time").select(
        "station_id",
        "prediction_time",
        *[nan_to_null(name).alias(name) for name in _SCORE_COLUMNS],
        *[threshold_or_default(name).alias(name) for name in _THRESHOLD_COLUMNS],
    )
    risks = batch.distinct().withColumn("max_risk", F.greatest(*_SCORE_COLUMNS))
    ranked = with_rank(
        risks,
        ["prediction_time"],
        [F.desc_nulls_last("max_risk"), "station_id"],
        "risk_rank",
    )
    return ranked.join(
        get_latest_station_details(station_versions), "station_id", "left"
    ).select(
        "station_id",
        "station_name",
        "capacity",
        "lat",
        "lon",
        *_SCORE_COLUMNS,
        "max_risk",
        *to_aliased_columns(
            risk="""CASE WHEN p_empty >= threshold_empty THEN 'likely_empty'
                         WHEN p_full >= threshold_full THEN 'likely_full' ELSE 'ok' END""",
            risk_rank="risk_rank",
            is_top=f"risk_rank <= {top}",
            predicted_at_local=local_label("prediction_time", zone),
            for_time_local=local_label(shift("prediction_time", horizon), zone),
        ),
    )
