"""Machine-learning dataset preparation from recorded observations.

Pipeline: feature table -> startup filter -> per-group undersampling -> split ->
quality record and statistics.  Every random choice is a hash of the row key
(:func:`lanewise.functions.stats.hash_unit`), so the same rows are kept and split
under any partitioning, cluster size or retry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.corridor import heading_error, nearest_distance, parse_corridor, upcoming_limit
from lanewise.functions.percentiles import summarise
from lanewise.functions.sequence import with_neighbours
from lanewise.functions.stats import hash_unit
from lanewise.session import checkpoint_dir, parked
from lanewise.sources.outputs import replace_groups
from lanewise.sources.recorded import OBS_KEY, blank_to_null, dedup_observations

MOVING_SPEED = 0.1
MAX_SPEED_RATIO = 1.5
STARTUP_RATIO = 0.05
BALANCE_FACTOR = 3
SEED = "42"
SPLIT_SEED = "split42"
SHUFFLE_SEED = "shuffle42"
TRAIN_SHARE = 0.70
VAL_SHARE = 0.15
CURVATURE_HORIZON = 20

FEATURE_COLUMNS = [
    "run_id", "vehicle_id", "t", "road_id", "lane_id", "lateral_dev_t", "lateral_dev_t1",
    "heading_error", "speed_ratio", "upcoming_curv", "at_junction", "label_good_cmd",
]
#: What rows with state, action and next state tell of the next tick, as ``next_*``.
NEXT_STATE = ["t", "x", "y", "heading", "speed"]
MODEL_FEATURES = ["lateral_dev_t", "heading_error", "speed_ratio", "upcoming_curv", "at_junction"]
LABEL = "label_good_cmd"


def _feature_frame(obs: DataFrame, next_cols: Sequence[str] = ()) -> DataFrame:
    """All deduplicated ticks with feature columns and the next tick's columns (``next_*``)."""
    d = dedup_observations(
        obs,
        ["x", "y", "heading", "speed", "corridor_len", "lane_id", "road_id", "speed_limit", "at_junction", "corridor_json"],
    )
    # parse once in its own projection; the three features below then share it
    d = d.withColumn("corridor", parse_corridor(F.col("corridor_json"), ("x", "y", "heading", "speed_limit"))).drop(
        "corridor_json"
    )
    corridor = F.col("corridor")
    d = d.select(
        *OBS_KEY,
        "x", "y", "heading", "speed", "corridor_len", "at_junction",
        blank_to_null(F.col("road_id")).alias("road_id"),
        blank_to_null(F.col("lane_id")).alias("lane_id"),
        nearest_distance(corridor, F.col("x"), F.col("y")).alias("lateral_dev_t"),
        heading_error(corridor, F.col("heading")).alias("heading_error"),
        F.when(
            F.col("speed_limit") > 0,
            F.least(F.col("speed") / F.col("speed_limit"), F.lit(MAX_SPEED_RATIO)),
        ).otherwise(F.lit(0.0)).alias("speed_ratio"),
        upcoming_limit(corridor, CURVATURE_HORIZON).alias("upcoming_curv"),
    )
    wanted = ["lateral_dev_t", *next_cols]
    # a few numbers a tick, stored once: finding the next tick reads them twice, the corridor text only once
    d = parked(d, "tick-features")
    n = with_neighbours(d, ["run_id", "vehicle_id"], "t", {1: wanted}, prefix={1: "next_"})
    n = n.withColumnRenamed("next_lateral_dev_t", "lateral_dev_t1")
    return n.withColumn(
        LABEL, F.when(F.col("lateral_dev_t1") < F.col("lateral_dev_t"), F.lit(1)).otherwise(F.lit(0))
    )


def _usable(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("speed") > MOVING_SPEED)
        & (F.col("corridor_len") > 0)
        & F.col("lateral_dev_t").isNotNull()
        & F.col("lateral_dev_t1").isNotNull()
    )


def features(obs: DataFrame, next_cols: Sequence[str] = ()) -> DataFrame:
    """Feature rows: deviation now and next tick, heading error, speed ratio, upcoming
    limit, junction flag and label (1 when the next tick's deviation is smaller).

    The next tick is taken over all ticks of the vehicle before any filter; its ``next_cols`` are added as ``next_*``.
    """
    return _usable(_feature_frame(obs, next_cols)).select(*FEATURE_COLUMNS, *[f"next_{c}" for c in next_cols])


def undersample(df: DataFrame, group: str, seed: str = SEED, factor: int = BALANCE_FACTOR) -> DataFrame:
    """Keep each row with probability min(1, factor * rarest / count of its group).

    The rarest group size is a scalar subquery; the per-group fraction is a join
    with one row per group.  NULL is its own group.  The input is checkpointed to the
    shared checkpoint folder first, so it is computed once for both uses.
    """
    checkpoint_dir(df.sparkSession)
    # the rows feed both the group counts and the filter: materialise them once
    df = df.checkpoint(eager=True)
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_c"))
    least = counts.agg(F.min("_c")).scalar()
    fractions = counts.select(
        F.col(group).alias("_g"), F.least(F.lit(1.0), F.lit(float(factor)) * least / F.col("_c")).alias("_frac")
    )
    joined = df.join(fractions, df[group].eqNullSafe(fractions["_g"]), "inner").drop("_g")
    u = hash_unit(F.col("run_id"), F.col("vehicle_id"), F.col("t"), salt=seed)
    return joined.where(u < F.col("_frac")).drop("_frac")


def balanced_dataset(obs: DataFrame) -> DataFrame:
    """Feature rows without startup ticks, undersampled per road to ~3x the rarest road."""
    f = features(obs).where(F.col("speed_ratio") >= STARTUP_RATIO)
    return undersample(f, "road_id").select(*FEATURE_COLUMNS)


def with_split(df: DataFrame) -> DataFrame:
    """70/15/15 train/val/test by a hash of the row key."""
    w = hash_unit(F.col("run_id"), F.col("vehicle_id"), F.col("t"), salt=SPLIT_SEED)
    return df.withColumn(
        "split",
        F.when(w < TRAIN_SHARE, "train").when(w < TRAIN_SHARE + VAL_SHARE, "val").otherwise("test"),
    )


SPLIT_COLUMNS = [c for c in FEATURE_COLUMNS if c != "lane_id"] + ["split"]


def dataset_split(obs: DataFrame) -> DataFrame:
    """The balanced dataset with its split column."""
    return with_split(balanced_dataset(obs)).select(*SPLIT_COLUMNS)


def shuffled(df: DataFrame) -> DataFrame:
    """Seeded shuffle over all partitions and inside them; files partitioned by split keep this order."""
    key = hash_unit(F.col("run_id"), F.col("vehicle_id"), F.col("t"), salt=SHUFFLE_SEED)
    return df.repartitionByRange("split", key).sortWithinPartitions("split", key)


def dataset_quality(split: DataFrame) -> DataFrame:
    """One quality record: rows per split and the positive-label share (4 dp)."""
    agg = split.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "val", 1)).alias("val_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.round(F.avg(F.when(F.col(LABEL) == 1, 1.0).otherwise(0.0)), 4).alias("positive_label_ratio"),
    )
    return agg.select(
        "total_rows",
        "train_rows",
        "val_rows",
        "test_rows",
        "positive_label_ratio",
        F.array(*[F.lit(c) for c in MODEL_FEATURES]).alias("features"),
        F.lit(LABEL).alias("label"),
    )


STAT_FEATURES = ["lateral_dev_t", "heading_error", "speed_ratio", "upcoming_curv"]


def feature_stats(train: DataFrame) -> DataFrame:
    """Mean, sample std, interpolated median and p95 (4 dp) of four features, one row each."""
    values = train.unpivot([], STAT_FEATURES, "feature", "value")
    found = summarise(values, ["feature"], [F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")],
                      "value", {"median": 0.5, "p95": 0.95}, interpolated=True)
    names = train.sparkSession.createDataFrame([(f,) for f in STAT_FEATURES], "feature string")
    return names.join(found, "feature", "left").select("feature", *[F.round(c, 4).alias(c) for c in ("mean", "std", "median", "p95")])


def label_distribution(train: DataFrame) -> DataFrame:
    return train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))


def road_distribution(train: DataFrame) -> DataFrame:
    return train.groupBy("road_id").agg(F.count(F.lit(1)).alias("rows"))


def state_action_triples(obs: DataFrame, commands: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Feature rows with the command answering the tick and the vehicle's next pose.

    ``rows`` are the features of ``obs`` with ``NEXT_STATE``, if the caller has them already.
    """
    from lanewise.operators.commands import unique_commands

    f = features(obs, NEXT_STATE) if rows is None else rows
    cmd = unique_commands(commands)
    j = f.join(cmd, OBS_KEY, "left")
    return j.select(
        *OBS_KEY,
        "lateral_dev_t", "heading_error", "speed_ratio", "upcoming_curv", "at_junction",
        "desired_accel", "desired_steer",
        "next_t", "next_x", "next_y", "next_heading", "next_speed",
        "lateral_dev_t1", LABEL,
    )


def balanced_by_road_type(obs: DataFrame, runs: DataFrame, maps: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Feature rows balanced between road types (line/arc/unknown) of each run's map.

    ``rows`` are the features of ``obs``, if the caller has them already.
    """
    from lanewise.sources.maps import with_road_type

    f = (features(obs) if rows is None else rows.select(*FEATURE_COLUMNS)).where(F.col("speed_ratio") >= STARTUP_RATIO)
    typed = with_road_type(f, runs, maps)
    kept = undersample(typed, "road_type")
    return kept.select(
        "run_id", "vehicle_id", "t", "road_id", "road_type", "lateral_dev_t", "lateral_dev_t1",
        "heading_error", "speed_ratio", "upcoming_curv", "at_junction", LABEL,
    )


POLICY_COLUMNS = [
    *OBS_KEY, "split", "road_type", "lateral_dev_t", "heading_error", "speed_ratio", "upcoming_curv", "at_junction", "desired_accel",
    "desired_steer", "next_t", "next_x", "next_y", "next_heading", "next_speed", "lateral_dev_t1", LABEL,
]


def policy_dataset(obs: DataFrame, commands: DataFrame, runs: DataFrame, maps: DataFrame) -> DataFrame:
    """What a learned controller trains on: answered ticks balanced between road types, with command and next state."""
    # stored, as both sides start from these rows: corridors are parsed and next ticks found once
    rows = parked(features(obs, NEXT_STATE), "feature-rows")
    balanced = balanced_by_road_type(obs, runs, maps, rows).select(*OBS_KEY, "road_type")
    triples = state_action_triples(obs, commands, rows).where("desired_accel is not null")
    return with_split(triples.join(balanced, OBS_KEY)).select(*POLICY_COLUMNS)


def policy_quality(dataset: DataFrame) -> DataFrame:
    """Rows and the share of positive labels for each split and road type."""
    return dataset.groupBy("split", "road_type").agg(F.count("*").alias("rows"), F.round(F.avg(LABEL), 4).alias("positive_label_ratio"))


def command_quality_model(split: DataFrame, max_iter: int = 50) -> DataFrame:
    """Logistic-regression classifier of ``label_good_cmd`` trained on the train split
    (distributed L-BFGS) and scored on the test split: one row per test row."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = split.withColumn("at_junction_f", F.col("at_junction").cast("double")).na.fill(
        0.0, ["lateral_dev_t", "heading_error", "speed_ratio", "upcoming_curv", "at_junction_f"]
    )
    inputs = ["lateral_dev_t", "heading_error", "speed_ratio", "upcoming_curv", "at_junction_f"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter, regParam=0.01),
        ]
    )
    model = pipe.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") == "test"))
    return scored.select(
        *OBS_KEY,
        F.col(LABEL),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability"))[1].alias("p_good"),
    )


def write_dataset(split: DataFrame, path: str, quality: Callable[[DataFrame], DataFrame] = dataset_quality) -> DataFrame:
    """Replace the dataset in ``path`` and read it back; its quality record is written beside it as JSON.

    Train, val and test are one write, partitioned by split and shuffled within each.
    """
    splits = split.sparkSession.createDataFrame([("train",), ("val",), ("test",)], "split string")
    written = replace_groups(shuffled(split), path, ["split"], splits, spread=False)
    quality(written).coalesce(1).write.mode("overwrite").json(path.rstrip("/") + "_quality")
    return written
