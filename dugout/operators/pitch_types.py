"""Learn the tagged pitch type from release and movement measurements.

A random forest (Spark ML, trained in parallel over partitions) on speed,
spin, release point, extension and movement. Horizontal features are
mirrored for left-handed pitchers so that one model serves both hands, and
the pitcher's hand is a feature too. Missing measurements take a sentinel
value that the trees can split on, so every line gets a prediction.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PITCH_TYPES = ("Fastball", "Sinker", "Cutter", "Slider", "Curveball", "ChangeUp", "Splitter")
PLAIN_FEATURES = ("rel_speed", "spin_rate", "induced_vert_break", "vert_break", "rel_height", "extension",
                  "pfxz", "zone_speed", "vert_rel_angle", "vert_appr_angle", "speed_drop", "effective_velo",
                  "vz0", "az0", "plate_loc_height")
MIRRORED_FEATURES = ("horz_break", "rel_side", "pfxx", "horz_rel_angle", "horz_appr_angle", "vx0", "ax0",
                     "spin_axis")
MISSING = -9999.0


def pitch_features(pitches: DataFrame) -> DataFrame:
    """Numeric features of projected pitch lines."""
    lefty = F.coalesce(F.col("pitcher_throws") == F.lit("Left"), F.lit(False))
    sign = F.when(lefty, F.lit(-1.0)).otherwise(F.lit(1.0))
    cols = [F.coalesce(F.col(c), F.lit(MISSING)).alias(f"f_{c}") for c in PLAIN_FEATURES]
    for c in MIRRORED_FEATURES:
        v = F.col(c) * sign if c != "spin_axis" else F.when(lefty, F.lit(360.0) - F.col(c)).otherwise(F.col(c))
        cols.append(F.coalesce(v, F.lit(MISSING)).alias(f"f_{c}"))
    cols.append(lefty.cast("double").alias("f_lefty"))
    return pitches.select("*", *cols)


def feature_names() -> list[str]:
    return [f"f_{c}" for c in PLAIN_FEATURES + MIRRORED_FEATURES] + ["f_lefty"]


def train_pitch_type_model(train: DataFrame, num_trees: int = 80, max_depth: int = 10, seed: int = 7):
    """Fit the pipeline on lines with a known ``tagged_pitch_type``."""
    indexer = StringIndexer(inputCol="tagged_pitch_type", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    label_model = indexer.fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_pitch_type", labels=label_model.labels)
    # The indexer drops lines whose tag it does not know, so it takes no part in scoring.
    return Pipeline(stages=[assembler, forest, back]).fit(label_model.transform(train))


def learn_pitch_type(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Predicted type of every held-out line; both inputs are projected pitch lines."""
    model = train_pitch_type_model(pitch_features(train))
    scored = model.transform(pitch_features(held_out))
    return scored.select("file_key", "line_no", "predicted_pitch_type", "tagged_pitch_type")


def held_out_accuracy(scored: DataFrame) -> float:
    """Share of held-out lines whose prediction equals the tag (logged)."""
    row = scored.agg(F.avg((F.col("predicted_pitch_type") == F.col("tagged_pitch_type")).cast("double"))
                     .alias("a")).first()
    accuracy = float(row["a"]) if row["a"] is not None else float("nan")
    log.warning("pitch type held-out accuracy: %.4f", accuracy)
    return accuracy
