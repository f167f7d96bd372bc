"""Predicting the image type (`meta_type`) of unlabeled rows with Spark ML.

Rows whose `meta_type` is non-blank are the training labels (trimmed and lower-cased, so
'Photo' and 'photo' are one class).  Features come from built-in expressions only: the
detected payload format, payload presence and log size, the normalized declared MIME type,
the location's origin and file extension, and whether the row has an ad id.  A random
forest is trained on the labeled rows and applied to the unlabeled ones; both steps are
distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from blobcatalog.functions.keys import location_origin, object_key
from blobcatalog.functions.payload import byte_length, detect_mime, normalized_mime
from blobcatalog.functions.predicates import non_blank, non_empty
from blobcatalog.schema import IMAGE_ORIG, META_ADS_ID, META_LOCATION, META_MIMETYPE, META_TYPE, ROW_KEY
from blobcatalog.sources.tables import read_table

CATEGORICAL = ["f_format", "f_mime", "f_origin", "f_ext"]
NUMERIC = ["f_log_size", "f_has_payload", "f_empty_payload", "f_has_ad"]


def type_features(images: DataFrame) -> DataFrame:
    """row_key, label (NULL when unlabeled) and the feature columns."""
    key = object_key(META_LOCATION)
    ext = F.lower(F.regexp_extract(F.substring_index(key, "?", 1), r"\.([A-Za-z0-9]+)$", 1))
    size = byte_length(IMAGE_ORIG)
    return images.select(
        ROW_KEY,
        F.when(non_blank(META_TYPE), F.lower(F.trim(META_TYPE))).alias("label"),
        F.coalesce(detect_mime(IMAGE_ORIG), F.lit("none")).alias("f_format"),
        F.coalesce(F.nullif(normalized_mime(META_MIMETYPE), F.lit("")), F.lit("none")).alias("f_mime"),
        F.coalesce(F.nullif(location_origin(META_LOCATION), F.lit("")), F.lit("none")).alias("f_origin"),
        F.coalesce(F.nullif(ext, F.lit("")), F.lit("none")).alias("f_ext"),
        F.log1p(F.coalesce(size, F.lit(0))).alias("f_log_size"),
        (F.coalesce(size, F.lit(0)) > 0).cast("double").alias("f_has_payload"),
        (size == 0).cast("double").alias("f_empty_payload"),
        non_empty(META_ADS_ID).cast("double").alias("f_has_ad"),
    ).fillna(0.0, subset=["f_empty_payload"])


def type_pipeline(num_trees: int = 40, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[c + "_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    label = StringIndexer(inputCol="label", outputCol="label_i")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_i", numTrees=num_trees, maxDepth=8, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, label, forest])


def train_type_model(labeled: DataFrame, **params):
    return type_pipeline(**params).fit(labeled)


def predict_types(model, rows: DataFrame) -> DataFrame:
    """row_key, predicted_type and the model's confidence for each row."""
    labels = model.stages[-2].labels
    scored = model.transform(rows.withColumn("label", F.coalesce(F.col("label"), F.lit(labels[0]))))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    named = to_name.transform(scored)
    return named.select(ROW_KEY, "predicted_type", F.array_max(vector_to_array("probability")).alias("confidence"))


def image_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted image type of every row without a usable meta_type, learned from the labeled rows."""
    feats = type_features(read_table(spark, data_dir, "images"))
    model = train_type_model(feats.where(F.col("label").isNotNull()))
    return predict_types(model, feats.where(F.col("label").isNull()))
