"""Predictive models trained with Spark ML on facts known at admission:
in-hospital death (logistic regression) and length of stay (gradient-boosted
trees).  Admissions are split into training and held-out folds by admission
id, so the split is stable across runs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.calendar import elapsed_hours, elapsed_minutes
from carestar.functions.text import norm_text
from carestar.operators.keys import first_per_key, latest_per_key
from carestar.operators.ordered import ranged_rows, running_by_key
from carestar.plans.dimensions import decode_gender

CATEGORICAL = ["gender", "admission_type", "admission_location", "insurance", "ethnicity"]
NUMERIC = ["age", "prior_admissions", "days_since_last_discharge", "admit_hour"]


# The source hides the birth dates of patients over 89 by moving them back by centuries; they count as this old.
SHIFTED_AGE, VERY_OLD = 150, 91.0


def admission_features(admissions: DataFrame, patients: DataFrame, store=None) -> DataFrame:
    """One row per admission with features known at admit time: age, decoded
    gender, type, location, normalised insurance and ethnicity, and the
    patient's earlier admissions (count and days since the last discharge),
    computed as balanced running aggregates rather than per-patient windows."""
    adm = first_per_key(admissions, ["hadm_id"], ["row_id"])
    pats = latest_per_key(patients.select("subject_id", "row_id", "gender", "dob"), ["subject_id"], ["row_id"])
    j = adm.join(pats.select("subject_id", F.col("gender").alias("_g"), "dob"), "subject_id", "inner")
    # Discharges are events of their own, so an admission sees only those that have happened by its time.
    admitted = j.withColumns({"_at": F.col("admit_time"), "_admitted": F.lit(1).cast("long"), "_left": F.lit(None).cast("timestamp_ntz")})
    left = j.where("disch_time > admit_time").select("subject_id", "row_id", F.col("disch_time").alias("_at"), F.lit(0).cast("long").alias("_admitted"),
                                                     F.col("disch_time").alias("_left"))
    r = ranged_rows(admitted.unionByName(left, allowMissingColumns=True), "subject_id", ["_at", "_admitted", "row_id"], store)
    r = running_by_key(r, "subject_id", "_admitted", "sum", "_prior", inclusive=False)
    r = running_by_key(r, "subject_id", "_left", "max", "_last_disch", inclusive=False).where("_admitted = 1")
    age = elapsed_hours("dob", "admit_time") / F.lit(24 * 365.25)
    return r.select(
        "hadm_id", "subject_id", "admit_time", "disch_time", "hospital_expire_flag",
        decode_gender("_g").alias("gender"),
        F.coalesce(norm_text("admission_type", None), F.lit("unknown")).alias("admission_type"),
        F.coalesce(norm_text("admission_location", None), F.lit("unknown")).alias("admission_location"),
        F.coalesce(norm_text("insurance", None), F.lit("unknown")).alias("insurance"),
        F.coalesce(norm_text("ethnicity", None), F.lit("unknown")).alias("ethnicity"),
        F.coalesce(F.when(age > SHIFTED_AGE, F.lit(VERY_OLD)).otherwise(age), F.lit(-1.0)).alias("age"),
        F.coalesce(F.col("_prior"), F.lit(0)).cast("double").alias("prior_admissions"),
        F.coalesce(elapsed_hours(F.col("_last_disch"), F.col("admit_time")) / F.lit(24.0),
                   F.lit(-1.0)).alias("days_since_last_discharge"),
        F.hour("admit_time").cast("double").alias("admit_hour"),
    )


def held_out(df: DataFrame, id_col: str = "hadm_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, test): the test fold is ids divisible by ``folds``."""
    test = F.col(id_col) % folds == 0
    return df.where(~test), df.where(test)


def _encoder_stages(extra_numeric: list[str] | None = None):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC + list(extra_numeric or []),
                          outputCol="features", handleInvalid="keep")
    return idx + [ohe, vec]


def mortality_risk_model(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Probability of in-hospital death for each held-out admission.

    The encoders and the logistic regression are fitted with Spark ML; the
    held-out rows are then scored from the fitted coefficients with built-in
    array expressions (the sigmoid of the linear margin), which keeps scoring
    inside the SQL engine and avoids shipping the fitted model, whose
    training summary refers back to the session, to the executors.
    """
    feats = admission_features(admissions, patients).where(F.col("hospital_expire_flag").isin(0, 1))
    feats = feats.withColumn("label", F.col("hospital_expire_flag").cast("double"))
    train, test = held_out(feats)
    encoders = Pipeline(stages=_encoder_stages()).fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(
        encoders.transform(train))
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    x = vector_to_array(F.col("features"))
    margin = F.aggregate(F.zip_with(x, weights, lambda a, w: a * w), F.lit(float(model.intercept)),
                         lambda acc, v: acc + v)
    scored = encoders.transform(test)
    return scored.select("hadm_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"))


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``probability`` against ``label``."""
    j = scored.join(labels, "hadm_id")
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(j)


def first_day_lab_counts(labs: DataFrame, admissions: DataFrame) -> DataFrame:
    """Numeric and abnormal result counts in the first 24 hours of each admission."""
    adm = admissions.select("hadm_id", "admit_time").dropDuplicates(["hadm_id"])
    l = labs.dropDuplicates(["row_id"]).select(F.col("admission_id").alias("hadm_id"), "chart_time", "value_num",
                                                "flag")
    j = l.join(adm, "hadm_id").where((F.col("chart_time") >= F.col("admit_time"))
                                     & (F.col("chart_time") < F.col("admit_time") + F.expr("INTERVAL 24 HOURS")))
    return j.groupBy("hadm_id").agg(
        F.count(F.lit(1)).cast("double").alias("first_day_results"),
        F.count_if(F.lower(F.trim("flag")) == "abnormal").cast("double").alias("first_day_abnormal"))


def length_of_stay_model(admissions: DataFrame, patients: DataFrame, labs: DataFrame) -> DataFrame:
    """Predicted length of stay (days) for each held-out admission, with the
    actual value, from admission facts and first-day laboratory activity."""
    feats = admission_features(admissions, patients).where(
        F.col("admit_time").isNotNull() & F.col("disch_time").isNotNull())
    feats = feats.withColumn("label", elapsed_minutes("admit_time", "disch_time") / F.lit(1440.0))
    labs_1d = first_day_lab_counts(labs, admissions)
    feats = feats.join(labs_1d, "hadm_id", "left").fillna(0.0, ["first_day_results", "first_day_abnormal"])
    train, test = held_out(feats)
    stages = _encoder_stages(["first_day_results", "first_day_abnormal"])
    model = Pipeline(stages=stages + [GBTRegressor(featuresCol="features", labelCol="label", maxIter=30,
                                                   maxDepth=4, seed=7)]).fit(train)
    return model.transform(test).select("hadm_id", F.col("prediction").alias("predicted_los_days"),
                                        F.col("label").alias("actual_los_days"))
