from pyspark.sql import functions as F

from carestar.plans import models


def test_mortality_model_ranks_held_out_deaths(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    adm = spark.read.parquet(f"{folder}/admissions.parquet")
    pats = spark.read.parquet(f"{folder}/patients.parquet")
    scored = models.mortality_risk_model(adm, pats)
    labels = adm.where(F.col("hospital_expire_flag").isin(0, 1)).select(
        "hadm_id", F.col("hospital_expire_flag").cast("double").alias("label")).dropDuplicates(["hadm_id"])
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.where(F.col("hadm_id") % 5 != 0).count() == 0
    deaths = scored.join(labels, "hadm_id").where("label = 1").count()
    assert deaths >= 50
    assert models.roc_auc(scored, labels) >= 0.65


def test_prior_admission_features(spark):
    import datetime as dt

    adm = spark.createDataFrame(
        [(1, 1, 10, dt.datetime(2008, 1, 1), dt.datetime(2008, 1, 3), 0, "EMERGENCY", "ER", "Medicare", "WHITE"),
         (2, 1, 11, dt.datetime(2008, 1, 13), dt.datetime(2008, 1, 14), 1, "EMERGENCY", "ER", "Medicare", "WHITE")],
        "row_id long, subject_id long, hadm_id long, admit_time timestamp_ntz, disch_time timestamp_ntz, "
        "hospital_expire_flag smallint, admission_type string, admission_location string, insurance string, "
        "ethnicity string")
    pats = spark.createDataFrame([(1, 1, "F", dt.datetime(1950, 1, 1))],
                                 "row_id long, subject_id long, gender string, dob timestamp_ntz")
    got = {r.hadm_id: (r.prior_admissions, r.days_since_last_discharge)
           for r in models.admission_features(adm, pats).collect()}
    assert got == {10: (0.0, -1.0), 11: (1.0, 10.0)}
