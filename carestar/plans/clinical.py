"""Clinical mart: the laboratory result fact (transaction), the daily ICU
fluid balance (periodic snapshot) and the ICU clinical journey (accumulating
snapshot)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.calendar import boundary_diff, date_key, day_of, ts_literal
from carestar.functions.text import contains_ci
from carestar.operators.incremental import reload_window
from carestar.operators.keys import assign_keys, distinct_rows, latest_per_key, lookup_key
from carestar.operators.merge import update_from
from carestar.plans.dimensions import CALENDAR_END, CALENDAR_START
from carestar.plans.staging import TIME_FLOOR

FACT_LAB_DDL = (
    "lab_event_sk bigint, row_id bigint, date_sk int, patient_sk int, labtest_sk int, admission_id bigint, "
    "value_num double, value_text string, value_unit string, flag string"
)
FACT_DAILY_DDL = (
    "snapshot_sk bigint, date_sk int, patient_sk int, icu_stay_id bigint, fluid_input_ml double, "
    "blood_input_ml double, urine_output_ml double, drain_output_ml double, total_input_ml double, "
    "total_output_ml double, net_fluid_ml double, los_icu_day int"
)
FACT_JOURNEY_DDL = (
    "icu_stay_id bigint, patient_sk int, admit_date_sk int, icu_admit_time timestamp_ntz, "
    "vent_start_time timestamp_ntz, vent_end_time timestamp_ntz, first_antibiotic_time timestamp_ntz, "
    "dialysis_start_time timestamp_ntz, icu_discharge_time timestamp_ntz, time_to_vent_hours double, "
    "vent_duration_hours double, time_to_antibiotic_hours double, los_icu_hours double, ventilated_flag int, "
    "sepsis_suspected_flag int, dialysis_flag int, mortality_flag int"
)


def in_days(column: str, lo: dt.date, hi: dt.date):
    """``column``'s day lies in ``[lo, hi]``, written as a timestamp range so
    the Parquet scan can skip row groups."""
    return (F.col(column) >= ts_literal(lo)) & (F.col(column) < ts_literal(hi + dt.timedelta(days=1)))


# -- laboratory results ----------------------------------------------------------
def lab_event_rows(labs: DataFrame, dim_patient: DataFrame, dim_lab_items: DataFrame, current_only: bool = True,
                   start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Resolve date, patient and test keys; rows that resolve no key drop.

    The calendar join is a day-range filter (the calendar is a function of
    its range).  ``current_only=False`` matches every version of a test, so
    a result loads once per version.
    """
    rows = labs.where(in_days("chart_time", start, end))
    rows = lookup_key(rows, dim_patient.where(F.col("patient_id") != -1), {"patient_id": "patient_id"},
                      "patient_sk", "patient_sk")
    items = dim_lab_items.where(F.col("item_id") != -1)
    if current_only:
        items = items.where("iscurrent")
    rows = lookup_key(rows, items, {"item_id": "item_id"}, "labtest_key", "labtest_sk")
    return rows.select(
        "row_id",
        date_key("chart_time").alias("date_sk"),
        F.col("patient_sk").cast("int"),
        F.col("labtest_sk").cast("int"),
        "admission_id",
        "value_num",
        F.col("value").alias("value_text"),
        F.col("value_uom").alias("value_unit"),
        "flag",
    )


def load_fact_lab_event(store, labs: DataFrame, dim_patient: DataFrame, dim_lab_items: DataFrame,
                        as_written: bool = False, target: str = "fact_lab_event") -> dict:
    """Append staged laboratory results, which are distinct, past the watermark; returns counts.

    The default watermark is chart time, the column staging uses, and it
    moves to the largest staged chart time including rows the key lookups
    dropped (their number is reported).  ``as_written`` selects by row id
    and matches every test version.  Rows already in the fact (a rerun after
    a stop between the data and watermark writes) are skipped by row id.
    """
    state = store.get_state(target) or {}
    if as_written:
        mark = state.get("last_processed_id") or 0
        fresh = labs.where(F.col("row_id") > F.lit(mark))
    else:
        mark = state.get("last_modified_timestamp")
        fresh = labs.where(F.col("chart_time") > ts_literal(mark)) if mark is not None else labs
    rows = lab_event_rows(fresh, dim_patient, dim_lab_items, current_only=not as_written)
    keys = ["row_id", "labtest_sk"] if as_written else ["row_id"]
    resolved = None
    if store.exists(target):
        resolved = rows.count()  # before the rows that are already there are left out
        # Rows a stopped earlier run may have written lie at or after the mark's
        # day, so only those months are read.
        if as_written or mark is None:
            already = store.read(target)
            if as_written:
                already = already.where(F.col("row_id") > F.lit(mark))
        else:
            day = int(mark.strftime("%Y%m%d"))
            already = store.read_months(target, first=day // 100).where(F.col("date_sk") >= F.lit(day))
        rows = rows.join(already.select(*keys), keys, "left_anti")
    start = store.key_start(target, "lab_event_sk")
    keyed = assign_keys(rows, keys, "lab_event_sk", start, key_type="bigint", store=store)
    written = store.write(target, keyed.select(*[c.split(" ")[0] for c in FACT_LAB_DDL.split(", ")]),
                          mode="append", sort_by=["date_sk"], key_col="lab_event_sk", month_col="date_sk")
    seen = fresh.agg(F.count(F.lit(1)).alias("n"), F.max("chart_time").alias("t"), F.max("row_id").alias("i")).collect()[0]
    matched = written if resolved is None else resolved
    dropped = int(seen["n"]) - matched if not as_written else None
    message = None if dropped is None else f"{dropped} rows dropped"
    audit = [{"procedure": f"load_{target}", "action": "INSERT", "obj": target, "rows": written, "message": message}]
    if as_written:
        store.set_state(target, last_processed_id=max(int(seen["i"] or 0), int(mark)), audit=audit)
    else:
        store.set_state(target, last_modified_timestamp=seen["t"] or mark, audit=audit)
    return {"written": written, "dropped": dropped}


def backfill_lab_events(store, labs: DataFrame, dim_patient: DataFrame, dim_lab_items: DataFrame,
                        staging_table: str = "stage_lab_events", target: str = "fact_lab_event") -> DataFrame:
    """Load the results that incremental staging passed over because they arrived late.

    Returns ``row_id, patient_id, item_id, chart_time, in_fact`` for each result that a first staging run over
    ``labs`` would take and the staging table lacks; ``in_fact`` tells whether its keys resolve.  Watermarks stay as
    they are.  The fact is written first and the staging table last, so a stopped run is repeated without
    duplicates, and a second run finds nothing.
    """
    late = labs.where(F.col("chart_time") > ts_literal(TIME_FLOOR)).join(store.read(staging_table).select("row_id"), "row_id", "left_anti")
    late = store.checkpoint(distinct_rows(late), "late")
    rows = store.checkpoint(lab_event_rows(late, dim_patient, dim_lab_items), "late_rows")
    missing = rows.join(store.read(target).select("row_id"), "row_id", "left_anti")
    keyed = assign_keys(missing, ["row_id"], "lab_event_sk", store.key_start(target, "lab_event_sk"), key_type="bigint", store=store)
    store.write(target, keyed.select(*[c.split(" ")[0] for c in FACT_LAB_DDL.split(", ")]), mode="append", sort_by=["date_sk"],
                key_col="lab_event_sk", month_col="date_sk", audit={"procedure": "backfill_lab_events", "action": "INSERT"})
    store.write(staging_table, late.select(*store.read(staging_table).columns), mode="append", sort_by=["chart_time"],
                audit={"procedure": "backfill_lab_events", "layer": "staging"})
    return late.join(rows.select("row_id", F.lit(True).alias("found")), "row_id", "left").select(
        "row_id", "patient_id", "item_id", "chart_time", F.coalesce("found", F.lit(False)).alias("in_fact"))


# -- daily fluid balance ---------------------------------------------------------------
def _feeds(intake: DataFrame, outputs: DataFrame, items: DataFrame, lo: dt.date, hi: dt.date,
           older_intake: DataFrame | None = None):
    cat = items.select("item_id", "category")
    inp = intake.where(in_days("start_time", lo, hi)).select(
        "subject_id", "icu_stay_id", day_of("start_time").alias("day"), "item_id",
        F.coalesce("total_amount", F.lit(0.0)).alias("amount"))
    if older_intake is not None:
        inp = inp.unionByName(older_intake.where(in_days("chart_time", lo, hi)).select(
            "subject_id", "icu_stay_id", day_of("chart_time").alias("day"), "item_id",
            F.coalesce("amount", F.lit(0.0)).alias("amount")))
    out = outputs.where(in_days("chart_time", lo, hi)).select(
        "subject_id", "icu_stay_id", day_of("chart_time").alias("day"), "item_id",
        F.coalesce("value", F.lit(0.0)).alias("amount"))
    return inp.join(cat, "item_id", "left"), out.join(cat, "item_id", "left")


def _measure(flag_col, amount_col):
    return F.sum(F.when(flag_col, amount_col).otherwise(F.lit(0.0)))


def daily_fluid_rows(intake: DataFrame, outputs: DataFrame, items: DataFrame, stays: DataFrame,
                     dim_patient: DataFrame, lo: dt.date, hi: dt.date, as_written: bool = False,
                     older_intake: DataFrame | None = None) -> DataFrame:
    """Fluid balance per (patient, stay, day) for days in ``[lo, hi]``.

    Intake rows add ``total_amount`` on the day of ``start_time`` and feed
    the fluid (category contains 'intake') and blood ('blood') measures;
    output rows add ``value`` on the day of ``chart_time`` and feed urine and
    drain.  ``older_intake``, charted in the older system, adds ``amount`` on
    the day of ``chart_time`` to the intake measures.  A day with rows that match no measure gives zeros.  The default
    sums each feed once.  ``as_written`` first sums each feed per category and
    pairs every intake group with every output group of the day, which
    multiplies the sums as the legacy load did.
    """
    inp, out = _feeds(intake, outputs, items, lo, hi, older_intake)
    key = ["subject_id", "icu_stay_id", "day"]
    if not as_written:
        both = inp.select(*key, F.lit(True).alias("_in"), "category", "amount").unionByName(
            out.select(*key, F.lit(False).alias("_in"), "category", "amount"))
        agg = both.groupBy(*key).agg(
            _measure(F.col("_in") & contains_ci("category", "intake"), F.col("amount")).alias("fluid_input_ml"),
            _measure(F.col("_in") & contains_ci("category", "blood"), F.col("amount")).alias("blood_input_ml"),
            _measure(~F.col("_in") & contains_ci("category", "urine"), F.col("amount")).alias("urine_output_ml"),
            _measure(~F.col("_in") & contains_ci("category", "drain"), F.col("amount")).alias("drain_output_ml"),
        )
    else:
        gi = inp.groupBy(*key, "category").agg(F.sum("amount").alias("amount"))
        go = out.groupBy(*key, "category").agg(F.sum("amount").alias("amount"))
        gi = gi.select(*[F.col(k).alias(f"i_{k}") for k in key], F.col("category").alias("i_cat"),
                       F.col("amount").alias("i_amt"))
        go = go.select(*[F.col(k).alias(f"o_{k}") for k in key], F.col("category").alias("o_cat"),
                       F.col("amount").alias("o_amt"))
        # Pair intake groups with output groups of the same day (NULL keys never pair).
        pairs = gi.join(go, [F.col(f"i_{k}") == F.col(f"o_{k}") for k in key], "full")
        agg = pairs.select(
            *[F.coalesce(f"i_{k}", f"o_{k}").alias(k) for k in key], "i_cat", "i_amt", "o_cat", "o_amt"
        ).groupBy(*key).agg(
            _measure(contains_ci("i_cat", "intake"), F.col("i_amt")).alias("fluid_input_ml"),
            _measure(contains_ci("i_cat", "blood"), F.col("i_amt")).alias("blood_input_ml"),
            _measure(contains_ci("o_cat", "urine"), F.col("o_amt")).alias("urine_output_ml"),
            _measure(contains_ci("o_cat", "drain"), F.col("o_amt")).alias("drain_output_ml"),
        )
    agg = agg.where(F.col("icu_stay_id").isNotNull())
    # Merged, not broadcast: every nightly window would send all stays and patients through the driver again.
    st = stays.select("icu_stay_id", "in_time", "out_time").dropDuplicates(["icu_stay_id"]).hint("merge")
    agg = agg.join(st, "icu_stay_id", "inner")
    agg = lookup_key(agg, dim_patient.where(F.col("patient_id") != -1).hint("merge"), {"subject_id": "patient_id"},
                     "patient_sk", "patient_sk")
    midnight = F.col("day").cast("timestamp_ntz")
    los = F.when((midnight < F.col("in_time")) | (F.col("out_time").isNotNull() & (midnight > F.col("out_time"))),
                 F.lit(None)).otherwise(F.datediff("day", F.to_date("in_time")))
    total_in = F.col("fluid_input_ml") + F.col("blood_input_ml")
    total_out = F.col("urine_output_ml") + F.col("drain_output_ml")
    return agg.select(
        date_key("day").alias("date_sk"),
        F.col("patient_sk").cast("int"),
        "icu_stay_id",
        "fluid_input_ml", "blood_input_ml", "urine_output_ml", "drain_output_ml",
        total_in.alias("total_input_ml"),
        total_out.alias("total_output_ml"),
        (total_in - total_out).alias("net_fluid_ml"),
        los.cast("int").alias("los_icu_day"),
    )


def load_fact_daily_icu(store, intake: DataFrame, outputs: DataFrame, items: DataFrame, stays: DataFrame,
                        dim_patient: DataFrame, as_of: dt.date, as_written: bool = False, lookback: int = 2,
                        target: str = "fact_daily_icu_status", older_intake: DataFrame | None = None) -> dict:
    """Nightly snapshot refresh: recompute the window from ``lookback`` days
    before the last loaded day (all days on the first run) to the day before
    ``as_of``, within the calendar, and replace those days in the fact.  Days
    that became empty stay deleted.  The last loaded day is stored after the
    write and stays unchanged when the window loads nothing."""
    state = store.get_state(target) or {}
    last = state.get("last_processed_date")
    lo, hi = reload_window(last, as_of, lookback)
    lo, hi = max(lo, CALENDAR_START), min(hi, CALENDAR_END)
    if lo > hi:
        store.audit(f"load_{target}", "INSERT", target, 0)
        return {"written": 0, "window": (lo, hi)}
    rows = daily_fluid_rows(intake, outputs, items, stays, dim_patient, lo, hi, as_written, older_intake)
    rows = store.checkpoint(rows, "daily")
    lo_sk, hi_sk = int(lo.strftime("%Y%m%d")), int(hi.strftime("%Y%m%d"))
    # Rows recomputed for a (day, patient, stay) that already had one keep its
    # surrogate key, so a rerun on the same input changes nothing.  Only the
    # months the window touches are read and rewritten.
    natural = ["date_sk", "patient_sk", "icu_stay_id"]
    exists = store.exists(target)
    if exists:
        previous = store.read_months(target, lo_sk // 100, hi_sk // 100).where(
            F.col("date_sk").between(lo_sk, hi_sk)).select(*natural, "snapshot_sk")
        rows = rows.join(previous, natural, "left")
    else:
        rows = rows.withColumn("snapshot_sk", F.lit(None).cast("bigint"))
    reused = rows.where(F.col("snapshot_sk").isNotNull())
    start = store.key_start(target, "snapshot_sk")
    fresh = assign_keys(rows.where(F.col("snapshot_sk").isNull()).drop("snapshot_sk"), natural, "snapshot_sk", start,
                        key_type="bigint", store=store)
    cols = [c.split(" ")[0] for c in FACT_DAILY_DDL.split(", ")]
    window_rows = reused.select(*cols).unionByName(fresh.select(*cols))
    if exists:
        store.replace_days(target, window_rows, "date_sk", lo_sk, hi_sk, sort_by=["date_sk"], key_col="snapshot_sk")
    else:
        store.write(target, window_rows, month_col="date_sk", sort_by=["date_sk"], key_col="snapshot_sk")
    top = rows.agg(F.max("date_sk").alias("m"), F.count(F.lit(1)).alias("n")).collect()[0]
    newest = last
    if top["m"] is not None:
        d = int(top["m"])
        newest = dt.date(d // 10000, d // 100 % 100, d % 100)
    store.set_state(target, last_processed_date=newest,
                    audit=[{"procedure": f"load_{target}", "action": "INSERT", "obj": target, "rows": int(top["n"])}])
    return {"written": int(top["n"]), "window": (lo, hi)}


# -- ICU clinical journey ------------------------------------------------------------
def journey_milestones(procedures: DataFrame, intake: DataFrame, items: DataFrame) -> DataFrame:
    """Per stay: ventilation start/end, dialysis start, first antibiotic and
    flags, aggregated before any join to the stays.  Matches ignore case:
    ventilation is a procedure whose item category contains 'respiratory',
    dialysis one whose label contains 'dialysis', an antibiotic an intake row
    whose label contains 'antibiotic'."""
    it = items.select("item_id", "category", "label")
    p = procedures.select("icu_stay_id", "item_id", "start_time", "end_time").join(it, "item_id", "left")
    vent = contains_ci("category", "respiratory")
    dial = contains_ci("label", "dialysis")
    p = p.where(vent | dial).groupBy("icu_stay_id").agg(
        F.min(F.when(vent, F.col("start_time"))).alias("vent_start_time"),
        F.max(F.when(vent, F.col("end_time"))).alias("vent_end_time"),
        F.max(vent.cast("int")).alias("ventilated_flag"),
        F.min(F.when(dial, F.col("start_time"))).alias("dialysis_start_time"),
        F.max(dial.cast("int")).alias("dialysis_flag"),
    )
    a = intake.select("icu_stay_id", "item_id", "start_time").join(it.select("item_id", "label"), "item_id", "left")
    a = a.where(contains_ci("label", "antibiotic")).groupBy("icu_stay_id").agg(
        F.min("start_time").alias("first_antibiotic_time"), F.lit(1).alias("sepsis_suspected_flag"))
    return p.join(a, "icu_stay_id", "full")


def journey_rows(stays: DataFrame, admissions: DataFrame, milestones: DataFrame, dim_patient: DataFrame,
                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per stay with a staged admission, a known patient and an in
    time inside the calendar.  Hours are ``diff(hour)``; flags are 1 when a
    matching event exists, even with NULL times."""
    adm = latest_per_key(admissions.select("hadm_id", "row_id", "hospital_expire_flag"), ["hadm_id"], ["row_id"])
    s = stays.select("icu_stay_id", "subject_id", "hadm_id", "in_time", "out_time").where(in_days("in_time", start, end))
    s = s.join(adm.select("hadm_id", "hospital_expire_flag"), "hadm_id", "inner")
    s = lookup_key(s, dim_patient.where(F.col("patient_id") != -1), {"subject_id": "patient_id"}, "patient_sk",
                   "patient_sk")
    s = s.join(milestones, "icu_stay_id", "left")

    def hours(a, b):
        return boundary_diff("hour", a, b).cast("double")

    return s.select(
        "icu_stay_id",
        F.col("patient_sk").cast("int"),
        date_key("in_time").alias("admit_date_sk"),
        F.col("in_time").alias("icu_admit_time"),
        "vent_start_time", "vent_end_time", "first_antibiotic_time", "dialysis_start_time",
        F.col("out_time").alias("icu_discharge_time"),
        hours("in_time", "vent_start_time").alias("time_to_vent_hours"),
        hours("vent_start_time", "vent_end_time").alias("vent_duration_hours"),
        hours("in_time", "first_antibiotic_time").alias("time_to_antibiotic_hours"),
        hours("in_time", "out_time").alias("los_icu_hours"),
        F.coalesce("ventilated_flag", F.lit(0)).cast("int").alias("ventilated_flag"),
        F.coalesce("sepsis_suspected_flag", F.lit(0)).cast("int").alias("sepsis_suspected_flag"),
        F.coalesce("dialysis_flag", F.lit(0)).cast("int").alias("dialysis_flag"),
        F.col("hospital_expire_flag").cast("int").alias("mortality_flag"),
    )


JOURNEY_REFRESHED = [
    "vent_start_time", "vent_end_time", "first_antibiotic_time", "dialysis_start_time", "icu_discharge_time",
    "time_to_vent_hours", "vent_duration_hours", "time_to_antibiotic_hours", "los_icu_hours", "ventilated_flag",
    "sepsis_suspected_flag", "dialysis_flag", "mortality_flag",
]


def load_fact_icu_journey(store, stays: DataFrame, admissions: DataFrame, procedures: DataFrame, intake: DataFrame,
                          items: DataFrame, dim_patient: DataFrame, target: str = "fact_icu_clinical_journey",
                          as_written: bool = False, run_time: dt.datetime | None = None) -> int:
    """Accumulating snapshot refresh keyed by stay.

    Milestones are recomputed for every stay in one aggregation pass over the
    matching events (aggregated before any join), then compared with the
    snapshot: stays that are new are inserted, and stays whose stay row or
    events changed get every milestone, duration and flag updated in place,
    NULLs included, never the patient, admit date or admit time.  Comparing
    results rather than trusting an arrival order of row ids makes late or
    re-stamped events count.  The latest event time and the largest row id of
    either feed are stored after the write.  Returns rows inserted or updated.

    ``as_written=True`` reproduces the legacy selection: after the first run,
    only stays whose in or out time is at or after the previous run's clock
    time (``run_time``, stored as the watermark) are recomputed, so
    historical stays never refresh.
    """
    p_state = store.get_state(f"{target}.procedures") or {}
    i_state = store.get_state(f"{target}.intake") or {}
    current = store.read_or(target, FACT_JOURNEY_DDL)
    if as_written and store.exists(target):
        last = (store.get_state(target) or {}).get("last_modified_timestamp")
        if last is not None:
            recent = (F.col("in_time") >= ts_literal(last)) | (F.col("out_time") >= ts_literal(last))
            stays = stays.where(recent)
    rows = store.checkpoint(
        journey_rows(stays, admissions, journey_milestones(procedures, intake, items), dim_patient), "journey")
    if store.exists(target):
        known = current.select("icu_stay_id", *[F.col(c).alias(f"_old_{c}") for c in JOURNEY_REFRESHED])
        j = rows.join(known, "icu_stay_id", "left")
        differs = F.lit(False)
        for c in JOURNEY_REFRESHED:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        touched = j.where(F.col("_old_ventilated_flag").isNull() | differs).select(*rows.columns)
        touched = store.checkpoint(touched, "journey-touched")
    else:
        touched = rows
    updated = update_from(current, touched, ["icu_stay_id"], JOURNEY_REFRESHED)
    inserted = touched.join(current.select("icu_stay_id"), "icu_stay_id", "left_anti")
    store.write(target, updated.unionByName(inserted.select(*current.columns)))
    written = touched.count()

    def marks(events: DataFrame, state: dict) -> dict:
        top = events.agg(F.max("row_id").alias("i"), F.max("start_time").alias("t")).first()
        times = [t for t in (top["t"], state.get("last_modified_timestamp")) if t is not None]
        return {"last_processed_id": max(int(top["i"] or 0), int(state.get("last_processed_id") or 0)),
                "last_modified_timestamp": max(times, default=None)}

    store.set_states(
        {f"{target}.procedures": marks(procedures, p_state), f"{target}.intake": marks(intake, i_state),
         target: {"last_modified_timestamp": run_time} if as_written else {}},
        audit=[{"procedure": f"load_{target}", "action": "MERGE", "obj": target, "rows": written}])
    return written


# Reference SQL (DuckDB) over the source tables, for a first load with
# as_of 2014-01-01.
def _lab_fact_sql() -> str:
    from carestar.plans.dimensions import DIM_LAB_ITEMS_SQL, DIM_PATIENT_SQL

    return f"""
WITH dim_patient AS ({DIM_PATIENT_SQL}), items AS ({DIM_LAB_ITEMS_SQL}),
l AS (SELECT DISTINCT * FROM lab_events WHERE chart_time > TIMESTAMP '2001-01-01 00:00:00'),
r AS (SELECT l.row_id, CAST(strftime(l.chart_time, '%Y%m%d') AS INTEGER) AS date_sk, d.patient_sk,
             i.labtest_key AS labtest_sk, l.admission_id, l.value_num, l.value AS value_text,
             l.value_uom AS value_unit, l.flag
      FROM l JOIN dim_patient d ON d.patient_id = l.patient_id AND d.patient_id <> -1
      JOIN items i ON i.item_id = l.item_id AND i.iscurrent AND i.item_id <> -1
      WHERE l.chart_time >= TIMESTAMP '2001-01-01' AND l.chart_time < TIMESTAMP '2014-01-01')
SELECT CAST(row_number() OVER (ORDER BY row_id) AS BIGINT) AS lab_event_sk, * FROM r
"""


FACT_LAB_EVENT_SQL = _lab_fact_sql()

_FLUID_INPUTS = """
items AS (SELECT DISTINCT row_id, item_id, category FROM d_items),
inp AS (SELECT DISTINCT * FROM input_events_mv WHERE start_time > TIMESTAMP '2001-01-01 00:00:00'
          AND start_time < TIMESTAMP '2014-01-01'),
outp AS (SELECT DISTINCT * FROM output_events WHERE chart_time > TIMESTAMP '2001-01-01 00:00:00'
          AND chart_time < TIMESTAMP '2014-01-01'),
st AS (SELECT DISTINCT icu_stay_id, in_time, out_time FROM icu_stays)"""

_FLUID_FINISH = """
SELECT CAST(row_number() OVER (ORDER BY date_sk, patient_sk, icu_stay_id) AS BIGINT) AS snapshot_sk, * FROM (
  SELECT CAST(strftime(agg.day, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d.patient_sk AS INTEGER) AS patient_sk,
         agg.icu_stay_id, fluid_input_ml, blood_input_ml, urine_output_ml, drain_output_ml,
         fluid_input_ml + blood_input_ml AS total_input_ml, urine_output_ml + drain_output_ml AS total_output_ml,
         fluid_input_ml + blood_input_ml - urine_output_ml - drain_output_ml AS net_fluid_ml,
         CAST(CASE WHEN CAST(agg.day AS TIMESTAMP) < st.in_time
                     OR (st.out_time IS NOT NULL AND CAST(agg.day AS TIMESTAMP) > st.out_time) THEN NULL
                   ELSE date_diff('day', CAST(st.in_time AS DATE), agg.day) END AS INTEGER) AS los_icu_day
  FROM agg JOIN st ON st.icu_stay_id = agg.icu_stay_id
  JOIN dim_patient d ON d.patient_id = agg.subject_id AND d.patient_id <> -1)
"""


def _daily_sql(as_written: bool) -> str:
    from carestar.plans.dimensions import DIM_PATIENT_SQL

    if not as_written:
        agg = """
ev AS (SELECT subject_id, icu_stay_id, CAST(start_time AS DATE) AS day, true AS is_in, category,
              coalesce(total_amount, 0) AS amount FROM inp LEFT JOIN items USING (item_id)
       UNION ALL
       SELECT subject_id, icu_stay_id, CAST(chart_time AS DATE), false, category, coalesce(value, 0)
       FROM outp LEFT JOIN items USING (item_id)),
agg AS (SELECT subject_id, icu_stay_id, day,
          sum(CASE WHEN is_in AND category ILIKE '%intake%' THEN amount ELSE 0 END) AS fluid_input_ml,
          sum(CASE WHEN is_in AND category ILIKE '%blood%' THEN amount ELSE 0 END) AS blood_input_ml,
          sum(CASE WHEN NOT is_in AND category ILIKE '%urine%' THEN amount ELSE 0 END) AS urine_output_ml,
          sum(CASE WHEN NOT is_in AND category ILIKE '%drain%' THEN amount ELSE 0 END) AS drain_output_ml
        FROM ev WHERE icu_stay_id IS NOT NULL GROUP BY subject_id, icu_stay_id, day)"""
    else:
        agg = """
gi AS (SELECT subject_id, icu_stay_id, CAST(start_time AS DATE) AS day, category,
              sum(coalesce(total_amount, 0)) AS amt FROM inp LEFT JOIN items USING (item_id) GROUP BY ALL),
go AS (SELECT subject_id, icu_stay_id, CAST(chart_time AS DATE) AS day, category,
              sum(coalesce(value, 0)) AS amt FROM outp LEFT JOIN items USING (item_id) GROUP BY ALL),
pairs AS (SELECT coalesce(gi.subject_id, go.subject_id) AS subject_id,
                 coalesce(gi.icu_stay_id, go.icu_stay_id) AS icu_stay_id, coalesce(gi.day, go.day) AS day,
                 gi.category AS i_cat, gi.amt AS i_amt, go.category AS o_cat, go.amt AS o_amt
          FROM gi FULL OUTER JOIN go ON gi.subject_id = go.subject_id AND gi.icu_stay_id = go.icu_stay_id
                                     AND gi.day = go.day),
agg AS (SELECT subject_id, icu_stay_id, day,
          sum(CASE WHEN i_cat ILIKE '%intake%' THEN i_amt ELSE 0 END) AS fluid_input_ml,
          sum(CASE WHEN i_cat ILIKE '%blood%' THEN i_amt ELSE 0 END) AS blood_input_ml,
          sum(CASE WHEN o_cat ILIKE '%urine%' THEN o_amt ELSE 0 END) AS urine_output_ml,
          sum(CASE WHEN o_cat ILIKE '%drain%' THEN o_amt ELSE 0 END) AS drain_output_ml
        FROM pairs WHERE icu_stay_id IS NOT NULL GROUP BY subject_id, icu_stay_id, day)"""
    return f"WITH dim_patient AS ({DIM_PATIENT_SQL}), {_FLUID_INPUTS}, {agg} {_FLUID_FINISH}"


FACT_DAILY_ICU_STATUS_SQL = _daily_sql(False)
FACT_DAILY_ICU_STATUS_AS_WRITTEN_SQL = _daily_sql(True)


def _journey_sql() -> str:
    from carestar.plans.dimensions import DIM_PATIENT_SQL

    hours = "CAST(date_diff('hour', {a}, {b}) AS DOUBLE)"
    return f"""
WITH dim_patient AS ({DIM_PATIENT_SQL}),
st AS (SELECT DISTINCT * FROM icu_stays),
adm AS (SELECT hadm_id, hospital_expire_flag FROM (
          SELECT DISTINCT row_id, hadm_id, hospital_expire_flag FROM admissions
          WHERE admit_time > TIMESTAMP '2001-01-01 00:00:00')
        QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id DESC) = 1),
items AS (SELECT DISTINCT row_id, item_id, category, label FROM d_items),
pr AS (SELECT DISTINCT * FROM procedure_events_mv WHERE start_time > TIMESTAMP '2001-01-01 00:00:00'),
iv AS (SELECT DISTINCT * FROM input_events_mv WHERE start_time > TIMESTAMP '2001-01-01 00:00:00'),
p AS (SELECT icu_stay_id,
             min(start_time) FILTER (WHERE category ILIKE '%respiratory%') AS vent_start_time,
             max(end_time) FILTER (WHERE category ILIKE '%respiratory%') AS vent_end_time,
             max(CASE WHEN category ILIKE '%respiratory%' THEN 1 ELSE 0 END) AS ventilated_flag,
             min(start_time) FILTER (WHERE label ILIKE '%dialysis%') AS dialysis_start_time,
             max(CASE WHEN label ILIKE '%dialysis%' THEN 1 ELSE 0 END) AS dialysis_flag
      FROM pr LEFT JOIN items USING (item_id) GROUP BY icu_stay_id),
a AS (SELECT icu_stay_id, min(start_time) AS first_antibiotic_time
      FROM iv JOIN items USING (item_id) WHERE label ILIKE '%antibiotic%' GROUP BY icu_stay_id)
SELECT st.icu_stay_id, CAST(d.patient_sk AS INTEGER) AS patient_sk,
       CAST(strftime(st.in_time, '%Y%m%d') AS INTEGER) AS admit_date_sk, st.in_time AS icu_admit_time,
       p.vent_start_time, p.vent_end_time, a.first_antibiotic_time, p.dialysis_start_time,
       st.out_time AS icu_discharge_time,
       {hours.format(a="st.in_time", b="p.vent_start_time")} AS time_to_vent_hours,
       {hours.format(a="p.vent_start_time", b="p.vent_end_time")} AS vent_duration_hours,
       {hours.format(a="st.in_time", b="a.first_antibiotic_time")} AS time_to_antibiotic_hours,
       {hours.format(a="st.in_time", b="st.out_time")} AS los_icu_hours,
       CAST(coalesce(p.ventilated_flag, 0) AS INTEGER) AS ventilated_flag,
       CAST(CASE WHEN a.icu_stay_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS sepsis_suspected_flag,
       CAST(coalesce(p.dialysis_flag, 0) AS INTEGER) AS dialysis_flag,
       CAST(adm.hospital_expire_flag AS INTEGER) AS mortality_flag
FROM st JOIN adm ON adm.hadm_id = st.hadm_id
JOIN dim_patient d ON d.patient_id = st.subject_id AND d.patient_id <> -1
LEFT JOIN p ON p.icu_stay_id = st.icu_stay_id LEFT JOIN a ON a.icu_stay_id = st.icu_stay_id
WHERE st.in_time >= TIMESTAMP '2001-01-01' AND st.in_time < TIMESTAMP '2014-01-01'
"""


FACT_ICU_CLINICAL_JOURNEY_SQL = _journey_sql()
