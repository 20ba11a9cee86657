"""Declared contracts of the sixteen source tables.

Each table has a DDL schema in CSV column order, the columns its staging copy
keeps, how staging picks new rows, required columns, text length limits,
unique natural keys and foreign keys.  Ids are 64-bit; times are wall-clock
timestamps without a zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SourceTable:
    name: str
    ddl: str
    staged: tuple[str, ...]
    mode: str  # "full" or "incremental"
    watermark: str | None = None
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    database: str = "hospital"

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.ddl.split(",")]


def _t(name, ddl, staged=None, mode="full", watermark=None, required=(), lengths=None, unique=(), database="hospital"):
    table = SourceTable(name, " ".join(ddl.split()), (), mode, watermark, tuple(required), dict(lengths or {}), tuple(unique), database)
    cols = table.columns
    keep = tuple(c for c in cols if staged is None or c in staged) if staged is None else tuple(staged)
    return SourceTable(name, table.ddl, keep, mode, watermark, table.required, table.lengths, table.unique, database)


SOURCES: dict[str, SourceTable] = {
    t.name: t
    for t in [
        _t(
            "admissions",
            """row_id bigint, subject_id bigint, hadm_id bigint, admit_time timestamp_ntz, disch_time timestamp_ntz,
            death_time timestamp_ntz, admission_type string, admission_location string, discharge_location string,
            insurance string, language string, religion string, marital_status string, ethnicity string,
            ed_reg_time timestamp_ntz, ed_out_time timestamp_ntz, diagnosis string, hospital_expire_flag smallint""",
            staged=("row_id", "subject_id", "hadm_id", "admit_time", "disch_time", "admission_type", "admission_location",
                    "discharge_location", "insurance", "ethnicity", "diagnosis", "hospital_expire_flag"),
            mode="incremental", watermark="admit_time",
            required=("row_id", "subject_id", "hadm_id", "admit_time", "disch_time", "admission_type", "admission_location",
                      "discharge_location", "insurance", "ethnicity"),
            lengths={"admission_type": 50, "admission_location": 50, "discharge_location": 50, "insurance": 255,
                     "language": 10, "religion": 50, "marital_status": 50, "ethnicity": 200, "diagnosis": 255},
            unique=("hadm_id",),
        ),
        _t(
            "callout",
            """row_id bigint, subject_id bigint, hadm_id bigint, submit_ward_id bigint, submit_care_unit string,
            curr_ward_id bigint, curr_care_unit string, callout_ward_id bigint, callout_service string,
            request_tele smallint, request_resp smallint, request_cdiff smallint, request_mrsa smallint,
            request_vre smallint, callout_status string, callout_outcome string, discharge_ward_id bigint,
            acknowledge_status string, create_time timestamp_ntz, update_time timestamp_ntz,
            acknowledge_time timestamp_ntz, outcome_time timestamp_ntz, first_reservation_time timestamp_ntz,
            current_reservation_time timestamp_ntz""",
            staged=("row_id", "subject_id", "hadm_id", "submit_ward_id", "submit_care_unit", "curr_ward_id",
                    "curr_care_unit", "callout_ward_id", "callout_service", "callout_status", "callout_outcome",
                    "discharge_ward_id", "acknowledge_status", "create_time", "update_time", "acknowledge_time",
                    "outcome_time", "first_reservation_time", "current_reservation_time"),
            mode="incremental", watermark="create_time",
            required=("row_id", "subject_id", "hadm_id", "callout_service", "request_tele", "request_resp",
                      "request_cdiff", "request_mrsa", "request_vre", "callout_status", "callout_outcome",
                      "acknowledge_status", "create_time", "update_time", "outcome_time"),
            lengths={"submit_care_unit": 15, "curr_care_unit": 15, "callout_service": 10, "callout_status": 20,
                     "callout_outcome": 20, "acknowledge_status": 20},
        ),
        _t(
            "diagnoses_icd",
            "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
            mode="incremental", watermark="row_id",
            required=("row_id", "subject_id", "hadm_id"),
            lengths={"icd9_code": 10},
        ),
        _t(
            "d_icd_diagnoses",
            "row_id bigint, icd9_code string, short_title string, long_title string",
            required=("row_id", "icd9_code", "short_title", "long_title"),
            lengths={"icd9_code": 10, "short_title": 50, "long_title": 255},
            unique=("icd9_code",),
        ),
        _t(
            "patients",
            """row_id bigint, subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz,
            dod_hosp timestamp_ntz, dod_ssn timestamp_ntz, expire_flag int""",
            staged=("row_id", "subject_id", "gender", "dob", "dod", "expire_flag"),
            required=("row_id", "subject_id", "gender", "expire_flag"),
            lengths={"gender": 5},
            unique=("subject_id",),
        ),
        _t(
            "services",
            """row_id bigint, subject_id bigint, hadm_id bigint, transfer_time timestamp_ntz, prev_service string,
            curr_service string""",
            required=("row_id", "subject_id", "hadm_id", "transfer_time"),
            lengths={"prev_service": 20, "curr_service": 20},
        ),
        _t(
            "transfers",
            """row_id bigint, subject_id bigint, hadm_id bigint, icu_stay_id bigint, db_source string,
            event_type string, prev_careunit string, curr_careunit string, prev_ward_id smallint,
            curr_ward_id smallint, in_time timestamp_ntz, out_time timestamp_ntz, los double""",
            mode="incremental", watermark="row_id",
            required=("row_id", "subject_id", "hadm_id"),
            lengths={"db_source": 20, "event_type": 20, "prev_careunit": 20, "curr_careunit": 20},
        ),
        _t(
            "caregivers",
            "row_id bigint, cg_id bigint, label string, description string",
            required=("row_id", "cg_id"),
            lengths={"label": 15, "description": 30},
            unique=("cg_id",),
        ),
        _t(
            "d_items",
            """row_id bigint, item_id bigint, label string, abbreviation string, db_source string, link_sto string,
            category string, unit_name string, param_type string, concept_id bigint""",
            staged=("row_id", "item_id", "label", "abbreviation", "db_source", "category", "unit_name", "param_type"),
            required=("row_id", "item_id"),
            lengths={"label": 200, "abbreviation": 100, "db_source": 20, "link_sto": 50, "category": 100,
                     "unit_name": 100, "param_type": 30},
            unique=("item_id",),
        ),
        _t(
            "icu_stays",
            """row_id bigint, subject_id bigint, hadm_id bigint, icu_stay_id bigint, db_source string,
            first_care_unit string, last_care_unit string, first_ward_id smallint, last_ward_id smallint,
            in_time timestamp_ntz, out_time timestamp_ntz, los double""",
            required=("row_id", "subject_id", "hadm_id", "icu_stay_id", "db_source", "first_care_unit",
                      "last_care_unit", "first_ward_id", "last_ward_id", "in_time"),
            lengths={"db_source": 20, "first_care_unit": 20, "last_care_unit": 20},
            unique=("icu_stay_id",),
        ),
        _t(
            "input_events_cv",
            """row_id bigint, subject_id bigint, hadm_id bigint, icu_stay_id bigint, chart_time timestamp_ntz,
            item_id bigint, amount double, amount_uom string, rate double, rate_uom string, store_time timestamp_ntz,
            cg_id bigint, order_id bigint, link_order_id bigint, stopped string, new_bottle int,
            original_amount double, original_amount_uom string, original_route string, original_rate double,
            original_rate_uom string, original_site string""",
            staged=("row_id", "subject_id", "hadm_id", "icu_stay_id", "chart_time", "item_id", "amount",
                    "amount_uom", "rate", "rate_uom", "cg_id"),
            mode="incremental", watermark="chart_time",
            required=("row_id", "subject_id"),
            lengths={"amount_uom": 30, "rate_uom": 30, "stopped": 30, "original_amount_uom": 30,
                     "original_route": 30, "original_rate_uom": 30, "original_site": 30},
        ),
        _t(
            "input_events_mv",
            """row_id bigint, subject_id bigint, hadm_id bigint, icu_stay_id bigint, start_time timestamp_ntz,
            end_time timestamp_ntz, item_id bigint, amount double, amount_uom string, rate double, rate_uom string,
            store_time timestamp_ntz, cg_id bigint, order_id bigint, link_order_id bigint,
            order_category_name string, secondary_ordercategory_name string,
            order_component_type_description string, order_category_description string, patient_weight double,
            total_amount double, total_amount_uom string, is_open_bag smallint, continue_in_next_dept smallint,
            cancel_reason smallint, status_description string, comments_edited_by string,
            comments_canceled_by string, comments_date timestamp_ntz, original_amount double, original_rate double""",
            staged=("row_id", "subject_id", "hadm_id", "icu_stay_id", "start_time", "end_time", "item_id", "amount",
                    "amount_uom", "rate", "rate_uom", "cg_id", "patient_weight", "total_amount", "total_amount_uom"),
            mode="incremental", watermark="start_time",
            required=("row_id", "subject_id"),
            lengths={"amount_uom": 30, "rate_uom": 30, "order_category_name": 100,
                     "secondary_ordercategory_name": 100, "order_component_type_description": 200,
                     "order_category_description": 50, "total_amount_uom": 50, "status_description": 30,
                     "comments_edited_by": 30, "comments_canceled_by": 40},
        ),
        _t(
            "output_events",
            """row_id bigint, subject_id bigint, hadm_id bigint, icu_stay_id bigint, chart_time timestamp_ntz,
            item_id bigint, value double, value_uom string, store_time timestamp_ntz, cg_id bigint, stopped string,
            new_bottle string, is_error int""",
            staged=("row_id", "subject_id", "hadm_id", "icu_stay_id", "chart_time", "item_id", "value", "value_uom",
                    "cg_id"),
            mode="incremental", watermark="chart_time",
            required=("row_id", "subject_id"),
            lengths={"value_uom": 30, "stopped": 30, "new_bottle": 1},
        ),
        _t(
            "procedure_events_mv",
            """row_id bigint, subject_id bigint, hadm_id bigint, icu_stay_id bigint, start_time timestamp_ntz,
            end_time timestamp_ntz, item_id bigint, value double, value_uom string, location string,
            location_category string, store_time timestamp_ntz, cg_id bigint, order_id bigint, link_order_id bigint,
            order_category_name string, secondary_order_category_name string, order_category_description string,
            is_open_bag smallint, continue_in_next_dept smallint, cancel_reason smallint, status_description string,
            comments_edited_by string, comments_canceled_by string, comments_date timestamp_ntz""",
            staged=("row_id", "subject_id", "hadm_id", "icu_stay_id", "start_time", "end_time", "item_id", "value",
                    "value_uom", "location", "location_category", "cg_id"),
            mode="incremental", watermark="start_time",
            required=("row_id", "subject_id", "hadm_id"),
            lengths={"value_uom": 30, "location": 30, "location_category": 30, "order_category_name": 100,
                     "secondary_order_category_name": 100, "order_category_description": 50,
                     "status_description": 30, "comments_edited_by": 30, "comments_canceled_by": 30},
        ),
        _t(
            "d_lab_items",
            "row_id bigint, item_id bigint, label string, fluid string, category string, loinc_code string",
            required=("row_id", "item_id", "label", "fluid", "category"),
            lengths={"label": 100, "fluid": 100, "category": 100, "loinc_code": 100},
            unique=("item_id",),
            database="laboratory",
        ),
        _t(
            "lab_events",
            """row_id bigint, patient_id bigint, admission_id bigint, item_id bigint, chart_time timestamp_ntz,
            value string, value_num double, value_uom string, flag string""",
            mode="incremental", watermark="chart_time",
            required=("row_id", "patient_id", "item_id"),
            lengths={"value": 200, "value_uom": 20, "flag": 20},
            database="laboratory",
        ),
    ]
}

# Tables present in every extract delivery; the other four (callout, services,
# caregivers, input_events_cv) are optional feeds.
CORE_TABLES = (
    "patients", "admissions", "icu_stays", "transfers", "diagnoses_icd", "d_icd_diagnoses", "d_items",
    "d_lab_items", "input_events_mv", "output_events", "procedure_events_mv", "lab_events",
)

# Declared source relationships: (child, child column, parent, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = tuple(
    [(c, "subject_id", "patients", "subject_id") for c in (
        "admissions", "callout", "diagnoses_icd", "icu_stays", "input_events_cv", "input_events_mv",
        "output_events", "procedure_events_mv", "services", "transfers")]
    + [(c, "hadm_id", "admissions", "hadm_id") for c in (
        "callout", "diagnoses_icd", "icu_stays", "input_events_cv", "input_events_mv", "output_events",
        "procedure_events_mv", "services", "transfers")]
    + [(c, "icu_stay_id", "icu_stays", "icu_stay_id") for c in (
        "input_events_cv", "input_events_mv", "output_events", "procedure_events_mv", "transfers")]
    + [(c, "item_id", "d_items", "item_id") for c in ("input_events_mv", "output_events", "procedure_events_mv")]
    + [(c, "cg_id", "caregivers", "cg_id") for c in (
        "input_events_cv", "input_events_mv", "output_events", "procedure_events_mv")]
    + [("diagnoses_icd", "icd9_code", "d_icd_diagnoses", "icd9_code"),
       ("lab_events", "item_id", "d_lab_items", "item_id")]
)

# Codes compare ignoring case and trailing spaces; every other key compares exactly.
TEXT_KEYS = {("diagnoses_icd", "icd9_code"), ("d_icd_diagnoses", "icd9_code")}
