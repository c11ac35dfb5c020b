"""Declared schemas of the feed, registry and lookup tables, and a reader for them.

Every table is read with its schema declared, so no job depends on inference
and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, L, DB, B = (T.StringType(), T.DateType(), T.TimestampNTZType(),
                      T.LongType(), T.DoubleType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILE_COLUMNS = (("source_file", S), ("export_date", D), ("loaded_at", TS))

# Feed A: requisition report, ten columns used by the daily run.
FEED_A_COLUMNS = ("req_id", "title", "region", "location", "pay_grade", "salary_range",
                  "hiring_manager", "manager_comment", "recruiter", "status")

# Feed B: the 44 workbook columns by position.
FEED_B_COLUMNS = (
    "title", "req_number", "job_req_id", "pipeline_req_id", "pipeline_req_number",
    "recruiting_type", "req_type", "recruiter", "manager_first", "manager_last",
    "req_created", "created_at", "opened", "updated", "filled", "phase", "state",
    "budgeted_start", "classification", "schedule", "initiative", "initiative_desc",
    "job_shift", "job_type", "open_date", "per_diem", "regular_or_temp", "shift_times",
    "weekly_hours", "job_shift_2", "position_id", "position_number", "business_unit",
    "department_name", "job_code", "job_desc", "job_family", "management_level",
    "req_count", "grade_code", "salary_grade", "department_id", "legal_employer",
    "grade_desc")
FEED_B_TYPED = {"created_at": TS, "position_number": L}

# Feed C: the 24 application report columns by position.
FEED_C_COLUMNS = (
    "req_id", "title", "recruiting_start", "job_code", "job_code_2", "job_class",
    "recruiter", "hiring_manager", "organisation", "grade", "all_candidates",
    "candidate_id", "candidate", "application_source", "application", "applied",
    "hired", "req_status", "offer_event", "offer_accepted", "candidate_stage",
    "internal_external", "offer_declined", "disposition")

REVIEW_COLUMNS = (
    "req_id", "job_name", "owner", "contact", "coach", "department_number",
    "department_name", "position_number", "flsa", "state", "regional_area", "pay_grade",
    "salary_low", "salary_high", "fte", "budgeted_start", "project", "record_type",
    "job_family")

SCHEMAS: dict[str, T.StructType] = {
    "feed_a": _schema(*FILE_COLUMNS, *((c, S) for c in FEED_A_COLUMNS)),
    "feed_b": _schema(*FILE_COLUMNS, *((c, FEED_B_TYPED.get(c, S)) for c in FEED_B_COLUMNS)),
    "feed_c": _schema(*FILE_COLUMNS, *((c, S) for c in FEED_C_COLUMNS)),
    "known_jobs": _schema(("job_id", L), ("feed", S), ("req_key", S), ("job_name", S),
                          ("owner_id", L), ("contact_id", L), ("loaded_at", TS)),
    "review_rows": _schema(("feed", S), ("run_date", D), ("source_file", S),
                           *((c, S) for c in REVIEW_COLUMNS)),
    "contacts": _schema(("contact_id", L), ("name", S), ("first_name", S), ("last_name", S)),
    "users": _schema(("user_id", L), ("name", S), ("first_name", S), ("last_name", S),
                     ("is_active", B), ("coach", S)),
    "employees": _schema(("employee_id", L), ("first_name", S), ("last_name", S)),
    "coach_map": _schema(("full_name", S), ("feed_name", S), ("coach", S)),
    "pay_bands": _schema(("grade", S), ("min", DB), ("max", DB), ("mid", DB), ("band_order", L)),
    "hourly_bands": _schema(("grade", S), ("class_code", S), ("min", S), ("mid", S),
                            ("max", S), ("flsa", S), ("band_order", L)),
    "client_settings": _schema(("feed", S), ("company", S), ("account_manager", S),
                               ("agreement", S), ("regional_area", S), ("state", S),
                               ("record_type", S), ("coach", S), ("row_cap", L),
                               ("lookback_days", L)),
    "team_roster": _schema(("export_name", S), ("feed", S), ("registry_name", S)),
    "hires": _schema(("hire_id", L), ("application", S), ("offer_accepted_on", D), ("hired_on", D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table snapshot under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# Directory snapshots and the columns the resolvers use.
DIRECTORIES = {"users": ("user_id", "name", "first_name", "last_name", "is_active", "coach"),
               "contacts": ("contact_id", "name", "first_name", "last_name"),
               "employees": ("employee_id", "first_name", "last_name")}


def read_directory(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """A user, contact or employee directory snapshot with only its record columns."""
    return read_table(spark, root, kind).select(*DIRECTORIES[kind])
