"""Column lists, types and declared constraints of the personnel tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen text columns of a raw employee extract, in file order.
RAW_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "job_title",
    "department",
    "salary",
    "manager_id",
    "address",
    "city",
    "state",
    "zip_code",
    "birth_date",
    "status",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Provenance carried by landed extracts: which file and line a row came from and when.
PROVENANCE_COLUMNS = ("src_file", "src_line", "extracted_at", "received_at")

# "First" raw row of a key: earliest extract, then file name, then line inside the file.
EXTRACT_ORDER = ("extracted_at", "src_file", "src_line")

# Helper flags added by validation, in the order they appear in a quarantined record.
FLAG_COLUMNS = ("_email_valid", "_hire_future", "_missing_required", "_reject_reason")

# Typed clean table, in output order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("email_domain", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("salary_band", T.StringType()),
        T.StructField("manager_id", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("tenure_years", T.DecimalType(3, 1)),
        T.StructField("status", T.StringType()),
    ]
)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.fieldNames())

# Audit columns the clean target stamps at insert.
AUDIT_COLUMNS = ("created_at", "updated_at")

REJECT_COLUMNS = ("raw_employee_id", "rejection_reason", "raw_data")

# Rejection reasons, in rule priority order.
REASON_MISSING = "Missing required field"
REASON_EMAIL = "Invalid email"
REASON_FUTURE = "Future hire_date"
REASONS = (REASON_MISSING, REASON_EMAIL, REASON_FUTURE)

# Fields that must be present for a raw row to be accepted.
REQUIRED_COLUMNS = ("employee_id", "first_name", "last_name", "email", "hire_date")

# Declared NOT NULL columns of the clean target.
NOT_NULL_COLUMNS = ("first_name", "last_name", "full_name", "email", "hire_date")

# Declared VARCHAR limits of the clean target, in characters.
LENGTH_LIMITS = {
    "first_name": 50,
    "last_name": 50,
    "full_name": 100,
    "email": 100,
    "email_domain": 50,
    "job_title": 100,
    "department": 50,
    "salary_band": 20,
    "city": 50,
    "state": 2,
    "zip_code": 10,
    "status": 20,
}

# Declared column default of the clean target.
DEFAULTS = {"status": "Active"}

# Pay-band cuts of the cleaning job: below LOW is Junior, up to HIGH is Mid, else Senior.
BAND_LOW = 50000
BAND_HIGH = 80000

# The second HR system's flat export.
ROSTER_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "department",
    "salary",
    "hire_date",
    "manager_id",
    "status",
)
