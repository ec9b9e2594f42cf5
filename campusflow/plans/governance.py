"""Role policies: masked personal data and rows hidden from non-admin roles.

Spark has no session role, so these protect what is published through
them: a role-specific view or extract is built by passing the role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.policy import mask_columns, visible_rows

# Roles that see names and birth dates unmasked, and every college.
PRIVILEGED_ROLES = ("ROLE_ETL", "ROLE_ADMIN", "SYSADMIN")
# Roles that see inactive company versions.
COMPANY_ADMIN_ROLES = ("ROLE_ETL", "ROLE_ADMIN", "SYSADMIN", "ACCOUNTADMIN")

NAME_MASK = "***MASKED***"
DOB_MASK = "****-**-**"


def masked_students(raw_students: DataFrame, role: str) -> DataFrame:
    masks = {"first_name": NAME_MASK, "last_name": NAME_MASK, "dob": DOB_MASK}
    return mask_columns(raw_students, role, masks, PRIVILEGED_ROLES)


def visible_colleges(dim_college: DataFrame, role: str) -> DataFrame:
    return visible_rows(dim_college, role, F.col("status") == "ACTIVE", PRIVILEGED_ROLES)


def visible_companies(dim_company: DataFrame, role: str) -> DataFrame:
    return visible_rows(dim_company, role, F.col("status") == "ACTIVE", COMPANY_ADMIN_ROLES)
