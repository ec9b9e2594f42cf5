"""Layout of the four recruitment feeds.

Each feed is a comma-separated file with an upper-case header, bound by
position. A field spec gives its position (list order), how it is typed when
staged, its text width in the raw layer, and whether staging upper-cases it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TEXT = "text"
INT = "int"
DECIMAL = "decimal"
DATE = "date"
TIMESTAMP = "timestamp"

LINEAGE_COLUMNS = ("load_ts", "file_name", "row_number", "batch_id")


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = TEXT
    width: int = 100
    upper: bool = False
    precision: int = 0
    scale: int = 0

    @property
    def numeric(self) -> bool:
        return self.kind in (INT, DECIMAL)

    @property
    def raw_type(self) -> str:
        """Type of the field in the loaded raw table."""
        if self.kind == INT:
            return "decimal(38,0)"
        if self.kind == DECIMAL:
            return "double"
        return "string"

    @property
    def staged_type(self) -> str:
        return {
            TEXT: "string",
            INT: "int",
            DECIMAL: f"decimal({self.precision},{self.scale})",
            DATE: "date",
            TIMESTAMP: "timestamp_ntz",
        }[self.kind]


@dataclass(frozen=True)
class Feed:
    entity: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    has_updated_at: bool = True
    tracked: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


def _date(name: str) -> Field:
    return Field(name, DATE, 50)


STUDENTS = Feed(
    "students",
    (
        Field("student_id"),
        Field("first_name"),
        Field("last_name"),
        Field("gender", width=10, upper=True),
        _date("dob"),
        Field("college_id"),
        Field("program"),
        Field("branch"),
        Field("grad_year", INT),
        Field("cgpa", DECIMAL, precision=4, scale=2),
        Field("city"),
        Field("state", upper=True),
        Field("country"),
        Field("segment", width=50, upper=True),
        Field("updated_at", TIMESTAMP, 100),
    ),
    key=("student_id",),
    tracked=("program", "branch", "grad_year", "cgpa_band", "segment", "city", "state"),
)

COLLEGES = Feed(
    "colleges",
    (
        Field("college_id"),
        Field("college_name", width=255),
        Field("city"),
        Field("state", upper=True),
        Field("country"),
        Field("ownership", width=50),
        Field("tier", width=50),
        Field("category"),
        _date("established_date"),
        Field("status", width=50, upper=True),
    ),
    key=("college_id",),
    has_updated_at=False,
)

COMPANIES = Feed(
    "companies",
    (
        Field("company_id"),
        Field("company_name", width=255),
        Field("industry"),
        Field("hq_country"),
        Field("size_band", width=50),
        Field("hiring_city"),
        Field("hiring_state", upper=True),
        Field("status", width=50, upper=True),
        _date("partner_since"),
        Field("updated_at", TIMESTAMP, 100),
    ),
    key=("company_id",),
    tracked=("industry", "size_band", "hiring_city", "hiring_state", "status"),
)

OFFERS = Feed(
    "offers",
    (
        Field("offer_id"),
        Field("offer_line_id", INT),
        _date("offer_date"),
        _date("expected_join_date"),
        Field("student_id"),
        Field("company_id"),
        Field("college_id"),
        Field("role_title", width=150),
        Field("offer_level", width=50, upper=True),
        Field("ctc_lpa", DECIMAL, precision=6, scale=2),
        Field("monthly_stipend", DECIMAL, precision=10, scale=2),
        Field("job_city"),
        Field("hiring_mode", width=50, upper=True),
        Field("offer_status", width=50, upper=True),
        Field("is_joined", INT),
        Field("updated_at", TIMESTAMP, 100),
    ),
    key=("offer_id", "offer_line_id"),
)

FEEDS: dict[str, Feed] = {f.entity: f for f in (STUDENTS, COLLEGES, COMPANIES, OFFERS)}

# Offer statuses a clean offer line may carry.
OFFER_STATUSES = ("OFFERED", "ACCEPTED", "JOINED", "REJECTED", "WITHDRAWN")
