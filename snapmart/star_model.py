"""Star schema definition: a fact table at employee grain and seven dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

MAX_EMPLOYEE_ID_LENGTH = 20
MEASURES = ("salary", "age", "experience_years", "tenure_years")


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table and the fact table's foreign key to it."""

    name: str
    table: str
    delivered_table: str
    """The table's name when the mart is supplied as a folder of Parquet tables."""
    key: str
    fact_key: str
    attributes: Mapping[str, str]
    """The natural key, as a mapping from clean-layer columns to dimension columns."""
    max_length: int | None = None

    @property
    def found_key(self) -> str:
        """Report alias for the matched dimension key, which is null for orphaned fact rows."""
        return f"found_{self.fact_key}"


DEPARTMENT = Dimension(
    name="department",
    table="dim_department",
    delivered_table="mart_department",
    key="department_key",
    fact_key="department_key",
    attributes={"department": "department_name"},
    max_length=100,
)
JOB_LEVEL = Dimension(
    name="job_level",
    table="dim_job_level",
    delivered_table="mart_job_level",
    key="job_level_key",
    fact_key="job_level_key",
    attributes={"job_level": "job_level_name"},
    max_length=50,
)
LOCATION = Dimension(
    name="location",
    table="dim_location",
    delivered_table="mart_location",
    key="location_key",
    fact_key="location_key",
    attributes={"country": "country", "city": "city"},
    max_length=100,
)
HIRE_DATE = Dimension(
    name="hire_date",
    table="dim_date",
    delivered_table="mart_date",
    key="date_key",
    fact_key="hire_date_key",
    attributes={"hire_date": "full_date"},
)
RATING = Dimension(
    name="performance_rating",
    table="dim_performance_rating",
    delivered_table="mart_rating",
    key="performance_rating_key",
    fact_key="performance_rating_key",
    attributes={"performance_rating": "performance_rating"},
    max_length=50,
)
STATUS = Dimension(
    name="status",
    table="dim_status",
    delivered_table="mart_status",
    key="status_key",
    fact_key="status_key",
    attributes={"status": "status_name"},
    max_length=20,
)
WORK_MODE = Dimension(
    name="work_mode",
    table="dim_work_mode",
    delivered_table="mart_work_mode",
    key="work_mode_key",
    fact_key="work_mode_key",
    attributes={"work_mode": "work_mode_name"},
    max_length=20,
)

DIMENSIONS = (DEPARTMENT, JOB_LEVEL, LOCATION, HIRE_DATE, RATING, STATUS, WORK_MODE)

# Dimensions derived from the data and assigned surrogate keys. The date dimension is generated.
SURROGATE_KEY_DIMENSIONS = (DEPARTMENT, JOB_LEVEL, LOCATION, RATING, STATUS, WORK_MODE)

# Dimensions that consist of a key and a single label.
LABEL_DIMENSIONS = (DEPARTMENT, JOB_LEVEL, STATUS, WORK_MODE)
