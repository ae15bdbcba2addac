"""Business rules for the workforce snapshot. Conditions are Spark SQL expressions."""

from datetime import date

# Tenure is calculated as of this date rather than the run date, so results are reproducible.
SNAPSHOT_DATE = date(2026, 12, 31)

# Assumed minimum age at the start of a career.
CAREER_START_AGE = 22

# Thresholds beyond which the data quality checks flag a value as implausible.
MIN_WORKING_AGE = 18
MAX_PLAUSIBLE_SALARY = 1_000_000

# Job levels in ascending order of seniority.
JOB_LEVELS = ("Junior", "Mid", "Senior", "Director")

# Performance ratings and their scores, from best to worst.
RATING_SCORES = {"Excellent": 4, "Good": 3, "Satisfactory": 2, "Needs Improvement": 1}
RATINGS = tuple(RATING_SCORES)
BEST_RATING = RATINGS[0]
WORST_RATING = RATINGS[-1]

# Employment statuses that reports reference explicitly.
ACTIVE = "Active"
TERMINATED = "Terminated"

# Grouping columns for employees with comparable salaries, used to impute invalid salaries.
PAY_GROUP = ("department", "job_level")
HAS_PAY_GROUP = "department IS NOT NULL AND job_level IS NOT NULL"

# Seed for all sampling, random draws and holdout splits.
SEED = 42

VALID_SALARY = "salary > 0"
INVALID_SALARY = "salary <= 0"

# The age rule, applied to the stored experience value. The sum is a bigint to avoid overflow.
TOO_YOUNG = f"age < experience_years + {CAREER_START_AGE}L"

REPAIRED_EXPERIENCE = "IF(experience_years < 0, 0, experience_years)"
MIN_AGE_FOR_EXPERIENCE = f"{REPAIRED_EXPERIENCE} + {CAREER_START_AGE}L"

# The four data quality issues repaired during cleaning. A condition is null if an operand is null.
ISSUES = {
    "negative_experience": "experience_years < 0",
    "nonpositive_salary": INVALID_SALARY,
    "age_experience": f"age < {MIN_AGE_FOR_EXPERIENCE}",
    "missing_rating": "performance_rating IS NULL",
}
