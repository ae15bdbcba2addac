"""Names of the tables that jobs read and publish. See ``star_model`` for the dimensions."""

# Source tables.
CSV_RECORDS = "export_records"
CHANGES = "employee_changes"

# Raw layer.
LANDING = "employees_raw"
APPLIED_CHANGES = "applied_changes"
HISTORY = "employee_history"

# Clean layer.
CLEAN = "employees_clean"
REPEATED_IDS = "repeated_ids"
CLEAN_EXPORT = "employees_clean_csv"
CLEAN_CHANGES = "clean_changes"

# Data mart and dashboard tables.
FACT = "fact_employee"
DASHBOARD_MODEL = "dashboard_model"
WORKFORCE_CUBE = "workforce_cube"
CURRENT_WORKFORCE = "current_workforce"
DASHBOARD_POINTS = "dashboard_points"

# Exploratory analysis results.
EXPLORATION_CELLS = "exploration_cells"
EXPLORATION_SAMPLE = "exploration_sample"

# Model predictions and the weights that explain them.
EXPECTED_SALARIES = "expected_salaries"
SALARY_WEIGHTS = "salary_weights"
TERMINATION_RISKS = "termination_risks"
TERMINATION_WEIGHTS = "termination_weights"

# Initial snapshot that seeds the workforce stream.
STARTING_POSITIONS = "starting_positions"

# Quarantined data and rejection reasons.
BAD_RECORDS = "bad_records"
REJECTED = "rejected_employees"
EXCLUDED_VALUES = "left_out_values"
UNKEYED_CHANGES = "changes_without_id"

# Audit trail.
LOADED_FILES = "loaded_files"
CORRECTIONS = "correction_log"
DAILY_ISSUES = "daily_issues"
