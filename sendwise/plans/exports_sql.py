"""DuckDB statement of the feature rows that repeated exports come to, split aside."""

from sendwise.plans.preparation_sql import FEATURE_TABLE_SQL

# The latest export of each client stands for the contact log; copies of an export are one row.
CURRENT_FEATURES_SQL = FEATURE_TABLE_SQL.replace(
    "SELECT row_number() OVER () AS client_id, * FROM contact_log",
    "SELECT DISTINCT * EXCLUDE (exported_at) FROM client_exports QUALIFY rank() OVER (PARTITION BY client_id ORDER BY exported_at DESC) = 1",
)
