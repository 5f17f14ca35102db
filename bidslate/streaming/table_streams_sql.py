"""Reference DuckDB SQL for the final table of the serving rules stream. Tests compare the stream against it."""

from bidslate.plans.configs_sql import COMPACT_CONFIGS
from bidslate.plans.ingest_sql import COHORT_COLUMNS

SERVING_RULES = f"""
SELECT config_level, {COHORT_COLUMNS}, date, date + 1 AS serve_date, array_to_string(bidders, ',') AS bidders_text
FROM ({COMPACT_CONFIGS}) QUALIFY date = max(date) OVER ()
"""
