"""DuckDB SQL for forecast request features and feature drift."""

from gridseer.queries.features_sql import (
    FEATURES,
    PANEL,
    tier_means_sql,
    with_features_sql,
    with_statistics_sql,
)
from gridseer.queries.resampling_sql import MODEL_ROWS, VARIABLE_NAMES


def serving_features_sql(cell_hours_query: str, key_columns: str) -> str:
    """Build SQL that selects each cell hour's key columns, with tiers and features from the full panel."""
    columns = [key_columns]
    for target, feature_names in FEATURES.items():
        columns.append(f"{target}_tier")
        columns += [
            f"IF({target}_tier IS NULL, NULL, coalesce({name}, -1)) AS {name}"
            for name in feature_names
        ]
    return f"SELECT {', '.join(columns)} FROM ({with_features_sql(cell_hours_query, tier_means_sql(with_statistics_sql(PANEL)))})"


REQUEST_FEATURES = serving_features_sql(
    "SELECT DISTINCT * FROM scoring_requests", "request_id, thing_cd"
)

FEATURE_DRIFT = f"""
    WITH trained AS (
        SELECT thing_cd, target_nm, feature, count(*) AS n_train, avg(x) AS train_mean, min(x) AS low, max(x) AS high
        FROM (
            SELECT *, unnest({VARIABLE_NAMES}) AS feature, unnest([label, f1, f2, f3, f4, f5]) AS x FROM ({MODEL_ROWS})
        )
        GROUP BY ALL
    ), asked AS (
        UNPIVOT ({REQUEST_FEATURES}) ON {", ".join(FEATURES["beta"] + FEATURES["alpha"])} INTO NAME feature VALUE x
    )
    SELECT thing_cd, target_nm, feature, n_train, train_mean, count(*) AS n_requests, avg(x) AS request_mean,
           avg((x NOT BETWEEN low - 1e-9 * abs(x) AND high + 1e-9 * abs(x))::INT) AS share_outside
    FROM trained JOIN asked USING (thing_cd, feature) GROUP BY ALL
"""
