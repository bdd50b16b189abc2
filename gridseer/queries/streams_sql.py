"""DuckDB batch SQL for the expected output of each stream once all input is processed."""

from gridseer.queries.features_sql import DELIVERED_PANEL
from gridseer.queries.scores_sql import HELD_OUT, R2
from gridseer.queries.upkeep_sql import (
    CURRENT_OBSERVATIONS,
    accepted_rows_sql,
    latest_rows_sql,
)

DAILY_VOLUME = f"""
    SELECT thing_cd, stdr_de, count(*) AS n_rows, count(DISTINCT mtr_no) AS n_cells,
           count(*) FILTER (WHERE loaded_at::DATE - try_strptime(stdr_de, '%Y%m%d')::DATE >= 2) AS n_late,
           max(loaded_at) AS last_loaded_at
    FROM ({DELIVERED_PANEL}) GROUP BY ALL
"""

UPSERT_OUTCOMES = f"""
    SELECT thing_cd, stdr_de, stdr_tm, mtr_no, n_updates,
           CASE WHEN at_start.loaded_at IS NULL THEN 'inserted'
                WHEN at_start IS NOT DISTINCT FROM at_end THEN 'kept'
                ELSE 'replaced' END AS outcome,
           at_end.dcr_estn_scr, at_end.falpha_co, at_end.loaded_at
    FROM (
        SELECT thing_cd, stdr_de, stdr_tm, mtr_no, count(*) AS n_updates
        FROM ({accepted_rows_sql("FROM observation_updates")}) GROUP BY ALL
    )
    JOIN ({CURRENT_OBSERVATIONS}) at_end USING (thing_cd, stdr_de, stdr_tm, mtr_no)
    LEFT JOIN ({latest_rows_sql("FROM grid_observations")}) at_start USING (thing_cd, stdr_de, stdr_tm, mtr_no)
"""

RUNNING_CELL_STATISTICS = f"""
    SELECT thing_cd, mtr_no, grain, bucket, count(*) AS n_rows, avg(dcr_estn_scr) AS beta_mean,
           avg(falpha_co) AS alpha_mean, max(falpha_co) AS alpha_max
    FROM (
        SELECT *, unnest(['cell', 'slot', 'weekday']) AS grain, unnest(['all', stdr_tm::VARCHAR, day_nm]) AS bucket
        FROM ({DELIVERED_PANEL})
    )
    WHERE mtr_no IS NOT NULL AND bucket IS NOT NULL GROUP BY ALL
"""

ALPHA_RATES = f"""
    SELECT thing_cd, stdr_de, stdr_tm, mtr_no, loaded_at, falpha_co,
           max(falpha_co) OVER arrivals AS max_so_far,
           round_even(falpha_co / nullif(max_so_far, 0) * 100, 0) / 100 AS alpha_rate,
           coalesce(
               falpha_co > max(falpha_co) OVER (arrivals RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), false
           ) AS is_record
    FROM ({DELIVERED_PANEL}) WHERE mtr_no IS NOT NULL AND falpha_co IS NOT NULL
    WINDOW arrivals AS (PARTITION BY thing_cd, mtr_no ORDER BY loaded_at)
"""

FAMILY_ACCURACY = f"""
    SELECT thing_cd, learning_date, target_nm, model, count(*) AS n_rows, sqrt(avg(error ^ 2)) AS rmse, {R2} AS r2
    FROM ({HELD_OUT}) GROUP BY ALL
"""
