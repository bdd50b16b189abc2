"""DuckDB reference SQL for the data quality checks."""

from gridseer.queries.features_sql import (
    FEATURES,
    HAS_VALID_DATE,
    MATCHES,
    PANEL,
    SPLIT_PANEL,
)

OBSERVATION_QUALITY_REPORT = f"""
    WITH faults AS (
        SELECT thing_cd,
               thing_cd NOT IN (SELECT thing_cd FROM run_regions) AS unlisted_region,
               NOT {HAS_VALID_DATE} AS bad_date,
               coalesce(stdr_tm NOT BETWEEN 0 AND 23, true) AS bad_slot,
               NOT bad_date
                   AND day_nm IS DISTINCT FROM strftime(try_strptime(stdr_de, '%Y%m%d'), '%a') AS wrong_weekday,
               mtr_no IS NULL OR mtr_no NOT IN (SELECT mtr_no FROM grid_cells) AS unknown_cell,
               admd_cd IS NULL AS no_district,
               NOT coalesce(isfinite(hd_val) AND isfinite(atp_val), false) AS no_weather,
               NOT coalesce(isfinite(dcr_estn_scr), false) AS no_beta,
               falpha_co IS NULL AS no_alpha,
               coalesce(dcr_estn_scr = -1 OR falpha_co = -1, false) AS placeholder_label
        FROM grid_observations
    )
    SELECT thing_cd, rule_nm, count(*) AS n_rows, count(*) FILTER (WHERE is_broken) AS n_bad
    FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (thing_cd)) INTO NAME rule_nm VALUE is_broken) GROUP BY ALL
"""

REPEATED_KEY_REPORT = f"""
    SELECT thing_cd, stdr_de, stdr_tm, mtr_no, count(*) AS n_rows,
           count(DISTINCT (admd_cd, day_nm, hd_val + 0.0, atp_val + 0.0, dcr_estn_scr + 0.0, falpha_co)) AS n_versions,
           min(dcr_estn_scr) AS beta_min, max(dcr_estn_scr) AS beta_max
    FROM ({PANEL}) WHERE stdr_tm IS NOT NULL AND mtr_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

TIER_COVERAGE = f"""
    WITH matches AS MATERIALIZED ({MATCHES}), sides AS (
        SELECT thing_cd, 'beta' AS target_nm, beta_tier AS found, dcr_estn_scr AS label,
               {" + ".join(FEATURES["beta"])} AS features
        FROM matches
        UNION ALL
        SELECT thing_cd, 'alpha', alpha_tier, falpha_co, {" + ".join(FEATURES["alpha"])} FROM matches
    )
    SELECT thing_cd, target_nm, tier,
           count(*) FILTER (WHERE coalesce(found, 0) = tier) AS n_rows,
           n_rows / count(*) AS row_share,
           count(*) FILTER (WHERE found = tier AND label IS NULL) AS n_filled_labels,
           count(*) FILTER (WHERE found = tier AND features IS NULL) AS n_filled_features
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS tier FROM sides) GROUP BY thing_cd, target_nm, tier
"""

CELL_HISTORY_COVERAGE = f"""
    SELECT mtr_no, thing_cd,
           count(*) FILTER (WHERE side = 'history') AS n_history, count(*) FILTER (WHERE side = 'later') AS n_later,
           count(DISTINCT (stdr_tm, day_nm)) FILTER (
               WHERE side = 'history' AND stdr_tm BETWEEN 0 AND 23
                 AND day_nm IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')
           ) AS n_week_slots,
           max(stdr_de) AS last_date
    FROM grid_cells LEFT JOIN ({SPLIT_PANEL}) USING (thing_cd, mtr_no)
    WHERE thing_cd IN (SELECT thing_cd FROM run_regions) GROUP BY ALL
"""
