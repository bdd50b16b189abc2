"""DuckDB SQL that fully recomputes the expected final state of the stored tables."""

from gridseer.queries.features_sql import (
    CLEAN_NUMBERS,
    HAS_VALID_DATE,
    ROW_KEYS,
    match_history_sql,
    join_targets_sql,
    panel_between_sql,
    with_split_side_sql,
)


def accepted_rows_sql(source_query: str) -> str:
    """Build SQL that selects rows with a valid key and cleans their measurements."""
    return f"""
        SELECT {ROW_KEYS}, {CLEAN_NUMBERS}, falpha_co, loaded_at FROM ({source_query})
        WHERE {HAS_VALID_DATE} AND stdr_tm IS NOT NULL AND mtr_no IS NOT NULL
    """


def latest_rows_sql(source_query: str) -> str:
    """Build SQL that deduplicates to the latest valid row per key, breaking ties by the greatest values."""
    return f"""
        SELECT * FROM ({accepted_rows_sql(source_query)})
        QUALIFY row_number() OVER (
            PARTITION BY thing_cd, stdr_de, stdr_tm, mtr_no
            ORDER BY loaded_at DESC, dcr_estn_scr DESC NULLS LAST, falpha_co DESC NULLS LAST, hd_val DESC NULLS LAST,
                     atp_val DESC NULLS LAST, admd_cd DESC NULLS LAST, day_nm DESC NULLS LAST
        ) = 1
    """


def _backfill_summary_sql(start_date: str, run_date: str) -> str:
    panel_query = with_split_side_sql(
        f"{panel_between_sql(start_date, run_date)} AND loaded_at < strptime('{run_date}', '%Y%m%d')"
    )
    return f"""
        SELECT '{run_date}' AS run_date, thing_cd, split_date, count(*) AS n_rows, count(alpha_tier) AS n_alpha_rows,
               count(*) FILTER (WHERE beta_tier = 5) AS n_district_rows,
               avg(ext_tm_scr) AS mean_ext_tm_scr, avg(tm_alpha) AS mean_tm_alpha
        FROM ({join_targets_sql(match_history_sql(panel_query))}) JOIN (SELECT DISTINCT thing_cd, split_date FROM ({panel_query})) USING (thing_cd)
        GROUP BY thing_cd, split_date
    """


CURRENT_OBSERVATIONS = latest_rows_sql(
    "FROM grid_observations UNION ALL BY NAME FROM observation_updates"
)

ADVANCED_CELL_STATISTICS = f"""
    SELECT thing_cd, mtr_no, stdr_tm, count(*) AS n_rows, avg(dcr_estn_scr) AS ext_tm_scr, avg(falpha_co) AS tm_alpha,
           max(max(falpha_co)) OVER (PARTITION BY thing_cd, mtr_no) AS mtr_alpha_max
    FROM ({panel_between_sql("20240108", "20250108")}) WHERE mtr_no IS NOT NULL
    GROUP BY thing_cd, mtr_no, stdr_tm QUALIFY stdr_tm IS NOT NULL
"""

BACKFILL_SUMMARY = f"""
    {_backfill_summary_sql("20231101", "20241101")}
    UNION ALL {_backfill_summary_sql("20231201", "20241201")}
    UNION ALL {_backfill_summary_sql("20240101", "20250101")}
"""
