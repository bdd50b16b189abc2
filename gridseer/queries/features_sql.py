"""DuckDB reference SQL for the feature queries. Each query builds on the preceding ones."""

HAS_VALID_DATE = """coalesce(
    regexp_full_match(stdr_de, '[0-9]{8}') AND stdr_de >= '0001' AND try_strptime(stdr_de, '%Y%m%d') IS NOT NULL, false
)"""

CLEAN_NUMBERS = """
    IF(isfinite(hd_val), hd_val, NULL) AS hd_val,
    IF(isfinite(atp_val), atp_val, NULL) AS atp_val,
    IF(isfinite(dcr_estn_scr), dcr_estn_scr, NULL) AS dcr_estn_scr
"""

ROW_KEYS = "thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm"

LABELS = {"beta": "dcr_estn_scr", "alpha": "falpha_co"}

# The first feature of each target is its probe, which determines whether a tier matches.
FEATURES = {
    "beta": ("ext_apt_scr", "ext_mtr_scr", "ext_hd_scr", "ext_tm_scr", "ext_day_scr"),
    "alpha": ("tm_alpha", "day_alpha", "mtr_alpha_mean", "mtr_alpha_max"),
}

_TIER_KEYS = {
    1: "mtr_no, stdr_tm, day_nm",
    2: "mtr_no, stdr_tm",
    3: "mtr_no, day_nm",
    4: "mtr_no",
    5: "admd_cd",
}


def panel_between_sql(start: str, end: str) -> str:
    """Return SQL for the listed regions' cleaned observations in ``[start, end)``, including ``loaded_at``."""
    return f"""
        SELECT thing_cd, thing_nm, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, {CLEAN_NUMBERS}, falpha_co, loaded_at
        FROM grid_observations JOIN run_regions USING (thing_cd)
        WHERE {HAS_VALID_DATE} AND stdr_de >= '{start}' AND stdr_de < '{end}'
    """


DELIVERED_PANEL = panel_between_sql("20240101", "20250101")

PANEL = f"SELECT * EXCLUDE (loaded_at) FROM ({DELIVERED_PANEL})"


def with_split_side_sql(panel_sql: str) -> str:
    """Return SQL that adds the region's date range, ``split_date`` and the split ``side`` to each panel row."""
    return f"""
        SELECT *, IF(stdr_de < split_date, 'history', 'later') AS side
        FROM (
            SELECT *,
                   min(try_strptime(stdr_de, '%Y%m%d')::DATE) OVER (PARTITION BY thing_cd) AS first_day,
                   max(try_strptime(stdr_de, '%Y%m%d')::DATE) OVER (PARTITION BY thing_cd) AS last_day,
                   strftime(first_day + ((last_day - first_day) // 2)::INT, '%Y%m%d') AS split_date
            FROM ({panel_sql})
        )
    """


SPLIT_PANEL = with_split_side_sql(PANEL)


def with_statistics_sql(rows_sql: str, agg_filter: str = "true") -> str:
    """Return SQL that adds per-cell statistics to each row, aggregated over the rows matching ``agg_filter``."""

    def window_sql(aggregate: str, key: str) -> str:
        window = f"{aggregate} FILTER (WHERE {agg_filter}) OVER (PARTITION BY thing_cd, mtr_no, {key})"
        return f"IF(mtr_no IS NULL OR {key} IS NULL, NULL, {window})"

    return f"""
        SELECT *,
               {window_sql("avg(dcr_estn_scr)", "stdr_tm")} AS ext_tm_scr,
               {window_sql("avg(falpha_co)", "stdr_tm")} AS tm_alpha,
               {window_sql("avg(dcr_estn_scr)", "day_nm")} AS ext_day_scr,
               {window_sql("avg(falpha_co)", "day_nm")} AS day_alpha,
               {window_sql("avg(dcr_estn_scr)", "hd_val + 0.0")} AS ext_hd_scr,
               {window_sql("avg(dcr_estn_scr)", "atp_val + 0.0")} AS ext_apt_scr,
               {window_sql("avg(dcr_estn_scr)", "mtr_no")} AS ext_mtr_scr,
               {window_sql("max(falpha_co)", "mtr_no")} AS mtr_alpha_max,
               {window_sql("avg(falpha_co)", "mtr_no")} AS mtr_alpha_mean
        FROM ({rows_sql})
    """


def tier_means_sql(history_sql: str) -> str:
    """Return SQL that builds the five tier lookup tables from history rows enriched with statistics."""
    means = ", ".join(
        f"avg({name}) AS {name}" for names in FEATURES.values() for name in names
    )
    tiers = " UNION ALL BY NAME ".join(
        f"""SELECT thing_cd, {tier} AS tier, {keys}, count(*) AS n_rows, {means} FROM history
            WHERE {keys.replace(",", " IS NOT NULL AND")} IS NOT NULL GROUP BY thing_cd, {keys}"""
        for tier, keys in _TIER_KEYS.items()
    )
    keys = "thing_cd, tier, mtr_no, stdr_tm, day_nm, admd_cd"
    return f"WITH history AS MATERIALIZED ({history_sql}) SELECT {keys}, * EXCLUDE ({keys}) FROM ({tiers})"


def with_features_sql(
    rows_sql: str, lookups_sql: str, probe_condition: str = "!= -1"
) -> str:
    """Return SQL that joins each row to the first matching tier and its features for each target."""

    def first_match_sql(target: str) -> str:
        probe = FEATURES[target][0]
        matches_sql = " UNION ALL ".join(
            f"""SELECT row_id, tier AS {target}_tier, {", ".join(FEATURES[target])}
                FROM asking JOIN lookups USING (thing_cd, {keys}) WHERE tier = {tier} AND {probe} {probe_condition}"""
            for tier, keys in _TIER_KEYS.items()
        )
        return f"SELECT * FROM ({matches_sql}) QUALIFY {target}_tier = min({target}_tier) OVER (PARTITION BY row_id)"

    return f"""
        WITH lookups AS MATERIALIZED ({lookups_sql}),
             asking AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({rows_sql}))
        SELECT * FROM asking
        LEFT JOIN ({first_match_sql("beta")}) USING (row_id)
        LEFT JOIN ({first_match_sql("alpha")}) USING (row_id)
    """


def match_history_sql(
    split_panel_sql: str, agg_filter: str = "true", probe_condition: str = "!= -1"
) -> str:
    """Return SQL for post-split rows with their tiers and features, preserving nulls and unmatched rows."""
    history_sql = f"SELECT * FROM ({with_statistics_sql(split_panel_sql, agg_filter)}) WHERE side = 'history'"
    return with_features_sql(
        f"SELECT * FROM ({split_panel_sql}) WHERE side = 'later'",
        tier_means_sql(history_sql),
        probe_condition,
    )


def _fill_placeholders_sql(matches_sql: str, target: str) -> str:
    values = ", ".join(
        f"coalesce({name}, -1) AS {name}"
        for name in (LABELS[target], *FEATURES[target])
    )
    return f"""
        SELECT thing_cd, stdr_de, coalesce(stdr_tm, -1) AS stdr_tm, coalesce(mtr_no, -1) AS mtr_no,
               coalesce(admd_cd, -1) AS admd_cd, coalesce(day_nm, '-1') AS day_nm, {values}, {target}_tier
        FROM ({matches_sql}) WHERE {target}_tier IS NOT NULL
    """


_TRAINING_COLUMNS = f"""
    {ROW_KEYS}, dcr_estn_scr, {", ".join(FEATURES["beta"])},
    falpha_co, {", ".join(FEATURES["alpha"])}, beta_tier, alpha_tier
"""


def join_targets_sql(matches_sql: str) -> str:
    """Return SQL for the training table: fill nulls, then left join the beta rows to the alpha rows by key."""
    return f"""
        WITH matches AS MATERIALIZED ({matches_sql})
        SELECT {_TRAINING_COLUMNS}
        FROM ({_fill_placeholders_sql("FROM matches", "beta")}) LEFT JOIN ({_fill_placeholders_sql("FROM matches", "alpha")}) USING ({ROW_KEYS})
    """


MATCHES = match_history_sql(SPLIT_PANEL)

CELL_SLOT_MEANS = f"""
    SELECT thing_cd, mtr_no, stdr_tm, count(*) AS n_rows, avg(dcr_estn_scr) AS ext_tm_scr, avg(falpha_co) AS tm_alpha
    FROM ({PANEL}) WHERE mtr_no IS NOT NULL AND stdr_tm IS NOT NULL GROUP BY ALL
"""

CELL_WEEKDAY_MEANS = f"""
    SELECT thing_cd, mtr_no, day_nm, count(*) AS n_rows, avg(dcr_estn_scr) AS ext_day_scr, avg(falpha_co) AS day_alpha
    FROM ({PANEL}) WHERE mtr_no IS NOT NULL AND day_nm IS NOT NULL GROUP BY ALL
"""

CELL_WEATHER_MEANS = f"""
    WITH panel AS ({PANEL})
    SELECT thing_cd, mtr_no, weather, reading, count(*) AS n_rows, avg(dcr_estn_scr) AS beta_mean
    FROM (
        SELECT *, 'humidity' AS weather, hd_val + 0.0 AS reading FROM panel
        UNION ALL
        SELECT *, 'temperature', atp_val + 0.0 FROM panel
    )
    WHERE mtr_no IS NOT NULL AND reading IS NOT NULL GROUP BY ALL
"""

CELL_PROFILE = f"""
    SELECT thing_cd, mtr_no, count(*) AS n_rows, avg(dcr_estn_scr) AS ext_mtr_scr,
           max(falpha_co) AS mtr_alpha_max, avg(falpha_co) AS mtr_alpha_mean
    FROM ({PANEL}) WHERE mtr_no IS NOT NULL GROUP BY ALL
"""

BASIC_FEATURES = f"""
    SELECT * EXCLUDE (thing_nm), round_even(falpha_co / nullif(mtr_alpha_max, 0) * 100, 0) / 100 AS alpha_rate
    FROM ({with_statistics_sql(PANEL)})
"""

REGION_SPLIT_DATES = f"""
    SELECT thing_cd, thing_nm, min(stdr_de) AS start_date, max(stdr_de) AS end_date,
           min(last_day - first_day)::INT AS span_days, min(split_date) AS split_date,
           count(*) FILTER (WHERE side = 'history') AS n_history, count(*) FILTER (WHERE side = 'later') AS n_later
    FROM run_regions LEFT JOIN ({SPLIT_PANEL}) USING (thing_cd, thing_nm) GROUP BY ALL
"""

TEMPORAL_SPLIT = (
    f"SELECT {ROW_KEYS}, dcr_estn_scr, falpha_co, split_date, side FROM ({SPLIT_PANEL})"
)

TIER_MEANS = tier_means_sql(
    f"SELECT * FROM ({with_statistics_sql(SPLIT_PANEL)}) WHERE side = 'history'"
)

DISTRICT_LOOKUP = f"""
    SELECT {ROW_KEYS}, dcr_estn_scr, ext_apt_scr IS NOT NULL AS is_matched, {", ".join(FEATURES["beta"])}
    FROM ({SPLIT_PANEL})
    LEFT JOIN (
        SELECT * EXCLUDE (mtr_no, stdr_tm, day_nm) FROM ({TIER_MEANS}) WHERE tier = 5 AND ext_apt_scr != -1
    ) USING (thing_cd, admd_cd)
    WHERE side = 'later'
"""

BETA_FALLBACK_FEATURES = _fill_placeholders_sql(MATCHES, "beta")

ALPHA_FALLBACK_FEATURES = _fill_placeholders_sql(MATCHES, "alpha")

UNMATCHED_ROWS = f"""
    WITH matches AS MATERIALIZED ({MATCHES}), history AS MATERIALIZED (FROM ({SPLIT_PANEL}) WHERE side = 'history')
    SELECT *, IF(
        EXISTS (FROM history h WHERE h.thing_cd = u.thing_cd AND h.mtr_no = u.mtr_no)
        OR EXISTS (FROM history h WHERE h.thing_cd = u.thing_cd AND h.admd_cd = u.admd_cd),
        'no_usable_mean', 'no_history'
    ) AS reason
    FROM (
        SELECT 'beta' AS target_nm, {ROW_KEYS}, dcr_estn_scr AS label FROM matches WHERE beta_tier IS NULL
        UNION ALL
        SELECT 'alpha', {ROW_KEYS}, falpha_co FROM matches WHERE alpha_tier IS NULL
    ) u
"""

TRAINING_TABLE = join_targets_sql(MATCHES)

TRAINING_ROW_POSITIONS = f"""
    SELECT thing_cd, row_number() OVER (PARTITION BY thing_cd ORDER BY stdr_de, stdr_tm, mtr_no) - 1 AS row_no,
           stdr_de, stdr_tm, mtr_no
    FROM ({TRAINING_TABLE})
"""

LEAK_FREE_TRAINING_TABLE = f"""
    SELECT {_TRAINING_COLUMNS} FROM ({match_history_sql(SPLIT_PANEL, "side = 'history'", "IS NOT NULL")})
    WHERE beta_tier IS NOT NULL OR alpha_tier IS NOT NULL
"""
