"""DuckDB reference SQL for feature correlations. The linear fits are tested against NumPy."""

from gridseer.queries.resampling_sql import MODEL_ROWS, VARIABLE_NAMES

FEATURE_CORRELATIONS = f"""
    WITH variables AS MATERIALIZED (
        SELECT thing_cd, target_nm, row_id, unnest([label, f1, f2, f3, f4, f5]) AS x, unnest({VARIABLE_NAMES}) AS name
        FROM (SELECT *, row_number() OVER () AS row_id FROM ({MODEL_ROWS}))
    )
    SELECT a.thing_cd, a.target_nm, a.name AS name_a, b.name AS name_b, count(*) AS n_rows,
           IF(least(stddev_pop(a.x), stddev_pop(b.x)) < 1e-9, NULL, corr(a.x, b.x)) AS correlation
    FROM variables a JOIN variables b ON a.row_id = b.row_id AND a.name < b.name GROUP BY ALL
"""
