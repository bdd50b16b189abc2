"""DuckDB SQL for model input rows and their hash-based fold assignments."""

from gridseer.queries.features_sql import TRAINING_TABLE

# Variable names corresponding to ``label`` and ``f1`` to ``f5`` for each target.
VARIABLE_NAMES = """IF(
    target_nm = 'beta',
    ['label', 'ext_apt_scr', 'ext_mtr_scr', 'ext_hd_scr', 'ext_tm_scr', 'ext_day_scr'],
    ['label', 'mtr_alpha_max', 'mtr_alpha_mean', 'tm_alpha', 'day_alpha']
)"""


def model_rows_sql(training_table_query: str) -> str:
    """Build SQL that unpivots a training table by target into ordered features, dropping incomplete rows."""
    return f"""
        WITH training AS MATERIALIZED ({training_table_query})
        SELECT * FROM (
            SELECT thing_cd, 'beta' AS target_nm, stdr_de, stdr_tm, mtr_no, dcr_estn_scr AS label, beta_tier AS tier,
                   ext_apt_scr AS f1, ext_mtr_scr AS f2, ext_hd_scr AS f3, ext_tm_scr AS f4, ext_day_scr AS f5
            FROM training WHERE ext_day_scr IS NOT NULL
            UNION ALL
            SELECT thing_cd, 'alpha', stdr_de, stdr_tm, mtr_no, falpha_co, alpha_tier,
                   mtr_alpha_max, mtr_alpha_mean, tm_alpha, day_alpha, NULL
            FROM training
        )
        WHERE label + f1 + f2 + f3 + f4 IS NOT NULL
    """


def with_keyed_folds_sql(model_rows_query: str) -> str:
    """Build SQL that repeats each model row per fold and assigns it to the train or test set by key hash."""
    key_expr = "concat_ws('|', 2019, thing_cd, stdr_de, stdr_tm, mtr_no)"
    return f"""
        SELECT *, IF(
            IF(target_nm = 'beta',
               ('0x' || md5({key_expr} || '|' || fold_number)[:8])::BIGINT < 0.2 * 4294967296,
               ('0x' || md5({key_expr})[:8])::BIGINT % 5 = fold_number),
            'test set', 'train set'
        ) AS data_set
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_number FROM ({model_rows_query}))
    """


MODEL_ROWS = model_rows_sql(TRAINING_TABLE)

FOLDED_ROWS = with_keyed_folds_sql(MODEL_ROWS)

KEYED_FOLDS = f"SELECT * EXCLUDE (tier, f1, f2, f3, f4, f5) FROM ({FOLDED_ROWS})"

FOLD_DATASETS = f"""
    SELECT thing_cd, target_nm, fold_number, data_set, count(*) AS n_rows, count(DISTINCT mtr_no) AS n_cells,
           min(label) AS label_min, max(label) AS label_max, avg(label) AS label_mean
    FROM ({FOLDED_ROWS}) GROUP BY ALL
"""
