"""Ready-made queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Those that store something take an ``output`` folder. Without one they write to a fresh folder that goes when the
application ends. Those that fit ensembles take ``n_trees``.

They only wire tables to the jobs in ``plans`` and ``streaming``. Beside each module, ``*_sql`` states the
same results in DuckDB's SQL, in the plainest way, for the tests to compare with.
"""
