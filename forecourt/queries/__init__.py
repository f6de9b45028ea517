"""Entry points for all jobs and reports, each taking ``(spark, data_dir)``.

``data_dir`` contains the input tables (see ``Dataset``) and is never modified. Jobs write their
output to scratch space, so these functions are suited to experiments and ad-hoc analysis. To
persist the output, call the same jobs in ``forecourt.plans`` or ``forecourt.streaming`` with
your own output paths.

Many queries have an accompanying ``.sql`` file with a reference implementation in plain DuckDB
SQL. The tests compare the two results.
"""
