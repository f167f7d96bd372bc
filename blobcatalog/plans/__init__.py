"""End-to-end catalog jobs and reports.

Each module holds DataFrame-in, DataFrame-out job functions, `run_*` functions that write
their output and return outcome counters, and report functions of `(spark, data_dir)` that
read the tables of a data folder and return the result DataFrame.
"""
