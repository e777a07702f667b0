"""Reports and jobs, grouped by domain.

Most modules define a DataFrame transformation and a report entry point that takes `(spark, data_dir)` and reads the
source tables from that directory. A `.sql` file named after a report holds the equivalent DuckDB query, and the
tests compare the two results.
"""
