"""Table-bound runners and end-to-end jobs.

``plans.analyses`` binds each analysis to a warehouse root folder (one
Parquet dataset per table) so it can be run by name; ``plans.jobs`` holds
the end-to-end jobs that read sources, compute and replace result tables.
"""
