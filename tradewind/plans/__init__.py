"""End-to-end jobs: read the stored tables under a root folder and run the operators.

Each ``run_<name>(spark, root)`` reads ``<root>/<table>.parquet`` inputs and
returns the job's result DataFrame lazily; writers are separate steps.
"""
