"""Runnable jobs: each function takes a session and the folder holding the
input tables (``<root>/<table>.parquet``) and returns the job's result.
Side tables (quarantine, warnings, leftovers) are published under
:func:`tidemark.session.output_folder`."""
