"""Jobs and reports, organized into one package per domain.

In each package, ``queries`` runs the jobs against a directory of datasets, ``steps`` runs
individual job steps, and ``sql`` defines the expected test results in DuckDB SQL.
"""
