"""The jobs: loads, backfills, fixes and the checks and reports around them.

Every public job here is a function of ``(spark, data_dir)`` that reads the
tables it needs from ``data_dir`` and returns a DataFrame; jobs that load
tables write them under the session's scratch root first.
"""
