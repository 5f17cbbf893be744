"""Jobs: each reads lake tables from a folder and returns or writes results.

Every function here takes ``(spark, lake_dir)`` and returns a DataFrame; the
``run_*`` functions also write their outputs and are the stand-alone job
entry points.
"""
