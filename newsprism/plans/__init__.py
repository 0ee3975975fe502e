"""Whole jobs: each reads the stored tables under a folder and composes operators.

Every job takes ``(spark, tables)``: the session and the folder that holds one
Parquet dataset per table. Jobs that the pipeline defines as writing a table
write it under a fresh folder of the session's shared working root and return
what they wrote.
"""
