"""Batch jobs and reports.

Each comes in two forms: a DataFrame transformation, and a ``(spark, data_dir)`` wrapper that
applies it to a directory of input tables. Jobs with a fixed output also have a ``run_*`` entry
point that reads the input files and writes the output files.
"""
