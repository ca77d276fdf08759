"""Run a job with ``python -m loadloom`` or by passing this file to ``spark-submit``."""

from loadloom.cli import main

main()
