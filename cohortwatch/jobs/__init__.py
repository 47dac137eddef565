"""End-to-end jobs that take DataFrames and an output location and write their results.

Every job publishes its outputs in a single final step, so an interrupted job can safely be
rerun.
"""
