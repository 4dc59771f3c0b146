"""Batch jobs that read their inputs, write a result and report metrics.

Inputs are paths or DataFrames. Jobs never clear an output directory by default: they append to it,
overwrite only the partitions they write, or fail if it exists, unless ``mode`` says otherwise.
"""
