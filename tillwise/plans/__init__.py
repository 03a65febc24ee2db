"""Batch jobs that combine sources and operators, write their results and report on each run."""
