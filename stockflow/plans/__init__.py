"""Whole pipelines built from the operators, and the jobs that run them on a folder of tables."""
