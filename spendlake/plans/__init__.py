"""Whole jobs and reports over the landing tables, each taking (spark, folder)."""
