"""Whole jobs: functions of (spark, tables_dir) that read the named tables."""
