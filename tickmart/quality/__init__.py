"""Data quality checks that gate a build, and monitors that report on data health."""
