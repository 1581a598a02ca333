"""Data quality check suites, pipeline gates and CDC feed audits."""
