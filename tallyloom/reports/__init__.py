"""Reports for finance and operations. Each takes models as DataFrames, either persisted or computed on demand."""
