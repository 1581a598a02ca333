"""Sketches, fitted models and forecasts: results that are estimated rather than exact."""
