"""Payments models: staging, current state, history, reconciliation and scorecard."""
