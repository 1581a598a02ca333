"""Fault injection drills for reconciliation: generate settlement files with known breaks and count those detected."""
