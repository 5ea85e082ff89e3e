"""Query patterns shared across jobs: skew-aware joins, ranking and two-hop paths."""
