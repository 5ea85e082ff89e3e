"""Approximate aggregations using mergeable sketches, whose size is bounded even for hot keys."""
