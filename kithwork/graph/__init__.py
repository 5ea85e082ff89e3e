"""Algorithms over the whole follow graph.

Iterative algorithms run to convergence regardless of path length. They materialize their state,
which keeps query plans small and limits recomputation after executor loss to the current iteration.
"""
