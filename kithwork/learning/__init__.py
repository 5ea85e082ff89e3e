"""Machine learning models trained on follows and visits.

To avoid leakage, the predictive models use no data after their ``cutoff``. Training features are
computed as of ``cutoff - horizon``, and labels come from events between then and the cutoff.
"""
