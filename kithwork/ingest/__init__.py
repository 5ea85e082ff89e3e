"""Load, validate, merge and export records between raw text and typed tables."""
