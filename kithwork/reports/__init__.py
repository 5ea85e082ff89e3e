"""Recurring reports that read raw text feeds and write directories of formatted text."""
