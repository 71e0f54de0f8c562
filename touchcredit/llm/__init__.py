"""Text-corpus operators for preparing training data."""
