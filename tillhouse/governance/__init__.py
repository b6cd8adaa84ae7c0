"""Data governance: tags, column masks, row filters and enforcement checks."""
