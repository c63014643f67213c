"""Writes that never rewrite data in place: versioned tables, per-batch attempt folders, the model registry."""
