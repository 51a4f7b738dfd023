"""Duplicate and near-duplicate detection for statements and plates."""
