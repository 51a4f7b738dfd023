"""Data quality audits for records that the default parser drops, misparses or double-counts."""
