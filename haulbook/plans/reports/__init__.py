"""Per-report tables: vehicle totals, daily matrices, load lists and the trip count check."""
