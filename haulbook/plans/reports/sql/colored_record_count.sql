SELECT * EXCLUDE (style) FROM coverage_check WHERE n_records > 0
