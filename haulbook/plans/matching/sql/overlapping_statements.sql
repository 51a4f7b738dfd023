SELECT report_a, report_b, n_shared, n_shared / n_either AS overlap
FROM shared_shipments
WHERE report_a < report_b AND 2 * n_shared >= n_either
