"""Writers for report bundles, incrementally updated tables, CSV files and workbooks."""
