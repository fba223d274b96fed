"""DataFrame operators: stock position, snapshots, drift, data quality, reports."""
