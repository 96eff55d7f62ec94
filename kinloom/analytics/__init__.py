"""Reports on customers, journeys, campaigns and data quality."""
