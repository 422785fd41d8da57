"""Reports and batch jobs over the trip records and the zone lookup."""
