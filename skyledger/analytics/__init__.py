"""Reports on the point store, the catalog and the loads."""
