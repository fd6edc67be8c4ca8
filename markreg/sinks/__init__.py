"""Writers and catalog statements of the loads."""
