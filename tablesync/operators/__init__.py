"""DataFrame -> DataFrame steps of a sync."""
