"""DataFrame-to-DataFrame operators of the health check, grouped by concern."""
