"""DataFrame operators used to build reports and jobs."""
