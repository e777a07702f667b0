"""Product catalogue jobs."""
