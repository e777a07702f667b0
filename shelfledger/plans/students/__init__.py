"""Student roster reports: counts by birth decade and identity resolution."""
