"""Sales reports: categories, release waves, product life cycles and best-sellers."""
