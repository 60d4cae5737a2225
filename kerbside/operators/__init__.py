"""DataFrame -> DataFrame operators: cleaning, quality, marts and analytics."""
