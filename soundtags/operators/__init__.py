"""DataFrame -> DataFrame operators: consensus, datasets, profiles, reports,
metrics, audio features and models."""
