"""DataFrame -> DataFrame operators: reshaping, features, laps, datasets, models, strategy, advice."""
