"""DataFrame -> DataFrame operators: decoders, change-record diff, folds, lookups,
quantiles, ordered scans, interval stabbing, graph components and log operators."""
