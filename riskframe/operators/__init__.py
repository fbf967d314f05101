"""DataFrame operators: cleaning, statistics, features, encoding, sampling and metrics."""
