"""DataFrame operators: cleaning, profiling, versions, text features, encoding, evaluation, sampling and models."""
