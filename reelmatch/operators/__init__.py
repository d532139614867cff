"""DataFrame operators: cleaning, profiling, features, similarity, ranking."""
