"""DataFrame operators: cleaning, features, sampling, vectors, training, evaluation."""
