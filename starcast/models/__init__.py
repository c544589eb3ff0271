"""Rating models: additive effects, matrix factorization, and hyperparameter search."""
