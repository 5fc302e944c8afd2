"""Table operators: encoding, ranking and splitting, metrics, matrices,
linear models, perceptrons and dense networks."""
