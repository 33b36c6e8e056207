"""Rating predictors and their evaluation on held-out ratings."""
