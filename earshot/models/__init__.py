"""Training, serving, evaluation and tuning for the popularity baseline and the factor model."""
