"""Models for imputing missing hospital data, estimating price levels and finding peer groups."""

# Number of cross-validation folds. Every prediction comes from a model trained without the row's own fold.
NUM_FOLDS = 5
