"""Text classifiers: features, training, tuning and scoring."""
