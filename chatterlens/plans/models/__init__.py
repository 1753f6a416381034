"""Model training. Each ``train_*`` job saves its metrics and fitted artifacts to a new folder."""
