"""Customer segmentation, risk classifiers and their tuning, tracking and serving."""
