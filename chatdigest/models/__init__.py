"""Model-backed summarisers and models trained on the index."""
