"""The warehouse models, measures, data tests and build jobs as DataFrame plans."""
