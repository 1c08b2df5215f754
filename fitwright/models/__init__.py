"""Classical classifiers: an exact entropy tree, random forests, and MLlib boosting and SVMs."""
