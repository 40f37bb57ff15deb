"""Training, publishing and explaining binary classifiers."""
