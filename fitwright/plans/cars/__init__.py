"""Used car jobs: sample preparation, splits and neural networks with categorical embeddings."""
