"""Format documents and conversations as training data."""
