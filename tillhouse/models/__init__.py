"""Models trained on order and customer data, each evaluated against a simple baseline."""
