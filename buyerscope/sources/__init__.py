"""Read inputs, write outputs, and persist models and intermediate results."""
