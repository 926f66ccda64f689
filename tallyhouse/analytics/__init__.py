"""Business analytics built on the warehouse models."""
