"""Revenue, customer, product, delivery and satisfaction analytics built on the staging models."""
