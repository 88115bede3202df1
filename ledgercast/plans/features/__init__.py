"""Feature store: view definitions, point-in-time retrieval for training, and latest values for online serving."""
