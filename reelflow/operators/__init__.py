"""DataFrame -> DataFrame building blocks; the stateless ones serve batches and streams."""
