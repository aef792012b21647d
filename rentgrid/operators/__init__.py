"""DataFrame-to-DataFrame building blocks of the pricing jobs."""
