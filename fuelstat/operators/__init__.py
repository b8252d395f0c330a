"""DataFrame-to-DataFrame building blocks of the fuel-price jobs."""
