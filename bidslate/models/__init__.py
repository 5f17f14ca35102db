"""Model fitting and iterative methods. Each data pass is a Spark aggregation; only parameters stay on the driver."""
